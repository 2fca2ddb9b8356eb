"""Comparison keys and cleaning for the dirty text columns.

Names and titles arrive with surrounding blanks, changed case and decomposed
accents. Matching uses Spark's ICU collations where they express the rule, and a
vectorized NFC normalization where the text itself has to change.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Case- and accent-blind ICU collation used to sort and compare names.
BLIND = "UNICODE_CI_AI"


def trim_white(c: Column) -> Column:
    """Without surrounding spaces, tabs and line breaks."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def blind_key(c: Column) -> Column:
    """Trimmed text under a case- and accent-blind collation."""
    return F.collate(trim_white(c), BLIND)


def squeeze_blanks(c: Column) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def clean_text(c: Column) -> Column:
    """Trimmed and NFC-normalized, case kept; null stays null."""
    return nfc(trim_white(c))


def caseless_nfc_key(c: Column) -> Column:
    """Key equal for texts that differ only by case, Unicode form or surrounding blanks."""
    return F.lower(nfc(trim_white(c)))
