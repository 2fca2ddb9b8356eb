"""Words of a text column as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = r"[\x20\x09-\x0D]+"
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def blank_words(text: Column) -> Column:
    """Runs of characters other than white space; none for a null."""
    # Trimmed first, a text has no empty words at its ends.
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE)).otherwise(F.array().cast("array<string>"))


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters with A-Z lower-cased; none for a null.

    Other capitals may be lower-cased too, which changes no comparison with ASCII words.
    """
    # The Kelvin sign alone would turn into an ASCII letter.
    lower = F.when(F.contains(text, F.lit("\u212a")), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), PUNCTUATION), "")
