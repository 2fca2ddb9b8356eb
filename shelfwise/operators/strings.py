"""String aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ordered_concat(
    df: DataFrame, keys: Sequence[str], value: Column, order: Sequence[str], sep: str, name: str
) -> DataFrame:
    """One row per group with its non-null ``value``s joined by ``sep``.

    ``order`` lists sort items over the columns of ``df``, such as ``"rank"`` or
    ``"loans DESC"``. A group whose values are all null gives NULL. Nothing is cut,
    however long the list.
    """
    staged = df.withColumn("_concat_value", value)
    agg = F.expr(f"listagg(_concat_value, {_quote(sep)}) WITHIN GROUP (ORDER BY {', '.join(order)})")
    return staged.groupBy(*keys).agg(agg.alias(name))
