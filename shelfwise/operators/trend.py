"""Change from one period to the previous one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import pct


def period_change(df: DataFrame, order: str, value: str, previous: str, change: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the previous row's ``value`` and the % change to it, within each group of ``by``.

    A group is one task's work: use it on per-period aggregates, which are small.
    """
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(value).over(w)
    return df.withColumn(previous, prev).withColumn(
        change, pct(F.col(value) - F.col(previous), F.col(previous))
    )
