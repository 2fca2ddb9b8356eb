"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a gapless position 1, 2, 3... within each group of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Rows ranked 1 to ``k`` within each group.

    The filter on ``row_number`` lets Spark plan a group limit on both sides of
    the shuffle, so each task forwards at most ``k`` rows per group.
    """
    return rank_within(df, keys, order, name).where(F.col(name) <= k)
