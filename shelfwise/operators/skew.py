"""Joins that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
SHARES = 8


def look_up(rows: DataFrame, known: DataFrame, key: str, by: str, how: str = "left", shares: int = SHARES) -> DataFrame:
    """Join ``known``, which has one row for each ``key``, to ``rows``.

    Rows are dealt by key and a share of their ``by`` column, and each known row stands
    once for every share, so the rows of one key are spread over several tasks. The copies
    are never broadcast: Spark plans with the size that ``known`` has without them.
    """
    if shares == 1:
        return rows.join(known, key, how)
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(by), F.lit(shares)).cast("int"))
    copies = known.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return dealt.join(copies.hint("merge"), [key, "_share"], how).drop("_share")


def busy_keys(rows: DataFrame, key: str, most: int) -> list:
    """Values of ``key`` (null included) that hold more than one in ``most`` rows; fewer than ``most`` are possible."""
    counts = rows.groupBy(key).agg(F.count("*").alias("n"))
    least = rows.count() / most
    return [r[0] for r in counts.where(F.col("n") > least).select(key).collect()]
