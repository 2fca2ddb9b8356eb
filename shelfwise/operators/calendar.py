"""Calendars of periods and filling the periods with no activity."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import MONTHS_EN, month_name


def month_calendar(spark: SparkSession, years: Iterable[int], months: Iterable[int] = range(1, 13), names=MONTHS_EN) -> DataFrame:
    """One row per (year, month) with the month's name: at most a few hundred rows."""
    rows = [(int(y), int(m)) for y in years for m in months]
    cal = spark.createDataFrame(rows, "year int, month int")
    return cal.withColumn("month_name", month_name(F.col("month"), names))


def fill_calendar(
    calendar: DataFrame, frames: Sequence[DataFrame], keys: Sequence[str], defaults: dict
) -> DataFrame:
    """Left-join each frame to the calendar on ``keys`` and fill the gaps.

    Every frame holds at most one row per calendar period, so it is broadcast.
    """
    out = calendar
    for frame in frames:
        out = out.join(F.broadcast(frame), list(keys), "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
