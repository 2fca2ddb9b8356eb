"""Ordered computations per key that stay balanced when one key is huge.

A window partitioned by a key sorts each key's rows in one task; a key with a
third of all rows would then sit in a single task. Here rows are range-partitioned
by (key, order) instead, so a large key is cut into consecutive *segments* held
by different tasks. Each segment is processed on its own, and the few
per-segment summaries of a key (at most one per partition) are combined in
order. Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import seconds_between
from shelfwise.sources.storage import keep

SEG = "_seg"


def range_segments(df: DataFrame, keys: Sequence[str], order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition by keys then order and tag each row with its segment number.

    Segments of one key are numbered in the key's sort order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
    # Written once: planned anew, the ranges could be cut elsewhere for each use.
    return keep(cut.withColumn(SEG, F.spark_partition_id()), "segments")


def _in_segment(keys: Sequence[str], order: Sequence[Column]) -> Window:
    return Window.partitionBy(*keys, SEG).orderBy(*order)


def _across_segments(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(SEG)


def row_number_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """``row_number()`` over (keys, order) computed segment by segment."""
    seg = range_segments(df, keys, order, partitions)
    local = seg.withColumn("_local", F.row_number().over(_in_segment(keys, order)))
    sizes = local.groupBy(*keys, SEG).agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(_across_segments(keys).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_size")
    return (
        local.join(offsets, [*keys, SEG])
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_local", "_offset", SEG)
    )


def running_peak(events: DataFrame, key: str, time: str, delta: str, partitions: int | None = None) -> DataFrame:
    """Per key, the largest running sum of ``delta`` in (time, delta) order and the
    earliest time it is reached. Columns: key, peak, peak_at."""
    order = [F.col(time), F.col(delta)]
    seg = range_segments(events, [key], order, partitions)
    w = _in_segment([key], order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = seg.withColumn("_run", F.sum(delta).over(w))
    summary = local.groupBy(key, SEG).agg(
        F.sum(delta).alias("_total"),
        F.max("_run").alias("_max"),
    )
    first_at_max = (
        local.join(summary.select(key, SEG, "_max"), [key, SEG])
        .where(F.col("_run") == F.col("_max"))
        .groupBy(key, SEG)
        .agg(F.min(time).alias("_max_at"))
    )
    summary = summary.join(first_at_max, [key, SEG])
    before = _across_segments([key]).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_level", F.coalesce(F.sum("_total").over(before), F.lit(0)) + F.col("_max"))
    best = summary.groupBy(key).agg(F.max("_level").alias("peak"))
    return (
        summary.join(best, key)
        .where(F.col("_level") == F.col("peak"))
        .groupBy(key)
        .agg(F.first("peak").alias("peak"), F.min("_max_at").alias("peak_at"))
    )


def gap_stats(df: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """Per key: count, smallest and largest ``value`` and the largest difference
    between consecutive values in sorted order (null with a single value)."""
    order = [F.col(value)]
    seg = range_segments(df, [key], order, partitions)
    local = seg.withColumn("_gap", F.col(value) - F.lag(value).over(_in_segment([key], order)))
    summary = local.groupBy(key, SEG).agg(
        F.count("*").alias("_n"),
        F.min(value).alias("_first"),
        F.max(value).alias("_last"),
        F.max("_gap").alias("_inner"),
    )
    summary = summary.withColumn("_edge", F.col("_first") - F.lag("_last").over(_across_segments([key])))
    return summary.groupBy(key).agg(
        F.sum("_n").alias("n"),
        F.min("_first").alias("first"),
        F.max("_last").alias("last"),
        F.greatest(F.max("_inner"), F.max("_edge")).alias("max_gap"),
    )


def sessions(df: DataFrame, key: str, time: str, gap_seconds: int, partitions: int | None = None) -> DataFrame:
    """Group each key's rows into sessions: a row more than ``gap_seconds`` after
    the previous one of its key opens a new session. Adds ``session_start``."""
    order = [F.col(time)]
    seg = range_segments(df, [key], order, partitions)
    w = _in_segment([key], order)
    prev = F.lag(time).over(w)
    far = seconds_between(prev, F.col(time)) > gap_seconds
    local = seg.withColumn("_opens", prev.isNull() | far)
    local = local.withColumn("_local_id", F.sum(F.col("_opens").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = local.withColumn(
        "_local_start", F.min(time).over(Window.partitionBy(key, SEG, "_local_id"))
    )
    summary = local.groupBy(key, SEG).agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        F.max("_local_id").alias("_visits"),
        F.max("_local_start").alias("_last_start"),
    )
    across = _across_segments([key])
    prev_last = F.lag("_last").over(across)
    gap = seconds_between(prev_last, F.col("_first"))
    summary = summary.withColumn("_linked", prev_last.isNotNull() & (gap <= gap_seconds))
    # A linked segment's first session continues the session that was open at the
    # end of the latest earlier segment that did not just carry one on.
    anchor = F.when((F.col("_visits") > 1) | ~F.col("_linked"), F.col("_last_start"))
    summary = summary.withColumn(
        "_carried", F.last(anchor, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    )
    out = local.join(summary.select(key, SEG, "_linked", "_carried"), [key, SEG]).withColumn(
        "session_start",
        F.when(F.col("_linked") & (F.col("_local_id") == 1), F.col("_carried")).otherwise(F.col("_local_start")),
    )
    return out.drop(SEG, "_opens", "_local_id", "_local_start", "_linked", "_carried")


def latest_before(rows: DataFrame, changes: DataFrame, key: str, time: str, value: str, order: Sequence[str] = (),
                  partitions: int | None = None) -> DataFrame:
    """Add to each row the ``value`` of its key's latest change at or before the row's ``time``.

    ``changes`` has ``key``, ``time``, ``value`` (never null; a struct may hold nulls) and the
    ``order`` columns that settle changes of the same time. A change without a time comes before
    all others. Rows without a key, or before their key's first change, get null.
    """
    at = F.struct(F.col(time).isNotNull().alias("timed"), F.col(time).alias("time"), *order)
    known = changes.where(F.col(key).isNotNull()).select(key, at.alias("_at"), F.col(value).alias("_value"))
    last = F.struct(F.lit(True), F.col(time), *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in order])
    # A row's own place is after all changes of its time, whatever their order.
    asked = rows.where(F.col(key).isNotNull()).select(key, last.cast(known.schema["_at"].dataType).alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_is_row", F.col("_row").isNotNull())
    by = [F.col("_at.timed"), F.col("_at.time"), F.col("_is_row"), *[F.col(f"_at.{c}") for c in order]]
    seg = range_segments(both, [key], by, partitions)
    upto = _in_segment([key], by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = seg.withColumn("_value", F.last("_value", ignorenulls=True).over(upto))
    ends = seg.where("NOT _is_row").groupBy(key, SEG).agg(F.max_by("_value", "_at").alias("_end"))
    # Segments without a change hand on what came before them.
    all_segments = seg.select(key, SEG).distinct().join(ends, [key, SEG], "left")
    earlier = _across_segments([key]).rowsBetween(Window.unboundedPreceding, -1)
    carried = all_segments.select(key, SEG, F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    found = local.where("_is_row").join(carried, [key, SEG], "left").select("_row.*", F.coalesce("_value", "_carried").alias(value))
    none = rows.where(F.col(key).isNull()).withColumn(value, F.lit(None).cast(changes.schema[value].dataType))
    return found.unionByName(none)
