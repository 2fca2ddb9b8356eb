"""Structured Streaming jobs over the loan event feed.

The feed is read as a file stream with the declared schema. Each micro-batch stores
its rows as they came; once a run has caught up with the feed, it recomputes the parts
of the result that the new rows belong to from everything stored for those parts.
Copies of an event may therefore arrive in any order and in any batch, and a batch
replayed after a stop replaces what it wrote before. Parts are months or days of the event
or ranges of loan ids. A run rewrites each part at most once, however many batches name it,
and one that was stopped leaves its parts to the next. Stream progress lives in a
checkpoint folder under the job's target.

No folder is made for each day, so the number of folders and files follows the runs and
months and stays small in a feed of many years. Arrivals come in the order of time, so a
file of them covers few parts, and Parquet's statistics let a run skip the others.

Tables under a target folder:

- ``arrivals``: the rows of the feed by ``batch_id``, re-sent copies included, with their ``part``.
- ``events``: each event once by month, with ``valid`` telling whether its kind is checkout,
  return or renew; the rest is the quarantine.
- ``loans``: the loans after the feed; ``loans_export`` keeps those of the export.
- ``return_quarantine``: returns of loans unknown when they arrived.
- ``final_counts``: checkouts per branch of the days that became final, by run; the last run
  that has a day counts.
- ``progress``: the last batch of each completed run and the latest arrival up to it.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StructField, StructType

from shelfwise.plans.common import distinct_loans
from shelfwise.plans.feed import KINDS, LOAN_STATE, apply_events, distinct_events
from shelfwise.sources.schemas import LOAN_EVENTS
from shelfwise.sources.storage import fresh_dir
from shelfwise.sources.tables import Tables, report
from shelfwise.sources.writes import exists, is_file

EVENT_COLUMNS = ["event_id", "loan_id", "member_id", "book_id", "kind", "event_time", "first_recorded_at", "branch"]
LATE_DAYS = 3
BEFORE_ALL = dt.date(1000, 1, 1)
#: Loans in a range of loan ids, a few hundred MB.
LOANS_PER_RANGE = 4_000_000
RANGES = "width long"
#: A run takes the files of the feed in about so many batches.
BATCHES = 8

EVENTS = """event_id long, loan_id long, member_id long, book_id long, kind string, event_time timestamp_ntz,
    first_recorded_at timestamp_ntz, branch string, valid boolean, part date"""
LOANS = """loan_id long, member_id long, book_id long, start_date timestamp_ntz, end_date timestamp_ntz,
    renewals long, from_feed boolean, part long"""
COUNTS = "branch string, checkouts long, day date, batch_id long"
PROGRESS = "latest timestamp_ntz, batch_id long"


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The event feed at ``path`` (a Parquet file or a folder of them) as a stream.

    A folder is watched for new files; a single file is read as the only file of
    its folder.
    """
    reader = spark.readStream.schema(LOAN_EVENTS).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _write(df: DataFrame, path: str, by: str) -> None:
    """Replace the partitions that ``df`` has rows for.

    Rows of many parts are dealt by part first, and a large part is written by several tasks;
    those of one batch are written where they are.
    """
    rows = df.hint("rebalance", F.col(by)) if by == "part" else df
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def _read(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _arrivals(spark: SparkSession, target: str, kind: DataType) -> DataFrame:
    schema = StructType([*LOAN_EVENTS.fields, StructField("part", kind), StructField("batch_id", LongType())])
    return _read(spark, os.path.join(target, "arrivals"), schema)


def _among(rows: DataFrame) -> Column:
    """The condition that selects the parts ``rows`` belong to."""
    parts = [r.part for r in rows.select("part").distinct().collect()]
    among = F.col("part").isin([p for p in parts if p is not None])
    return among | F.col("part").isNull() if None in parts else among


def _run(t: Tables, target: str, part: Column, kind: DataType, merge: Callable[[DataFrame, DataFrame, Row, Row], None]) -> Row:
    """Store what the feed has delivered since the last run, then call ``merge`` once; return the progress.

    ``merge`` gets all arrivals, the new ones among them, and the progress before and after
    them; the fields of the first are null in the first run. A stop before its end makes the
    next run repeat it.
    """
    spark, path = t.spark, os.path.join(target, "progress")

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"part": part, "batch_id": F.lit(batch_id).cast("bigint")})
        _write(rows, os.path.join(target, "arrivals"), "batch_id")

    feed = t.table_path("loan_events")
    files = len(spark.read.schema(LOAN_EVENTS).parquet(feed).inputFiles())
    query = (
        event_stream(spark, feed, max(1, math.ceil(files / BATCHES)))
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    before = _read(spark, path, PROGRESS).agg(F.max("latest").alias("latest"), F.max("batch_id").alias("batch_id")).first()
    arrivals = _arrivals(spark, target, kind)
    new = arrivals if before.batch_id is None else arrivals.where(F.col("batch_id") > before.batch_id)
    latest, batch_id = new.agg(F.max("recorded_at"), F.max("batch_id")).first()
    if batch_id is None and before.batch_id is not None:
        return before
    now = Row(latest=max(filter(None, (before.latest, latest)), default=None), batch_id=batch_id)
    merge(arrivals, new, before, now)
    if batch_id is not None:
        _write(spark.createDataFrame([now], PROGRESS), path, "batch_id")
    return now


@report
def dedupe_loan_events(t: Tables, target: str | None = None) -> DataFrame:
    """Stream the feed into an events table with each event once and a clean kind.

    Rerunning with the same ``target`` resumes from the checkpoint and adds only
    what arrived since.
    """
    spark = t.spark
    target = target or fresh_dir(spark, "loan_events")
    path = os.path.join(target, "events")

    month = F.trunc("event_time", "month")

    def merge(arrivals: DataFrame, new: DataFrame, before: Row, now: Row) -> None:
        touched = F.lit(True) if before.batch_id is None else _among(new)
        once = distinct_events(arrivals.where(touched)).select(*EVENT_COLUMNS)
        valid = F.coalesce(F.col("kind").isin(*KINDS), F.lit(False))
        _write(once.withColumns({"valid": valid, "part": month}), path, "part")

    _run(t, target, month, DateType(), merge)
    return _read(spark, path, EVENTS).where("valid").select(*EVENT_COLUMNS)


def quarantined_returns(spark: SparkSession, target: str) -> DataFrame:
    """Return events under ``target`` whose loan is still unknown."""
    returns = _read(spark, os.path.join(target, "return_quarantine"), EVENTS.replace("valid boolean, part date", "part long"))
    loans = _read(spark, os.path.join(target, "loans"), LOANS)
    return returns.join(loans.select("part", "loan_id"), ["part", "loan_id"], "left_anti").select(*EVENT_COLUMNS)


def _range_width(t: Tables, path: str, loans_per_range: int) -> int:
    """Loan ids in a range: as stored for the target, or measured on the export and stored."""
    if not exists(t.spark, os.path.join(path, "_SUCCESS")):
        ids = t.loans.agg(F.min("loan_id").alias("first"), F.max("loan_id").alias("last"), F.count("*").alias("n"))
        width = F.ceil((F.col("last") - F.col("first") + 1) / F.greatest("n", F.lit(1)) * F.lit(loans_per_range))
        ids.select(F.coalesce(width, F.lit(1)).cast("bigint").alias("width")).write.mode("overwrite").parquet(path)
    return _read(t.spark, path, RANGES).first().width


@report
def apply_loan_events(t: Tables, target: str | None = None, loans_per_range: int = LOANS_PER_RANGE) -> DataFrame:
    """Stream the feed into the loans table: open, close and renew loans exactly once.

    The first run writes the export's distinct loans to ``target`` and applies the feed to
    all of them. Later runs rewrite the ranges of loan ids that new events name, from the
    export and all events stored for those ranges. Loan ids grow with time, so these are
    mostly the latest ranges. A range is as wide as ``loans_per_range`` loans of the export take on
    average; a ``target`` keeps the width it began with. Returns of unknown loans go to a
    quarantine, see ``quarantined_returns``.
    """
    spark = t.spark
    target = target or fresh_dir(spark, "loans_applied")
    exported, loans, quarantine = (os.path.join(target, n) for n in ("loans_export", "loans", "return_quarantine"))
    width = _range_width(t, os.path.join(target, "ranges"), loans_per_range)
    part = F.floor(F.col("loan_id") / width).cast("bigint")

    if not exists(spark, os.path.join(target, "_checkpoint")):  # the stream begins once the export is complete
        base = distinct_loans(t.loans.select("loan_id", "member_id", "book_id", "start_date", "end_date"))
        state = base.withColumns({"renewals": F.lit(0).cast("bigint"), "from_feed": F.lit(False), "part": part})
        _write(state, exported, "part")

    def merge(arrivals: DataFrame, new: DataFrame, before: Row, now: Row) -> None:
        touched = F.lit(True) if before.batch_id is None else _among(new)
        events = distinct_events(arrivals.where(touched))
        applied, unknown = apply_events(_read(spark, exported, LOANS).where(touched), events)
        _write(applied.withColumn("part", part), loans, "part")
        _write(unknown.select(*EVENT_COLUMNS).withColumn("part", part), quarantine, "part")

    _run(t, target, part, LongType(), merge)
    return _read(spark, loans, LOANS).select(*LOAN_STATE)


def _deadline(late_days: int) -> Column:
    return F.date_add(F.to_date("event_time"), late_days + 1).cast("timestamp_ntz")


def counted_checkouts(arrivals: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Checkouts per branch and day, each event once, of those that first arrived before
    the start of day ``late_days + 1`` after their event date."""
    events = distinct_events(arrivals).where((F.col("kind") == "checkout") & (F.col("first_recorded_at") < _deadline(late_days)))
    return events.groupBy("branch", F.to_date("event_time").alias("day")).agg(F.count("*").alias("checkouts"))


def _last_final_day(progress: Row, late_days: int) -> dt.date:
    """The last day that no event in time can still reach."""
    return progress.latest.date() - dt.timedelta(days=late_days + 1) if progress.latest else BEFORE_ALL


def _count_checkouts(t: Tables, target: str, late_days: int) -> DataFrame:
    spark = t.spark
    final = os.path.join(target, "final_counts")

    def merge(arrivals: DataFrame, new: DataFrame, before: Row, now: Row) -> None:
        was, last = _last_final_day(before, late_days), _last_final_day(now, late_days)
        # In a feed out of order, a day already final may still get events that were in time.
        in_time = new.where((F.col("recorded_at") < _deadline(late_days)) & (F.col("part") <= F.lit(was)))
        due = (F.col("part") <= F.lit(last)) & ((F.col("part") > F.lit(was)) | _among(in_time))
        counts = counted_checkouts(arrivals.where(due), late_days)
        _write(counts.withColumn("batch_id", F.lit(now.batch_id).cast("bigint")), final, "batch_id")

    still_open = F.col("part") > F.lit(_last_final_day(_run(t, target, F.to_date("event_time"), DateType(), merge), late_days))
    running = counted_checkouts(_arrivals(spark, target, DateType()).where(still_open), late_days)
    last_run = F.max("batch_id").over(Window.partitionBy("day"))
    counts = _read(spark, final, COUNTS).withColumn("last_run", last_run).where("batch_id = last_run")
    return counts.select("branch", "day", "checkouts").unionByName(running)


@report
def checkout_counts_stream(t: Tables, target: str | None = None, late_days: int = LATE_DAYS) -> DataFrame:
    """Checkouts per branch and day from the stream, accepting events up to
    ``late_days`` late; later arrivals are dropped.

    A day's count is final, and written to ``final_counts``, once the feed has delivered
    events recorded on or after the start of day ``late_days + 1`` after it. The result
    has the final days and the running counts of the others.
    """
    target = target or fresh_dir(t.spark, "checkout_counts")
    return _count_checkouts(t, target, late_days)


@report
def sliding_week_checkouts(t: Tables, target: str | None = None, late_days: int = LATE_DAYS) -> DataFrame:
    """Rolling seven-day checkouts per branch, one row per window end day with checkouts.

    Each day's count is spread to the seven windows that contain it, so the work
    grows with branches times days, not with events.
    """
    target = target or fresh_dir(t.spark, "sliding_week")
    daily = _count_checkouts(t, target, late_days)
    spread = daily.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return spread.groupBy("branch", F.date_add("day", F.col("_k")).alias("window_end")).agg(
        F.sum("checkouts").cast("bigint").alias("checkouts")
    )


# DuckDB statements of the final tables.
DEDUPE_LOAN_EVENTS_SQL = """
SELECT event_id, arg_min_null(loan_id, recorded_at) AS loan_id, arg_min_null(member_id, recorded_at) AS member_id,
       arg_min_null(book_id, recorded_at) AS book_id, arg_min_null(lower(trim(kind)), recorded_at) AS kind,
       arg_min_null(event_time, recorded_at) AS event_time, min(recorded_at) AS first_recorded_at,
       arg_min_null(branch, recorded_at) AS branch
FROM loan_events WHERE lower(trim(kind)) IN ('checkout', 'return', 'renew') GROUP BY event_id
"""

CHECKOUT_COUNTS_STREAM_SQL = """
WITH e AS (SELECT event_id, any_value(branch) AS branch, any_value(event_time) AS event_time,
                  min(recorded_at) AS first_at
           FROM loan_events WHERE lower(trim(kind)) = 'checkout' GROUP BY event_id)
SELECT branch, CAST(event_time AS DATE) AS day, count(*) AS checkouts FROM e
WHERE first_at < CAST(CAST(event_time AS DATE) + INTERVAL 4 DAY AS TIMESTAMP) GROUP BY 1, 2
"""

SLIDING_WEEK_CHECKOUTS_SQL = f"""
WITH d AS ({CHECKOUT_COUNTS_STREAM_SQL}),
w AS (SELECT branch, CAST(day + INTERVAL (k) DAY AS DATE) AS window_end, checkouts
      FROM d, range(0, 7) AS r(k))
SELECT branch, window_end, CAST(sum(checkouts) AS BIGINT) AS checkouts FROM w GROUP BY 1, 2
"""
