"""Physical layout of the loans table.

Loans are written partitioned by start year, so date filters read only the
matching folders, and bucketed and sorted by a key, so per-key aggregation needs
no shuffle. A table has one bucketing; choose ``member_id`` for member reports or
``book_id`` for catalog reports.

A key with a large share of all loans, such as an interlibrary account, would fill one
bucket. Its loans are dealt over ``slice`` 1, 2, ... and lie in folders of their own
(``spread``); all others have slice 0. Buckets go by key and slice, so group by both:
``loans_per_key`` shows how.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.skew import busy_keys
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.storage import fresh_dir
from shelfwise.sources.tables import Tables, report


def write_loans_layout(
    loans: DataFrame,
    table: str,
    path: str,
    bucket_by: str = "member_id",
    buckets: int = 8,
) -> None:
    """Write distinct loans as table ``table`` at ``path``, partitioned by ``start_year``
    and bucketed by ``bucket_by`` into ``buckets`` buckets, replacing what was there.

    Size ``buckets`` so that one bucket of one year stays near a few hundred MB. A key
    with more than a quarter of a bucket's share of all loans is spread over all buckets.
    """
    busy = busy_keys(loans, bucket_by, 4 * buckets)
    spread = F.col(bucket_by).isin([k for k in busy if k is not None])
    spread = F.coalesce(spread, F.lit(None in busy))
    part = F.when(F.col("spread"), 1 + F.pmod(F.xxhash64("loan_id"), F.lit(4 * buckets))).otherwise(0).cast("int")
    out = distinct_loans(loans).withColumns({"start_year": F.year("start_date"), "spread": spread}).withColumn("slice", part)
    (
        out.write.mode("overwrite")
        .partitionBy("start_year", "spread")
        .bucketBy(buckets, bucket_by, "slice")
        .sortBy(bucket_by, "slice", "start_date")
        .option("path", path)
        .saveAsTable(table)
    )


def read_layout(spark: SparkSession, table: str, since: date | None = None, before: date | None = None) -> DataFrame:
    """Loans of the table, begun on the day ``since`` or later and before the day ``before``.

    Only the folders of years that the range touches are read.
    """
    loans = spark.table(table)
    if since is not None:
        loans = loans.where((F.col("start_date") >= F.lit(since)) & (F.col("start_year") >= since.year))
    if before is not None:
        last = before - timedelta(days=1)
        loans = loans.where((F.col("start_date") < F.lit(before)) & (F.col("start_year") <= last.year))
    return loans


def loans_per_key(loans: DataFrame, key: str) -> DataFrame:
    """Loans per ``key`` of a table in this layout.

    Only the counts of spread keys, one for each slice, are exchanged.
    """
    counts = [loans.where(F.col("spread") == spread).groupBy(key, "slice").agg(F.count("*").alias("loans")) for spread in (False, True)]
    return counts[0].select(key, "loans").unionByName(counts[1].groupBy(key).agg(F.sum("loans").alias("loans")))


@report
def loans_layout_roundtrip(t: Tables, buckets: int = 8, table: str | None = None, path: str | None = None) -> DataFrame:
    """Write loans in the layout, read it back and count distinct loans per member id."""
    spark = t.spark
    path = path or fresh_dir(spark, "loans_layout")
    table = table or f"loans_by_member_{uuid.uuid4().hex[:12]}"
    write_loans_layout(t.loans, table, path, "member_id", buckets)
    return loans_per_key(read_layout(spark, table), "member_id")


LOANS_LAYOUT_ROUNDTRIP_SQL = """
SELECT member_id, count(DISTINCT loan_id) AS loans FROM loans GROUP BY member_id
"""
