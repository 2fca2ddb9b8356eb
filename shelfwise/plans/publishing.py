"""Publishing the monthly report to a reporting table, and correcting it for late loans.

The reporting table is Parquet partitioned by ``year`` and ``month``; each write
replaces only the years (or, for corrections, the months of a year) it recomputes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_timestamp, ts
from shelfwise.plans.common import distinct_loans, loans_of_year
from shelfwise.plans.monthly import report_frame
from shelfwise.sources.storage import fresh_dir, keep
from shelfwise.sources.tables import Tables, report
from shelfwise.sources.writes import replace_partitions

PARTITIONS = ["year", "month"]


def _dated_loans(loans: DataFrame) -> DataFrame:
    return (
        distinct_loans(loans.where(F.col("start_date").isNotNull()).select("loan_id", "member_id", "book_id", "start_date"))
        .withColumn("year", F.year("start_date"))
        .withColumn("month", F.month("start_date"))
    )


@report
def publish_monthly_reports(t: Tables, target: str | None = None, years=None, k: int = 3) -> DataFrame:
    """Write the twelve-month report of every year with loans (or of ``years``) to
    the reporting table at ``target`` and return the rows written.

    All years are computed in one pass over the loans; years not recomputed keep
    their partitions.
    """
    spark = t.spark
    target = target or fresh_dir(spark, "monthly_reports")
    loans = _dated_loans(t.loans)
    if years is None:
        span = t.loans.agg(F.year(F.min("start_date")).alias("lo"), F.year(F.max("start_date")).alias("hi")).first()
        years = [] if span.lo is None else list(range(span.lo, span.hi + 1))
    else:
        years = list(years)
        loans = loans.where(F.col("year").isin(years))
    rows = report_frame(t, loans, years, k)
    replace_partitions(rows, os.path.join(target, "monthly_report"), PARTITIONS, os.path.join(target, "_staging"))
    published = spark.read.parquet(os.path.join(target, "monthly_report"))
    return published.where(F.col("year").isin(years)).select(*rows.columns)


def _report_of(t: Tables, loans: DataFrame, year: int, k: int) -> DataFrame:
    return keep(report_frame(t, loans_of_year(loans, year), [year], k), "monthly-report")


@report
def monthly_report_corrections(
    t: Tables,
    year: int = 2025,
    cutoff: dt.datetime | str = "2026-01-01 00:00:00",
    k: int = 3,
    target: str | None = None,
) -> DataFrame:
    """Months of ``year`` whose report changes once loans recorded after ``cutoff`` count.

    The reporting table at ``target`` (a new one holding the report as published at
    ``cutoff`` when no target is given) gets only those months rewritten.
    """
    spark = t.spark
    before = _report_of(t, t.loans.where(F.col("recorded_at") < ts(as_timestamp(cutoff))), year, k)
    after = _report_of(t, t.loans, year, k)
    compared = ["loans", "active_members", "books_borrowed", "top_books"]
    b = before.select("year", "month", *[F.col(c).alias(f"{c}_before") for c in compared])
    a = after.select("year", "month", *[F.col(c).alias(f"{c}_after") for c in compared])
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    diff = b.join(a, ["year", "month"]).where(changed).select(
        "year", "month", "loans_before", "loans_after", "top_books_before", "top_books_after"
    )

    new = target is None
    target = target or fresh_dir(spark, "monthly_reports")
    table, staging = os.path.join(target, "monthly_report"), os.path.join(target, "_staging")
    if new:
        replace_partitions(before, table, PARTITIONS, staging)
    fixed = after.join(F.broadcast(diff.select(*PARTITIONS)), PARTITIONS, "left_semi")
    replace_partitions(fixed, table, PARTITIONS, staging)
    return diff
