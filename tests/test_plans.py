"""Plan shape: filters reach the scan, no Python in report plans, bucketing removes the shuffle."""

import os
from datetime import date

from pyspark.sql import functions as F

from shelfwise.plans import catalog, monthly
from shelfwise.sources import Tables
from shelfwise.sources.layout import loans_layout_roundtrip, read_layout, write_loans_layout


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_to_parquet(spark, sf001):
    text = plan(monthly.monthly_stats(spark, sf001, 2025))
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in text


def test_reports_run_without_python(spark, sf001):
    for df in [monthly.monthly_report(spark, sf001), catalog.high_turnover_authors(spark, sf001)]:
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_date_range_reads_only_its_years(spark, sf001, scratch):
    loans = Tables.load(spark, sf001).loans
    write_loans_layout(loans, "loans_for_ranges", os.path.join(scratch, "ranges"))
    since, before = date(2024, 11, 15), date(2025, 1, 1)
    got = read_layout(spark, "loans_for_ranges", since, before)
    assert {part for f in got.inputFiles() for part in f.split("/")} >= {"start_year=2024"}
    filters = plan(got).split("PartitionFilters: [")[1].split("]")[0]
    assert "start_year" in filters and ">= 2024" in filters and "<= 2024" in filters
    days = F.to_date("start_date")
    assert got.count() == loans.where((days >= since) & (days < before)).select("loan_id").distinct().count() > 0


def test_layout_count_exchanges_only_busy_members(spark, sf001, scratch):
    df = loans_layout_roundtrip(Tables.load(spark, sf001), path=os.path.join(scratch, "layout"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        others, busy = plan(df).split("Exchange ")  # a single one, below the counts of spread members
        assert "FileScan" in others and "NOT spread" in others and "NOT spread" not in busy and "spread" in busy
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert df.count() > 0
