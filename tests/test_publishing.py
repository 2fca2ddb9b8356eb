"""The reporting table holds each year's report, and corrections touch changed months only."""

import os

from pyspark.sql import functions as F

from shelfwise.plans.monthly import monthly_report
from shelfwise.plans.publishing import monthly_report_corrections, publish_monthly_reports
from shelfwise.sources import Tables
from tests.helpers import bag


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_corrections_rewrite_only_changed_months(spark, sf001, scratch):
    t = Tables.load(spark, sf001)
    cutoff = "2026-01-01 00:00:00"
    known = Tables.of(spark, loans=t.loans.where(F.col("recorded_at") < F.lit(cutoff).cast("timestamp_ntz")), books=t.books)
    published = publish_monthly_reports(known, target=scratch, years=[2024, 2025])
    columns = published.columns
    before = monthly_report(known, year=2025).select(columns)
    assert bag(published.where("year = 2025").collect()) == bag(before.collect())

    table = os.path.join(scratch, "monthly_report")
    old = _files(table)
    changed = {r.month for r in monthly_report_corrections(t, year=2025, cutoff=cutoff, target=scratch).collect()}
    after = monthly_report(t, year=2025).select(columns)
    assert changed == {r.month for r in after.exceptAll(before).collect()}
    assert 0 < len(changed) < 12
    assert bag(spark.read.parquet(table).where("year = 2025").select(columns).collect()) == bag(after.collect())
    replaced = {os.path.dirname(f) for f in old - _files(table)}
    assert replaced == {os.path.join(table, "year=2025", f"month={m}") for m in changed}
