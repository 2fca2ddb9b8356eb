"""Estimates for dashboards at scale: distinct borrowers, duration quantiles, top books.

These use mergeable summaries (HyperLogLog++, approximate percentiles) so each
task reduces its rows to a small sketch before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import year_month
from shelfwise.plans.common import distinct_loans
from shelfwise.plans.trends import loan_days
from shelfwise.sources.storage import keep
from shelfwise.sources.tables import Tables, report


@report
def approx_monthly_borrowers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per month (relative standard error ``rsd``).

    Copies need no removal: they repeat a member already counted.
    """
    loans = t.loans.where(F.col("start_date").isNotNull() & F.col("member_id").isNotNull())
    return loans.groupBy(year_month(F.col("start_date")).alias("year_month")).agg(
        F.approx_count_distinct("member_id", rsd).alias("borrowers")
    )


def daily_borrowers_sketches(loans: DataFrame, precision: int = 13) -> DataFrame:
    """One HyperLogLog sketch of the borrowers of each day with loans, as day and borrowers.

    A sketch has at most 2^``precision`` bytes, and the union of any sketches has a relative
    standard error of about 1.04 / sqrt(2^``precision``), 1.2% by default.
    """
    known = loans.where(F.col("start_date").isNotNull() & F.col("member_id").isNotNull())
    return known.groupBy(F.col("start_date").cast("date").alias("day")).agg(F.hll_sketch_agg("member_id", precision).alias("borrowers"))


def borrowers_of_periods(sketches: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct borrowers of each different (first day, last day), both included, from daily sketches alone."""
    asked = sketches.sparkSession.createDataFrame(periods, "first_day date, last_day date").distinct()
    days = asked.where("first_day <= last_day").select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    # Sketches are few and small: one for each day of the calendar.
    merged = days.join(F.broadcast(sketches), "day").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("borrowers")
    )
    return asked.join(merged, ["first_day", "last_day"], "left").fillna(0, "borrowers")


def _years_by_month(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """The twelve calendar months that end with each month from ``first`` to ``last``."""
    months = [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 12, last.year * 12 + last.month + 1)]
    return [(a, b - dt.timedelta(days=1)) for a, b in zip(months, months[12:])]


@report
def borrowers_of_any_period(t: Tables, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated distinct borrowers of any ranges of days, which may overlap.

    The loans are read once to store a sketch for each day; every period is answered from
    these. By default the periods are the years that end with each month from December 2019
    to January 2026.
    """
    periods = periods or _years_by_month(dt.date(2019, 12, 1), dt.date(2026, 1, 1))
    return borrowers_of_periods(keep(daily_borrowers_sketches(t.loans), "daily-borrowers"), periods)


@report
def loan_duration_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per year: returned loans and approximate 50th, 90th and 99th percentile lengths.

    The rank error of each percentile is at most 1 / ``accuracy`` of the year's loans.
    """
    d = loan_days(t.loans.select("loan_id", "start_date", "end_date"))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (
        d.groupBy(F.year("start_date").alias("year"))
        .agg(F.count("*").alias("loans"), q.alias("_q"))
        .select(
            "year", "loans",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


@report
def approx_top_books(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` most borrowed books over all loans with their loan counts.

    Counts are exact here (so within any error allowance): copies are removed and
    books are counted with a map-side partial aggregate, then the top ``k`` are
    taken with a bounded heap per task.
    """
    loans = distinct_loans(t.loans.where(F.col("book_id").isNotNull()).select("loan_id", "book_id"))
    counts = loans.groupBy("book_id").agg(F.count("*").alias("est_loans"))
    return counts.orderBy(F.desc("est_loans"), F.asc("book_id")).limit(k)
