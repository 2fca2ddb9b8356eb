"""Time reports: weekdays, months, trends, durations and year coverage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import WEEKDAYS_FR, as_date, month_name, year_month
from shelfwise.functions.numeric import ratio
from shelfwise.operators.trend import period_change
from shelfwise.plans.common import distinct_loans, loans_of_year
from shelfwise.sources.tables import Tables, report


def _daily_counts(t: Tables) -> DataFrame:
    """Distinct loans per loan day: a few thousand rows whatever the loan volume."""
    loans = distinct_loans(t.loans.where(F.col("start_date").isNotNull()).select("loan_id", "start_date"))
    return loans.groupBy(F.to_date("start_date").alias("day")).agg(F.count("*").alias("loans"))


@report
def loans_by_weekday(t: Tables, names: Sequence[str] = WEEKDAYS_FR) -> DataFrame:
    """Loans per weekday (1 Sunday to 7 Saturday), and that count divided by the
    number of distinct loan days of all weekdays together (not of that weekday alone),
    so it reads lower than a per-weekday mean.
    """
    daily = _daily_counts(t)
    days = daily.agg(F.count("*").alias("loan_days"))
    per = daily.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("loans").alias("loans"))
    return per.crossJoin(F.broadcast(days)).select(
        "weekday",
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("weekday")).alias("weekday_name"),
        F.col("loans").cast("bigint").alias("loans"),
        ratio("loans", "loan_days").alias("avg_per_day"),
    )


@report
def loans_by_month(t: Tables, as_of: dt.date | str = "2026-02-01") -> DataFrame:
    """Loans per month of the year of ``as_of``; months without loans are absent."""
    year = as_date(as_of).year
    loans = loans_of_year(t.loans.select("loan_id", "start_date"), year)
    return loans.groupBy("year", "month").agg(F.count("*").alias("loans")).select(
        "year", "month", month_name(F.col("month")).alias("month_name"), "loans"
    )


def loan_days(loans: DataFrame) -> DataFrame:
    """Distinct loans with both dates and their length in whole calendar days."""
    both = loans.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return distinct_loans(both).withColumn(
        "days", F.datediff(F.to_date("end_date"), F.to_date("start_date"))
    )


@report
def avg_loan_duration(t: Tables) -> DataFrame:
    """Mean loan length in days over loans with an end date; bad rows count as they are."""
    d = loan_days(t.loans.select("loan_id", "start_date", "end_date"))
    return d.agg(ratio(F.sum("days"), F.count("days")).alias("avg_days"))


@report
def monthly_loan_trend(t: Tables) -> DataFrame:
    """Loans per calendar month, with the previous month that had loans and the % change."""
    daily = _daily_counts(t)
    monthly = daily.groupBy(year_month(F.col("day")).alias("year_month")).agg(
        F.sum("loans").cast("bigint").alias("loans")
    )
    return period_change(monthly, "year_month", "loans", "previous_loans", "change_pct")


@report
def year_coverage(t: Tables, year: int = 2025) -> DataFrame:
    """First and last loan date of ``year`` and its loan count; always one row."""
    loans = loans_of_year(t.loans.select("loan_id", "start_date"), year)
    return loans.agg(
        F.min(F.to_date("start_date")).alias("first_date"),
        F.max(F.to_date("start_date")).alias("last_date"),
        F.count("*").alias("loans"),
    )


@report
def selected_months_summary(t: Tables, year: int = 2025, months: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Loans, distinct members and distinct books for listed months of ``year``."""
    loans = loans_of_year(t.loans.select("loan_id", "member_id", "book_id", "start_date"), year)
    return (
        loans.where(F.col("month").isin(list(months)))
        .groupBy("month")
        .agg(
            F.count("*").alias("loans"),
            F.count_distinct("member_id").alias("members"),
            F.count_distinct("book_id").alias("books"),
        )
    )


# DuckDB statements stating what the reports return with their default parameters.
LOANS_BY_WEEKDAY_SQL = """
WITH d AS (SELECT DISTINCT loan_id, CAST(start_date AS DATE) AS day FROM loans WHERE start_date IS NOT NULL),
n AS (SELECT count(DISTINCT day) AS days FROM d),
w AS (SELECT CAST(dayofweek(day) + 1 AS INTEGER) AS weekday, count(*) AS loans FROM d GROUP BY 1)
SELECT weekday,
       ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][weekday] AS weekday_name,
       loans, CAST(((200 * loans + n.days) // (2 * n.days)) / 100.0 AS DOUBLE) AS avg_per_day
FROM w, n
"""

LOANS_BY_MONTH_SQL = """
WITH y AS (SELECT DISTINCT loan_id, start_date FROM loans
           WHERE start_date >= TIMESTAMP '2026-01-01' AND start_date < TIMESTAMP '2027-01-01')
SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       monthname(start_date) AS month_name, count(*) AS loans
FROM y GROUP BY 1, 2, 3
"""

AVG_LOAN_DURATION_SQL = """
WITH d AS (SELECT DISTINCT loan_id, CAST(date_diff('day', CAST(start_date AS DATE), CAST(end_date AS DATE))
                   AS BIGINT) AS days
           FROM loans WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
a AS (SELECT CAST(sum(days) AS BIGINT) AS s, count(*) AS n FROM d)
SELECT CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DOUBLE) END AS avg_days
FROM a
"""

MONTHLY_LOAN_TREND_SQL = """
WITH d AS (SELECT DISTINCT loan_id, start_date FROM loans WHERE start_date IS NOT NULL),
m AS (SELECT strftime(start_date, '%Y-%m') AS year_month, count(*) AS loans FROM d GROUP BY 1),
p AS (SELECT year_month, loans, lag(loans) OVER (ORDER BY year_month) AS previous_loans FROM m)
SELECT year_month, loans, previous_loans,
       CASE WHEN previous_loans > 0 THEN CAST(sign(loans - previous_loans)
         * ((20000 * abs(loans - previous_loans) + previous_loans) // (2 * previous_loans)) / 100.0 AS DOUBLE)
       END AS change_pct
FROM p
"""

YEAR_COVERAGE_SQL = """
WITH y AS (SELECT DISTINCT loan_id, start_date FROM loans
           WHERE start_date >= TIMESTAMP '2025-01-01' AND start_date < TIMESTAMP '2026-01-01')
SELECT min(CAST(start_date AS DATE)) AS first_date, max(CAST(start_date AS DATE)) AS last_date,
       count(*) AS loans
FROM y
"""

SELECTED_MONTHS_SUMMARY_SQL = """
WITH y AS (SELECT DISTINCT loan_id, member_id, book_id, start_date FROM loans
           WHERE start_date >= TIMESTAMP '2025-01-01' AND start_date < TIMESTAMP '2026-01-01'
             AND month(start_date) IN (1, 2, 3))
SELECT CAST(month(start_date) AS INTEGER) AS month, count(*) AS loans, count(DISTINCT member_id) AS members,
       count(DISTINCT book_id) AS books
FROM y GROUP BY 1
"""
