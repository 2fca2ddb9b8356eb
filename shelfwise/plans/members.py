"""Member activity reports: counts, borrowing totals, top and inactive members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, day, in_month
from shelfwise.functions.numeric import ratio
from shelfwise.functions.text import blind_key
from shelfwise.operators.strings import ordered_concat
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.tables import Tables, report


@report
def member_count(t: Tables) -> DataFrame:
    """Number of members (one row)."""
    return t.members.agg(F.count("*").alias("total_members"))


MEMBER_COUNT_SQL = "SELECT count(*) AS total_members FROM members"


def _loans_per_member(loans: DataFrame) -> DataFrame:
    # Per-partition partial counts go through the shuffle, so a member holding a
    # large share of all loans still arrives as one row per map task.
    return distinct_loans(loans.select("loan_id", "member_id")).groupBy("member_id").agg(
        F.count("*").alias("loans")
    )


@report
def loans_per_member(t: Tables) -> DataFrame:
    """Distinct loans per member id found in loans; a null id is one group."""
    return _loans_per_member(t.loans)


LOANS_PER_MEMBER_SQL = """
SELECT member_id, count(DISTINCT loan_id) AS loans FROM loans GROUP BY member_id
"""


@report
def avg_loans_per_borrower(t: Tables) -> DataFrame:
    """Mean loans per member id appearing in loans, to 4 places.

    Members without loans are not in the denominator.
    """
    per = _loans_per_member(t.loans)
    return per.agg(ratio(F.sum("loans"), F.count("*"), 4).alias("avg_loans"))


AVG_LOANS_PER_BORROWER_SQL = """
WITH p AS (SELECT member_id, count(DISTINCT loan_id) AS n FROM loans GROUP BY member_id)
SELECT CAST(sign(sum(n)) * ((20000 * abs(sum(n)) + count(*)) // (2 * count(*))) / 10000.0 AS DOUBLE)
       AS avg_loans
FROM p
"""


@report
def frequent_borrowers(t: Tables, min_loans: int = 3) -> DataFrame:
    """Member ids with at least ``min_loans`` distinct loans."""
    return _loans_per_member(t.loans).where(F.col("loans") >= min_loans)


FREQUENT_BORROWERS_SQL = """
SELECT member_id, count(DISTINCT loan_id) AS loans FROM loans GROUP BY member_id
HAVING count(DISTINCT loan_id) >= 3
"""


@report
def member_loan_totals(t: Tables) -> DataFrame:
    """Every member with their loan count, 0 for members who never borrowed."""
    per = _loans_per_member(t.loans.where(F.col("member_id").isNotNull()))
    return (
        t.members.select("member_id", "member_name")
        .join(per, "member_id", "left")
        .withColumn("loans", F.coalesce("loans", F.lit(0)).cast("bigint"))
    )


MEMBER_LOAN_TOTALS_SQL = """
SELECT m.member_id, m.member_name, CAST(count(DISTINCT l.loan_id) AS BIGINT) AS loans
FROM members m LEFT JOIN loans l ON l.member_id = m.member_id
GROUP BY m.member_id, m.member_name
"""


@report
def top_members(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` members of members with most loans, ties by member id."""
    per = _loans_per_member(t.loans.where(F.col("member_id").isNotNull()))
    ranked = (
        per.join(t.members.select("member_id", "member_name"), "member_id")
        .orderBy(F.desc("loans"), F.asc("member_id"))
        .limit(k)
    )
    # Only k rows are left, so an unpartitioned window is cheap here.
    w = Window.orderBy(F.desc("loans"), F.asc("member_id"))
    return ranked.select(
        F.row_number().over(w).alias("rank"), "member_id", "member_name", "loans"
    )


TOP_MEMBERS_SQL = """
WITH p AS (
  SELECT m.member_id, m.member_name, count(DISTINCT l.loan_id) AS loans
  FROM loans l JOIN members m ON m.member_id = l.member_id
  GROUP BY m.member_id, m.member_name)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, member_id) AS INTEGER) AS rank,
       member_id, member_name, loans
FROM p ORDER BY loans DESC, member_id LIMIT 3
"""


@report
def inactive_members(t: Tables, as_of: dt.date | str = "2026-02-01", days: int = 180) -> DataFrame:
    """Members who never borrowed or whose last loan began more than ``days`` before ``as_of``.

    Loans after ``as_of`` still count as the last loan.
    """
    last = (
        t.loans.where(F.col("start_date").isNotNull() & F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.max(F.to_date("start_date")).alias("last_loan"))
    )
    out = (
        t.members.select("member_id", "member_name")
        .join(last, "member_id", "left")
        .withColumn("days_inactive", F.datediff(day(as_date(as_of)), F.col("last_loan")))
    )
    return out.where(F.col("last_loan").isNull() | (F.col("days_inactive") > days))


INACTIVE_MEMBERS_SQL = """
WITH last AS (
  SELECT member_id, max(CAST(start_date AS DATE)) AS last_loan
  FROM loans WHERE start_date IS NOT NULL GROUP BY member_id)
SELECT m.member_id, m.member_name, last.last_loan,
       CAST(date_diff('day', last.last_loan, DATE '2026-02-01') AS INTEGER) AS days_inactive
FROM members m LEFT JOIN last ON last.member_id = m.member_id
WHERE last.last_loan IS NULL OR date_diff('day', last.last_loan, DATE '2026-02-01') > 180
"""


@report
def daily_borrowers(t: Tables, year: int = 2025, month: int = 1) -> DataFrame:
    """Per day of a month: loans by known members and their distinct names.

    Names are compared and sorted trimmed, ignoring case and accents; each is
    printed in one of its stored spellings.
    """
    loans = distinct_loans(
        t.loans.where(in_month(F.col("start_date"), year, month)).select("loan_id", "member_id", "start_date")
    )
    # One row per day and member reaches the join, however much a member borrows.
    daily = loans.groupBy(F.to_date("start_date").alias("day"), "member_id").agg(F.count("*").alias("n"))
    known = daily.join(t.members.select("member_id", "member_name"), "member_id")
    counts = known.groupBy("day").agg(F.sum("n").alias("loans"))
    names = (
        known.where(F.col("member_name").isNotNull())
        .groupBy("day", blind_key(F.col("member_name")).alias("name_key"))
        .agg(F.min("member_name").alias("member_name"))
    )
    listed = ordered_concat(names, ["day"], F.col("member_name"), ["name_key"], ", ", "member_names")
    distinct = names.groupBy("day").agg(F.count("*").alias("distinct_names"))
    return (
        counts.join(distinct, "day", "left")
        .join(listed, "day", "left")
        .select(
            "day",
            "loans",
            F.coalesce("distinct_names", F.lit(0)).cast("bigint").alias("distinct_names"),
            "member_names",
        )
    )
