"""The loan event feed: applying it to the loans export, and reports on the feed itself.

Events are delivered at least once, so re-sent copies (same ``event_id``) count
once, with their earliest ``recorded_at``. ``kind`` is compared trimmed and
without case; events with no kind are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_timestamp, day, seconds_between, ts, year_month
from shelfwise.functions.numeric import pct
from shelfwise.operators.skew import look_up
from shelfwise.plans.changes import MERGE_MEMBER_UPDATES_SQL, merged_members
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.tables import Tables, report

KINDS = ("checkout", "return", "renew")
LOAN_STATE = ["loan_id", "member_id", "book_id", "start_date", "end_date", "renewals", "from_feed"]


def clean_kind(c=None):
    return F.lower(F.trim(c if c is not None else F.col("kind")))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id with a clean kind and its earliest arrival."""
    return first_arrivals(events).withColumn("kind", clean_kind())


EVENT_FIELDS = ["loan_id", "member_id", "book_id", "kind", "event_time", "branch"]


def first_arrivals(events: DataFrame) -> DataFrame:
    """Each event id once, with the values of its earliest-recorded copy; among
    copies recorded at the same instant a known value wins over a null.

    One aggregate with a partial step per task: copies collapse before the shuffle.
    """
    picks = [
        F.min(F.struct("recorded_at", F.col(c).isNull().alias("_null"), F.col(c).alias("v")))["v"].alias(c)
        for c in EVENT_FIELDS
    ]
    return events.groupBy("event_id").agg(*picks, F.min("recorded_at").alias("first_recorded_at"))


def apply_events(loans: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loans after the feed, quarantined returns) from distinct events.

    Everything is an aggregate per loan id, so the result does not depend on the
    order in which events arrived.
    """
    base = distinct_loans(loans.select("loan_id", "member_id", "book_id", "start_date", "end_date"))
    ev = events.where(F.col("kind").isin(*KINDS))
    per_loan = ev.groupBy("loan_id").agg(
        F.min(F.when(F.col("kind") == "checkout", F.struct("event_time", "event_id", "member_id", "book_id"))).alias("co"),
        F.min(F.when(F.col("kind") == "return", F.col("event_time"))).alias("returned_at"),
        F.count_distinct(F.when(F.col("kind") == "renew", F.col("event_id"))).alias("renewals"),
        F.max((F.col("kind") == "return").cast("int")).alias("has_return"),
    )
    joined = base.withColumn("_export", F.lit(True)).join(per_loan, "loan_id", "full")
    known = F.col("_export").isNotNull() | F.col("co").isNotNull()
    applied = joined.where(known).select(
        "loan_id",
        F.when(F.col("_export").isNotNull(), F.col("member_id")).otherwise(F.col("co.member_id")).alias("member_id"),
        F.when(F.col("_export").isNotNull(), F.col("book_id")).otherwise(F.col("co.book_id")).alias("book_id"),
        F.when(F.col("_export").isNotNull(), F.col("start_date")).otherwise(F.col("co.event_time")).alias("start_date"),
        F.coalesce(F.col("end_date"), F.col("returned_at")).alias("end_date"),
        F.coalesce(F.col("renewals"), F.lit(0)).cast("bigint").alias("renewals"),
        F.col("_export").isNull().alias("from_feed"),
    )
    unknown = joined.where(~known & (F.col("has_return") == 1)).select("loan_id")
    quarantine = ev.where(F.col("kind") == "return").join(unknown, "loan_id", "left_semi")
    return applied, quarantine


def applied_loans(t: Tables) -> DataFrame:
    return apply_events(t.loans, distinct_events(t.loan_events))[0]


APPLY_LOAN_EVENTS_SQL = """
WITH b AS (SELECT DISTINCT loan_id, member_id, book_id, start_date, end_date FROM loans),
e AS (SELECT DISTINCT event_id, loan_id, member_id, book_id, lower(trim(kind)) AS kind, event_time FROM loan_events
      WHERE lower(trim(kind)) IN ('checkout', 'return', 'renew')),
c AS (SELECT loan_id, arg_min(member_id, (event_time, event_id)) AS member_id,
             arg_min(book_id, (event_time, event_id)) AS book_id, min(event_time) AS start_date
      FROM e WHERE kind = 'checkout' GROUP BY loan_id),
r AS (SELECT loan_id, min(event_time) AS returned_at FROM e WHERE kind = 'return' GROUP BY loan_id),
n AS (SELECT loan_id, count(DISTINCT event_id) AS renewals FROM e WHERE kind = 'renew' GROUP BY loan_id),
k AS (SELECT loan_id, member_id, book_id, start_date, end_date, false AS from_feed FROM b
      UNION ALL SELECT loan_id, member_id, book_id, start_date, NULL, true FROM c
      WHERE loan_id NOT IN (SELECT loan_id FROM b))
SELECT k.loan_id, k.member_id, k.book_id, k.start_date, coalesce(k.end_date, r.returned_at) AS end_date,
       coalesce(n.renewals, 0) AS renewals, k.from_feed
FROM k LEFT JOIN r ON r.loan_id = k.loan_id LEFT JOIN n ON n.loan_id = k.loan_id
"""


@report
def open_loans_as_of(t: Tables, at: dt.datetime | str = "2026-04-01 00:00:00") -> DataFrame:
    """Loans out at ``at`` after the feed is applied, with days out so far."""
    at_ts = as_timestamp(at)
    loans = applied_loans(t)
    out = loans.where(
        F.col("start_date").isNotNull()
        & (F.col("start_date") <= ts(at_ts))
        & (F.col("end_date").isNull() | (F.col("end_date") > ts(at_ts)))
    )
    return out.select(
        "loan_id", "member_id", "book_id", "start_date",
        F.datediff(day(at_ts.date()), F.to_date("start_date")).alias("days_out"),
    )


OPEN_LOANS_AS_OF_SQL = f"""
WITH a AS ({APPLY_LOAN_EVENTS_SQL})
SELECT loan_id, member_id, book_id, start_date,
       CAST(date_diff('day', CAST(start_date AS DATE), DATE '2026-04-01') AS INTEGER) AS days_out
FROM a WHERE start_date IS NOT NULL AND start_date <= TIMESTAMP '2026-04-01 00:00:00'
  AND (end_date IS NULL OR end_date > TIMESTAMP '2026-04-01 00:00:00')
"""


@report
def overdue_loans_as_of(t: Tables, at: dt.datetime | str = "2026-04-01 00:00:00", loan_days: int = 14) -> DataFrame:
    """Loans still out past their loan period at ``at``, with whom to remind.

    Each renewal up to then adds one loan period. Name and e-mail are the member's current
    ones after the change log; both are null for an unknown, deleted or missing member.
    """
    at_ts = as_timestamp(at)
    renewals = distinct_events(t.loan_events).where((F.col("kind") == "renew") & (F.col("event_time") <= ts(at_ts)))
    renewals = renewals.groupBy("loan_id").agg(F.count("*").alias("renewals"))
    out = open_loans_as_of(t, at).join(renewals, "loan_id", "left").withColumn("renewals", F.coalesce("renewals", F.lit(0).cast("bigint")))
    periods = (loan_days * (1 + F.col("renewals"))).cast("int")
    late = out.withColumn("due_on", F.date_add(F.to_date("start_date"), periods)).where(F.col("due_on") < day(at_ts.date()))
    readers = merged_members(t.members, t.member_updates).select("member_id", "member_name", "email")
    return look_up(late, readers, "member_id", "loan_id").select(
        "loan_id", "member_id", "book_id", "start_date", "renewals", "due_on",
        F.datediff(day(at_ts.date()), "due_on").alias("days_overdue"), "member_name", "email",
    )


OVERDUE_LOANS_AS_OF_SQL = f"""
WITH o AS ({OPEN_LOANS_AS_OF_SQL}), m AS ({MERGE_MEMBER_UPDATES_SQL}),
n AS (SELECT loan_id, count(DISTINCT event_id) AS renewals FROM loan_events
      WHERE lower(trim(kind)) = 'renew' AND event_time <= TIMESTAMP '2026-04-01 00:00:00' GROUP BY loan_id),
d AS (SELECT o.*, coalesce(n.renewals, 0) AS renewals,
             CAST(o.start_date AS DATE) + CAST(14 * (1 + coalesce(n.renewals, 0)) AS INTEGER) AS due_on
      FROM o LEFT JOIN n ON n.loan_id = o.loan_id)
SELECT d.loan_id, d.member_id, d.book_id, d.start_date, d.renewals, d.due_on,
       CAST(date_diff('day', d.due_on, DATE '2026-04-01') AS INTEGER) AS days_overdue, m.member_name, m.email
FROM d LEFT JOIN m ON m.member_id = d.member_id WHERE d.due_on < DATE '2026-04-01'
"""


@report
def availability_mismatch(t: Tables) -> DataFrame:
    """Books whose shelf flag disagrees with their open loans after the feed."""
    loans = applied_loans(t).where(F.col("book_id").isNotNull())
    open_per_book = loans.groupBy("book_id").agg(
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("open_loans"),
        F.max((F.col("start_date").isNotNull() & F.col("end_date").isNull()).cast("int")).alias("_out"),
    )
    books = t.books.where(F.col("available").isNotNull()).select("book_id", "available")
    j = books.join(open_per_book, "book_id", "left").fillna(0, ["open_loans", "_out"])
    issue = (
        F.when((F.col("available") == 1) & (F.col("_out") == 1), F.lit("flagged available but out"))
        .when((F.col("available") == 0) & (F.col("_out") == 0), F.lit("flagged unavailable but in"))
    )
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "book_id", "available", F.col("open_loans").cast("bigint").alias("open_loans"), "issue"
    )


AVAILABILITY_MISMATCH_SQL = f"""
WITH a AS ({APPLY_LOAN_EVENTS_SQL}),
o AS (SELECT book_id, count(*) FILTER (WHERE end_date IS NULL) AS open_loans,
             bool_or(start_date IS NOT NULL AND end_date IS NULL) AS is_out FROM a GROUP BY book_id)
SELECT b.book_id, b.available, coalesce(o.open_loans, 0) AS open_loans,
       CASE WHEN b.available = 1 THEN 'flagged available but out' ELSE 'flagged unavailable but in' END AS issue
FROM books b LEFT JOIN o ON o.book_id = b.book_id
WHERE (b.available = 1 AND coalesce(o.is_out, false)) OR (b.available = 0 AND NOT coalesce(o.is_out, false))
"""


@report
def renewal_rate_by_month(t: Tables) -> DataFrame:
    """Share of feed checkouts renewed at least once, per month of checkout."""
    ev = distinct_events(t.loan_events)
    checkouts = ev.where(F.col("kind") == "checkout").groupBy("loan_id").agg(F.min("event_time").alias("at"))
    renewed = ev.where(F.col("kind") == "renew").select("loan_id").distinct().withColumn("_r", F.lit(1))
    return (
        checkouts.join(renewed, "loan_id", "left")
        .groupBy(year_month(F.col("at")).alias("year_month"))
        .agg(F.count("*").alias("checkouts"), F.count("_r").alias("renewed"))
        .withColumn("renewed_pct", pct("renewed", "checkouts"))
    )


RENEWAL_RATE_BY_MONTH_SQL = """
WITH e AS (SELECT DISTINCT event_id, loan_id, lower(trim(kind)) AS kind, event_time FROM loan_events),
c AS (SELECT loan_id, min(event_time) AS t_at FROM e WHERE kind = 'checkout' GROUP BY loan_id),
x AS (SELECT strftime(t_at, '%Y-%m') AS year_month, count(*) AS checkouts,
             count(*) FILTER (WHERE loan_id IN (SELECT loan_id FROM e WHERE kind = 'renew')) AS renewed
      FROM c GROUP BY 1)
SELECT year_month, checkouts, renewed,
       CAST(((20000 * renewed + checkouts) // (2 * checkouts)) / 100.0 AS DOUBLE) AS renewed_pct FROM x
"""


@report
def branch_monthly_events(t: Tables) -> DataFrame:
    """Distinct events per branch, month and clean kind."""
    ev = first_arrivals(t.loan_events).withColumn("kind", clean_kind())
    return ev.groupBy("branch", year_month(F.col("event_time")).alias("year_month"), "kind").agg(
        F.count("*").alias("events")
    )


BRANCH_MONTHLY_EVENTS_SQL = """
SELECT branch, strftime(event_time, '%Y-%m') AS year_month, lower(trim(kind)) AS kind, count(*) AS events
FROM (SELECT DISTINCT ON (event_id) * FROM loan_events ORDER BY event_id, recorded_at) GROUP BY 1, 2, 3
"""


@report
def late_event_report(t: Tables) -> DataFrame:
    """Per day of event: events, those over 1 hour and over 3 days late, and the largest delay."""
    ev = t.loan_events.groupBy("event_id").agg(
        F.first("event_time").alias("event_time"), F.min("recorded_at").alias("recorded_at")
    )
    delay = seconds_between(F.col("event_time"), F.col("recorded_at"))
    ev = ev.withColumn("_delay", delay.cast("bigint"))
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("events"),
        F.count(F.when(F.col("_delay") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("_delay") > 259200, 1)).alias("late_3d"),
        F.max("_delay").alias("max_delay_seconds"),
    )


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT event_id, min(event_time) AS event_time, min(recorded_at) AS recorded_at FROM loan_events GROUP BY 1),
d AS (SELECT event_time, CAST(trunc((epoch_us(recorded_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay FROM e)
SELECT CAST(event_time AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 259200) AS late_3d, max(delay) AS max_delay_seconds
FROM d GROUP BY 1
"""


@report
def branch_load_by_hour(t: Tables) -> DataFrame:
    """Distinct events of every kind per branch, weekday (1 is Sunday) and hour, to staff each desk."""
    ev = first_arrivals(t.loan_events)
    return ev.groupBy("branch", F.dayofweek("event_time").alias("weekday"), F.hour("event_time").alias("hour")).agg(
        F.count("*").alias("events")
    )


BRANCH_LOAD_BY_HOUR_SQL = """
SELECT branch, CAST(dayofweek(event_time) + 1 AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS events
FROM (SELECT DISTINCT ON (event_id) * FROM loan_events ORDER BY event_id, recorded_at) GROUP BY 1, 2, 3
"""


@report
def branch_return_flows(t: Tables) -> DataFrame:
    """Loans by the branch that lent them and the branch that took them back.

    A loan's branches are those of its earliest checkout and earliest return; a loan
    without either is left out.
    """
    def first(kind: str):
        return F.min(F.when(F.col("kind") == kind, F.struct("event_time", "event_id", "branch")))

    per_loan = distinct_events(t.loan_events).groupBy("loan_id").agg(first("checkout").alias("lent"), first("return").alias("back"))
    both = per_loan.where(F.col("lent").isNotNull() & F.col("back").isNotNull())
    return both.groupBy(F.col("lent.branch").alias("from_branch"), F.col("back.branch").alias("to_branch")).agg(F.count("*").alias("loans"))


BRANCH_RETURN_FLOWS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, loan_id, lower(trim(kind)) AS kind, event_time, branch
           FROM loan_events ORDER BY event_id, recorded_at),
f AS (SELECT DISTINCT ON (loan_id, kind) * FROM e WHERE kind IN ('checkout', 'return') ORDER BY loan_id, kind, event_time, event_id)
SELECT c.branch AS from_branch, r.branch AS to_branch, count(*) AS loans
FROM f c JOIN f r ON r.loan_id = c.loan_id WHERE c.kind = 'checkout' AND r.kind = 'return' GROUP BY 1, 2
"""
