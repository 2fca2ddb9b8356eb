"""Borrowing patterns: durations, hours, gaps, stock on loan, cohorts and rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, day, seconds_between, ts, year_month
from shelfwise.functions.numeric import pct, ratio
from shelfwise.operators.segments import gap_stats, running_peak, sessions
from shelfwise.operators.trend import period_change
from shelfwise.plans.common import distinct_loans, with_category
from shelfwise.plans.trends import loan_days
from shelfwise.sources.tables import Tables, report


def _dated(loans: DataFrame, *cols: str) -> DataFrame:
    """Distinct loans with a start date, keeping ``cols``."""
    return distinct_loans(loans.where(F.col("start_date").isNotNull()).select("loan_id", "start_date", *cols))


@report
def loan_duration_histogram(t: Tables) -> DataFrame:
    """Returned loans per length in whole days, with each length's share."""
    d = loan_days(t.loans.select("loan_id", "start_date", "end_date"))
    hist = d.groupBy("days").agg(F.count("*").alias("loans"))
    total = hist.agg(F.sum("loans").alias("_all"))
    return hist.crossJoin(F.broadcast(total)).select("days", "loans", pct("loans", "_all").alias("share_pct"))


LOAN_DURATION_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT loan_id, CAST(date_diff('day', CAST(start_date AS DATE), CAST(end_date AS DATE)) AS INTEGER) AS days
           FROM loans WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
h AS (SELECT days, count(*) AS loans FROM d GROUP BY days),
n AS (SELECT sum(loans) AS total FROM h)
SELECT days, loans, CAST(((20000 * loans + total) // (2 * total)) / 100.0 AS DOUBLE) AS share_pct FROM h, n
"""


@report
def return_time_curves(t: Tables, as_of: dt.date | str = "2026-02-01") -> DataFrame:
    """Per member category, the share of loans still out after each number of days on which some came back.

    Loans not returned by the end of ``as_of`` count as long as they have been watched
    (Kaplan-Meier estimate), so recent loans don't make returns look slower or faster than
    they are. Loans that end before they begin are left out.
    """
    as_of = as_date(as_of)
    end = ts(as_of + dt.timedelta(days=1))
    begun = t.loans.where((F.col("start_date") < end) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    back = F.coalesce(F.col("end_date") < end, F.lit(False))
    days = F.datediff(F.when(back, F.col("end_date").cast("date")).otherwise(day(as_of)), F.col("start_date").cast("date"))
    # A member has a row for each length at most, so a busy one reaches the join as few rows.
    lengths = distinct_loans(begun.select("loan_id", "member_id", "start_date", "end_date")).groupBy("member_id", days.alias("days")).agg(
        F.count("*").alias("loans"), F.count_if(back).alias("returned")
    )
    lengths = with_category(lengths, t.members).groupBy("category", "days").agg(F.sum("loans").alias("loans"), F.sum("returned").alias("returned"))
    # One row for each category and day of the loans' span is left.
    longer = Window.partitionBy("category").orderBy(F.desc("days"))
    so_far = Window.partitionBy("category").orderBy("days")
    curve = lengths.withColumn("at_risk", F.sum("loans").over(longer)).where(F.col("returned") > 0)
    return curve.select("category", "days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("still_out"))


RETURN_TIME_CURVES_SQL = """
WITH l AS (SELECT DISTINCT loan_id, member_id, CAST(start_date AS DATE) AS first_day, CAST(end_date AS DATE) AS last_day FROM loans
           WHERE CAST(start_date AS DATE) <= DATE '2026-02-01' AND (end_date IS NULL OR end_date >= start_date)),
d AS (SELECT coalesce(m.category, 'unknown') AS category, coalesce(last_day <= DATE '2026-02-01', false) AS back,
             CAST(date_diff('day', first_day, CASE WHEN last_day <= DATE '2026-02-01' THEN last_day ELSE DATE '2026-02-01' END) AS INTEGER) AS days
      FROM l LEFT JOIN members m ON m.member_id = l.member_id),
n AS (SELECT category, days, count(*) AS loans, count(*) FILTER (WHERE back) AS returned FROM d GROUP BY 1, 2),
r AS (SELECT category, days, CAST(sum(loans) OVER (PARTITION BY category ORDER BY days DESC) AS BIGINT) AS at_risk, returned FROM n)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY days) AS still_out FROM r WHERE returned > 0
"""


@report
def loans_by_hour_weekday(t: Tables) -> DataFrame:
    """Loans per weekday (1 Sunday) and hour of checkout."""
    loans = _dated(t.loans)
    return loans.groupBy(F.dayofweek("start_date").alias("weekday"), F.hour("start_date").alias("hour")).agg(
        F.count("*").alias("loans")
    )


LOANS_BY_HOUR_WEEKDAY_SQL = """
SELECT CAST(dayofweek(start_date) + 1 AS INTEGER) AS weekday, CAST(hour(start_date) AS INTEGER) AS hour,
       count(*) AS loans
FROM (SELECT DISTINCT loan_id, start_date FROM loans WHERE start_date IS NOT NULL) GROUP BY 1, 2
"""


@report
def zero_loan_days(t: Tables, min_days: int = 1) -> DataFrame:
    """Runs of days without loans between the first and last loan day.

    Works on the distinct loan days, whose number is bounded by the calendar
    span, not by the number of loans.
    """
    days = t.loans.where(F.col("start_date").isNotNull()).select(F.to_date("start_date").alias("day")).distinct()
    nxt = F.lead("day").over(Window.orderBy("day"))
    gaps = days.withColumn("_next", nxt).where(F.datediff("_next", "day") > 1)
    out = gaps.select(
        F.date_add("day", 1).alias("first_day"),
        F.date_sub("_next", 1).alias("last_day"),
        (F.datediff("_next", "day") - 1).alias("days"),
    )
    return out.where(F.col("days") >= min_days)


ZERO_LOAN_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(start_date AS DATE) AS day FROM loans WHERE start_date IS NOT NULL),
n AS (SELECT day, lead(day) OVER (ORDER BY day) AS nxt FROM d)
SELECT CAST(day + INTERVAL 1 DAY AS DATE) AS first_day, CAST(nxt - INTERVAL 1 DAY AS DATE) AS last_day,
       CAST(date_diff('day', day, nxt) - 1 AS INTEGER) AS days
FROM n WHERE date_diff('day', day, nxt) > 1
"""


@report
def loans_by_publication_decade(t: Tables) -> DataFrame:
    """Loans per year and decade of publication of the borrowed book.

    Loans are counted per (year, book) first; the catalog join then sees one row
    per book and year.
    """
    loans = _dated(t.loans.where(F.col("book_id").isNotNull()), "book_id")
    per_book = loans.groupBy(F.year("start_date").alias("year"), "book_id").agg(F.count("*").alias("n"))
    dated_books = t.books.where(F.col("published_year").isNotNull() & (F.col("published_year") != 0)).select(
        "book_id", (F.floor(F.col("published_year") / 10) * 10).cast("int").alias("decade")
    )
    return (
        per_book.join(dated_books, "book_id")
        .groupBy("year", "decade")
        .agg(F.sum("n").cast("bigint").alias("loans"), F.count("*").alias("books"))
    )


LOANS_BY_PUBLICATION_DECADE_SQL = """
SELECT CAST(year(l.start_date) AS INTEGER) AS year, CAST(b.published_year // 10 * 10 AS INTEGER) AS decade,
       count(*) AS loans, count(DISTINCT l.book_id) AS books
FROM (SELECT DISTINCT loan_id, book_id, start_date FROM loans WHERE start_date IS NOT NULL) l
JOIN books b ON b.book_id = l.book_id
WHERE b.published_year IS NOT NULL AND b.published_year <> 0
GROUP BY 1, 2
"""


@report
def loans_out_daily(t: Tables) -> DataFrame:
    """Loans out at the end of each day of the export span, with starts and returns.

    Starts and returns are counted per day and accumulated over the calendar, so
    the running totals see a few thousand rows whatever the number of loans.
    """
    loans = distinct_loans(
        t.loans.where(
            F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
        ).select("loan_id", "start_date", "end_date")
    )
    started = loans.groupBy(F.to_date("start_date").alias("day")).agg(F.count("*").alias("started"))
    returned = (
        loans.where(F.col("end_date").isNotNull())
        .groupBy(F.to_date("end_date").alias("day"))
        .agg(F.count("*").alias("returned"))
    )
    span = started.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    daily = (
        calendar.join(started, "day", "left")
        .join(returned, "day", "left")
        .fillna(0, ["started", "returned"])
    )
    # Returns before the span cannot exist (a return never precedes its start).
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        (F.sum("started").over(w) - F.sum("returned").over(w)).cast("bigint").alias("loans_out"),
        F.col("started").cast("bigint").alias("started"),
        F.col("returned").cast("bigint").alias("returned"),
    )


LOANS_OUT_DAILY_SQL = """
WITH l AS (SELECT DISTINCT loan_id, CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e FROM loans
           WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
c AS (SELECT CAST(unnest(generate_series(min(s), max(s), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT c.day,
       (SELECT count(*) FROM l WHERE l.s <= c.day AND (l.e IS NULL OR l.e > c.day)) AS loans_out,
       (SELECT count(*) FROM l WHERE l.s = c.day) AS started,
       (SELECT count(*) FROM l WHERE l.e = c.day) AS returned
FROM c
"""


@report
def member_peak_concurrent_loans(t: Tables) -> DataFrame:
    """Per member, the most loans held at once and the earliest instant of that peak.

    A loan is held from its start (included) to its end (excluded). The sweep runs
    on range-partitioned segments, so a member with a large share of all loans is
    spread over many tasks.
    """
    loans = distinct_loans(
        t.loans.where(
            F.col("member_id").isNotNull()
            & F.col("start_date").isNotNull()
            & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
        ).select("loan_id", "member_id", "start_date", "end_date")
    )
    starts = loans.select("member_id", F.col("start_date").alias("at"), F.lit(1).alias("delta"))
    ends = loans.where(F.col("end_date").isNotNull()).select(
        "member_id", F.col("end_date").alias("at"), F.lit(-1).alias("delta")
    )
    peaks = running_peak(starts.unionByName(ends), "member_id", "at", "delta")
    counts = loans.groupBy("member_id").agg(F.count("*").alias("loans"))
    return counts.join(peaks, "member_id").select(
        "member_id", "loans", F.col("peak").cast("bigint").alias("peak"), F.col("peak_at")
    )


MEMBER_PEAK_CONCURRENT_LOANS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, member_id, start_date, end_date FROM loans
           WHERE member_id IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
e AS (SELECT member_id, start_date AS t_at, 1 AS delta FROM l
      UNION ALL SELECT member_id, end_date, -1 FROM l WHERE end_date IS NOT NULL),
r AS (SELECT member_id, t_at, sum(delta) OVER (PARTITION BY member_id ORDER BY t_at, delta
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM e),
p AS (SELECT member_id, max(level) AS peak FROM r GROUP BY member_id),
c AS (SELECT member_id, count(*) AS loans FROM l GROUP BY member_id)
SELECT c.member_id, c.loans, CAST(p.peak AS BIGINT) AS peak, min(r.t_at) AS peak_at
FROM c JOIN p ON p.member_id = c.member_id JOIN r ON r.member_id = p.member_id AND r.level = p.peak
GROUP BY c.member_id, c.loans, p.peak
"""


@report
def member_borrow_gaps(t: Tables) -> DataFrame:
    """Per member with two loans or more: mean and largest days between consecutive loans.

    The mean is (last day - first day) / (loans - 1), since consecutive gaps add
    up to the whole span; the largest gap is found segment by segment.
    """
    loans = _dated(t.loans.where(F.col("member_id").isNotNull()), "member_id")
    days = loans.select("member_id", F.datediff(F.to_date("start_date"), F.lit("1970-01-01").cast("date")).alias("d"))
    g = gap_stats(days, "member_id", "d")
    return g.where(F.col("n") >= 2).select(
        "member_id",
        F.col("n").cast("bigint").alias("loans"),
        ratio(F.col("last") - F.col("first"), F.col("n") - 1).alias("avg_gap_days"),
        F.col("max_gap").cast("int").alias("max_gap_days"),
    )


MEMBER_BORROW_GAPS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, member_id, CAST(start_date AS DATE) AS d FROM loans
           WHERE member_id IS NOT NULL AND start_date IS NOT NULL),
g AS (SELECT member_id, d, date_diff('day', lag(d) OVER (PARTITION BY member_id ORDER BY d), d) AS gap FROM l),
s AS (SELECT member_id, count(*) AS loans, date_diff('day', min(d), max(d)) AS span, max(gap) AS max_gap
      FROM g GROUP BY member_id HAVING count(*) >= 2)
SELECT member_id, loans,
       CAST(((200 * span + (loans - 1)) // (2 * (loans - 1))) / 100.0 AS DOUBLE) AS avg_gap_days,
       CAST(max_gap AS INTEGER) AS max_gap_days
FROM s
"""


@report
def library_visits(t: Tables, gap_minutes: int = 30) -> DataFrame:
    """Each member's checkouts grouped into visits; a gap over ``gap_minutes`` starts a new visit."""
    loans = _dated(t.loans.where(F.col("member_id").isNotNull()), "member_id")
    s = sessions(loans.select("member_id", "start_date"), "member_id", "start_date", gap_minutes * 60)
    return s.groupBy("member_id", F.col("session_start").alias("visit_start")).agg(
        F.max("start_date").alias("visit_end"), F.count("*").alias("loans")
    )


LIBRARY_VISITS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, member_id, start_date FROM loans WHERE member_id IS NOT NULL AND start_date IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(start_date) OVER w IS NULL
                       OR start_date - lag(start_date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
      FROM l WINDOW w AS (PARTITION BY member_id ORDER BY start_date)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY member_id ORDER BY start_date, loan_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM o)
SELECT member_id, min(start_date) AS visit_start, max(start_date) AS visit_end, count(*) AS loans
FROM v GROUP BY member_id, visit
"""


@report
def cohort_retention(t: Tables) -> DataFrame:
    """Members by month of first loan, and how many borrow in each later month."""
    loans = _dated(t.loans.where(F.col("member_id").isNotNull()), "member_id")
    active = loans.select("member_id", F.trunc(F.to_date("start_date"), "month").alias("m")).distinct()
    first = active.groupBy("member_id").agg(F.min("m").alias("c"))
    sized = first.groupBy("c").agg(F.count("*").alias("cohort_size"))
    counts = (
        active.join(first, "member_id")
        .groupBy("c", F.months_between("m", "c").cast("int").alias("month_offset"))
        .agg(F.count("*").alias("active"))
    )
    return counts.join(F.broadcast(sized), "c").select(
        year_month(F.col("c")).alias("cohort"), "month_offset", "active", "cohort_size",
        pct("active", "cohort_size").alias("active_pct"),
    )


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT member_id, date_trunc('month', start_date) AS m FROM loans
           WHERE member_id IS NOT NULL AND start_date IS NOT NULL),
f AS (SELECT member_id, min(m) AS c FROM a GROUP BY member_id),
z AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c),
x AS (SELECT f.c, CAST(date_diff('month', f.c, a.m) AS INTEGER) AS month_offset, count(*) AS active
      FROM a JOIN f ON f.member_id = a.member_id GROUP BY 1, 2)
SELECT strftime(x.c, '%Y-%m') AS cohort, month_offset, active, cohort_size,
       CAST(((20000 * active + cohort_size) // (2 * cohort_size)) / 100.0 AS DOUBLE) AS active_pct
FROM x JOIN z ON z.c = x.c
"""


@report
def loans_rollup_category_month(t: Tables) -> DataFrame:
    """Loans and borrowers by member category and month, with subtotals per category and
    year, per category, per month, per year and a grand total.

    Loans are first counted per (member, month), so the rollup sees one row per
    borrower and month.
    """
    loans = _dated(t.loans, "member_id")
    month = [F.year("start_date").alias("year"), F.month("start_date").alias("month")]
    per = loans.groupBy("member_id", *month).agg(F.count("*").alias("n"))
    tagged = with_category(per, t.members)
    sets = [["category", "year", "month"], ["category", "year"], ["category"], ["year", "month"], ["year"], []]
    return tagged.groupingSets([[F.col(c) for c in s] for s in sets], "category", "year", "month").agg(
        F.sum("n").cast("bigint").alias("loans"), F.count_distinct("member_id").alias("members")
    )


LOANS_ROLLUP_CATEGORY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT loan_id, member_id, start_date FROM loans WHERE start_date IS NOT NULL),
x AS (SELECT coalesce(m.category, 'unknown') AS category, CAST(year(l.start_date) AS INTEGER) AS year,
             CAST(month(l.start_date) AS INTEGER) AS month, l.member_id
      FROM l LEFT JOIN members m ON m.member_id = l.member_id)
SELECT category, year, month, count(*) AS loans, count(DISTINCT member_id) AS members FROM x
GROUP BY GROUPING SETS ((category, year, month), (category, year), (category), (year, month), (year), ())
"""


@report
def member_category_trend(t: Tables) -> DataFrame:
    """Loans per member category and month, with the category's previous month that had loans
    and the percentage change, to follow how each audience's borrowing moves."""
    per = _dated(t.loans, "member_id").groupBy("member_id", year_month(F.col("start_date")).alias("year_month")).agg(F.count("*").alias("n"))
    monthly = with_category(per, t.members).groupBy("category", "year_month").agg(F.sum("n").cast("bigint").alias("loans"))
    return period_change(monthly, "year_month", "loans", "previous_loans", "change_pct", by=["category"])


MEMBER_CATEGORY_TREND_SQL = """
WITH l AS (SELECT DISTINCT loan_id, member_id, start_date FROM loans WHERE start_date IS NOT NULL),
x AS (SELECT coalesce(m.category, 'unknown') AS category, strftime(l.start_date, '%Y-%m') AS year_month, count(*) AS loans
      FROM l LEFT JOIN members m ON m.member_id = l.member_id GROUP BY 1, 2),
p AS (SELECT *, lag(loans) OVER (PARTITION BY category ORDER BY year_month) AS previous_loans FROM x)
SELECT *, CAST(round(CAST((loans - previous_loans) * 100 AS DECIMAL(18, 6)) / previous_loans, 2) AS DOUBLE) AS change_pct FROM p
"""


@report
def late_loan_arrivals(t: Tables, lag_days: int = 1) -> DataFrame:
    """Per month of start: loans, those recorded more than ``lag_days`` after they began,
    the largest lag in whole days and the latest arrival."""
    loans = _dated(t.loans, "recorded_at")
    lag = seconds_between(F.col("start_date"), F.col("recorded_at"))
    return loans.groupBy(year_month(F.col("start_date")).alias("year_month")).agg(
        F.count("*").alias("loans"),
        F.count(F.when(lag > lag_days * 86_400, 1)).alias("late_loans"),
        F.max((lag / 86_400).cast("bigint")).cast("int").alias("max_lag_days"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


LATE_LOAN_ARRIVALS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, start_date, recorded_at FROM loans WHERE start_date IS NOT NULL),
x AS (SELECT *, epoch_us(recorded_at) - epoch_us(start_date) AS lag_us FROM l)
SELECT strftime(start_date, '%Y-%m') AS year_month, count(*) AS loans,
       count(*) FILTER (WHERE lag_us > 86400000000) AS late_loans,
       CAST(max(trunc(lag_us / 86400000000)) AS INTEGER) AS max_lag_days, max(recorded_at) AS last_recorded_at
FROM x GROUP BY 1
"""
