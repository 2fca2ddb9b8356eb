"""The monthly report of a year and the stages it is built from.

Every stage keys its rows by (year, month). The per-book counts are the one wide
aggregate; everything that reaches the final assembly has at most a handful of
rows per month and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import MONTHS_FR
from shelfwise.functions.numeric import pct, ratio
from shelfwise.operators.calendar import fill_calendar, month_calendar
from shelfwise.operators.ranking import top_k_per_group
from shelfwise.operators.segments import row_number_by
from shelfwise.operators.strings import ordered_concat
from shelfwise.plans.catalog import book_count
from shelfwise.plans.common import loans_of_year
from shelfwise.sources.tables import Tables, report

NO_LOANS_TEXT = "Aucun emprunt ce mois"

# Activity bands of the activity report: (lowest loan count, label), highest first.
ACTIVITY_LEVELS = (
    (50, "Forte activité"),
    (10, "Activité modérée"),
    (1, "Faible activité"),
    (0, "Aucune activité"),
)

_KEYS = ["year", "month"]


def _rank_order():
    return [F.desc("loans"), F.asc_nulls_first("book_id")]


def _monthly_stats(year_loans: DataFrame) -> DataFrame:
    return year_loans.groupBy(*_KEYS).agg(
        F.count("*").alias("loans"), F.count_distinct("member_id").alias("active_members")
    ).withColumn("loans_per_member", ratio("loans", "active_members"))


@report
def monthly_stats(t: Tables, year: int = 2025) -> DataFrame:
    """Loans, active members and loans per member for each month of ``year`` with loans."""
    return _monthly_stats(loans_of_year(t.loans.select("loan_id", "member_id", "start_date"), year))


def _monthly_book_counts(year_loans: DataFrame) -> DataFrame:
    return year_loans.groupBy("year", "month", "book_id").agg(F.count("*").alias("loans"))


@report
def monthly_book_counts(t: Tables, year: int = 2025) -> DataFrame:
    """Loans per month and book id of ``year``; a null book id is one group."""
    return _monthly_book_counts(loans_of_year(t.loans.select("loan_id", "book_id", "start_date"), year))


@report
def monthly_book_ranks(t: Tables, year: int = 2025) -> DataFrame:
    """Each month's books ranked 1, 2, 3... by loans, then book id (null first).

    Ranks are numbered segment by segment, so a month with very many borrowed
    books is not sorted in a single task.
    """
    return row_number_by(monthly_book_counts(t, year), _KEYS, _rank_order())


def _top_entries(t: Tables, counts: DataFrame, k: int) -> DataFrame:
    """Ranks 1 to ``k`` with a title, as ``Title (n)`` entries.

    Titles are looked up after ranking, so a book missing from books still uses
    up its rank.
    """
    top = top_k_per_group(counts, _KEYS, _rank_order(), k)
    titled = top.join(t.books.where(F.col("title").isNotNull()).select("book_id", "title"), "book_id")
    return titled.withColumn("entry", F.concat("title", F.lit(" ("), F.col("loans").cast("string"), F.lit(")")))


def _monthly_top_books(t: Tables, counts: DataFrame, k: int) -> DataFrame:
    return ordered_concat(_top_entries(t, counts, k), _KEYS, F.col("entry"), ["rank"], ", ", "top_books")


@report
def monthly_top_books(t: Tables, year: int = 2025, k: int = 3) -> DataFrame:
    """Each month's top-``k`` titles with their loan counts, as one text."""
    return _monthly_top_books(t, monthly_book_counts(t, year), k)


def _books_borrowed(counts: DataFrame) -> DataFrame:
    # Distinct books per month, read off the per-book counts: no second distinct pass.
    return counts.groupBy(*_KEYS).agg(F.count("book_id").alias("books_borrowed"))


@report
def monthly_books_borrowed(t: Tables, year: int = 2025) -> DataFrame:
    """Distinct book ids borrowed per month of ``year``, unknown ids included."""
    return _books_borrowed(monthly_book_counts(t, year))


def _coverage(counts: DataFrame, total: DataFrame) -> DataFrame:
    return (
        _books_borrowed(counts)
        .crossJoin(F.broadcast(total))
        .withColumn("borrowed_pct", pct("books_borrowed", "total_books"))
    )


@report
def monthly_catalog_coverage(t: Tables, year: int = 2025) -> DataFrame:
    """Distinct books borrowed per month as a % of the catalog size."""
    return _coverage(monthly_book_counts(t, year), book_count(t))


def report_frame(t: Tables, period_loans: DataFrame, years, k: int = 3) -> DataFrame:
    """The monthly report of every month of ``years`` from distinct loans with
    ``year`` and ``month`` columns; months without loans are filled in."""
    counts = _monthly_book_counts(period_loans)
    total = book_count(t)
    stats = _monthly_stats(period_loans)
    coverage = _coverage(counts, total).drop("total_books")
    tops = _monthly_top_books(t, counts, k)
    out = fill_calendar(
        month_calendar(t.spark, years),
        [stats, coverage, tops],
        _KEYS,
        {
            "loans": 0,
            "active_members": 0,
            "loans_per_member": 0.0,
            "borrowed_pct": 0.0,
            "books_borrowed": 0,
            "top_books": NO_LOANS_TEXT,
        },
    )
    return out.crossJoin(F.broadcast(total)).select(*_report_columns())


def _report_columns():
    return [
        "year", "month", "month_name",
        F.col("loans").cast("bigint").alias("loans"),
        F.col("active_members").cast("bigint").alias("active_members"),
        "loans_per_member", "borrowed_pct",
        F.col("books_borrowed").cast("bigint").alias("books_borrowed"),
        "total_books", "top_books",
    ]


@report
def monthly_report(t: Tables, year: int = 2025, k: int = 3) -> DataFrame:
    """Twelve rows for ``year``: loans, active members, loans per member, catalog
    coverage and the top-``k`` titles, months without loans included."""
    year_loans = loans_of_year(t.loans.select("loan_id", "member_id", "book_id", "start_date"), year)
    return report_frame(t, year_loans, [year], k)


def activity_level(loans, levels=ACTIVITY_LEVELS):
    """Label of a month's loan count from bands of (lowest count, label)."""
    expr = None
    for low, label in levels:
        cond = loans >= low
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


@report
def monthly_activity_report(
    t: Tables,
    year: int = 2025,
    months: Sequence[int] = (1, 2, 3),
    k: int = 3,
    levels=ACTIVITY_LEVELS,
    sep: str = " | ",
    empty_text: str = "N/A",
) -> DataFrame:
    """Listed months of ``year`` with French names, an activity level and the top titles.

    Equal ``Title (n)`` entries (same title and count) are listed once, at their best rank.
    """
    year_loans = loans_of_year(t.loans.select("loan_id", "member_id", "book_id", "start_date"), year)
    year_loans = year_loans.where(F.col("month").isin(list(months)))
    stats = _monthly_stats(year_loans)
    entries = _top_entries(t, _monthly_book_counts(year_loans), k)
    entries = entries.groupBy("year", "month", "entry").agg(F.min("rank").alias("rank"))
    tops = ordered_concat(entries, _KEYS, F.col("entry"), ["rank", "entry"], sep, "top_books")
    out = fill_calendar(
        month_calendar(t.spark, [year], months, MONTHS_FR),
        [stats, tops],
        _KEYS,
        {"loans": 0, "active_members": 0, "loans_per_member": 0.0, "top_books": empty_text},
    )
    return out.select(
        "year", "month", "month_name",
        F.col("loans").cast("bigint").alias("loans"),
        F.col("active_members").cast("bigint").alias("active_members"),
        "loans_per_member",
        activity_level(F.col("loans"), levels).alias("activity_level"),
        "top_books",
    )


# DuckDB statements stating what the stages return for year 2025 and k = 3.
_YEAR_LOANS = """
y AS (
  SELECT DISTINCT loan_id, member_id, book_id, start_date,
         CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month
  FROM loans WHERE start_date >= TIMESTAMP '2025-01-01' AND start_date < TIMESTAMP '2026-01-01')"""

_STATS = """
s AS (
  SELECT year, month, count(*) AS loans, count(DISTINCT member_id) AS active_members,
         CASE WHEN count(DISTINCT member_id) > 0 THEN CAST(sign(count(*)) * ((200 * count(*)
           + count(DISTINCT member_id)) // (2 * count(DISTINCT member_id))) / 100.0 AS DOUBLE) END
           AS loans_per_member
  FROM y GROUP BY year, month)"""

_RANKS = """
c AS (SELECT year, month, book_id, count(*) AS loans FROM y GROUP BY year, month, book_id),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY loans DESC, book_id NULLS FIRST)
         AS INTEGER) AS rank
  FROM c)"""

_TOPS = """
t AS (
  SELECT r.year, r.month, string_agg(b.title || ' (' || r.loans || ')', ', ' ORDER BY r.rank) AS top_books
  FROM r JOIN books b ON b.book_id = r.book_id
  WHERE r.rank <= 3 AND b.title IS NOT NULL GROUP BY r.year, r.month)"""

_COVERAGE = """
n AS (SELECT count(*) AS total_books FROM books),
v AS (
  SELECT year, month, count(book_id) AS books_borrowed, n.total_books,
         CASE WHEN n.total_books > 0 THEN CAST(sign(count(book_id)) * ((20000 * count(book_id)
           + n.total_books) // (2 * n.total_books)) / 100.0 AS DOUBLE) END AS borrowed_pct
  FROM c, n GROUP BY year, month, n.total_books)"""

MONTHLY_STATS_SQL = f"WITH {_YEAR_LOANS}, {_STATS} SELECT * FROM s"

MONTHLY_BOOK_COUNTS_SQL = f"WITH {_YEAR_LOANS}, {_RANKS} SELECT year, month, book_id, loans FROM c"

MONTHLY_BOOK_RANKS_SQL = f"WITH {_YEAR_LOANS}, {_RANKS} SELECT year, month, book_id, loans, rank FROM r"

MONTHLY_TOP_BOOKS_SQL = f"WITH {_YEAR_LOANS}, {_RANKS}, {_TOPS} SELECT * FROM t"

MONTHLY_BOOKS_BORROWED_SQL = (
    f"WITH {_YEAR_LOANS}, {_RANKS} SELECT year, month, count(book_id) AS books_borrowed FROM c GROUP BY year, month"
)

MONTHLY_CATALOG_COVERAGE_SQL = f"WITH {_YEAR_LOANS}, {_RANKS}, {_COVERAGE} SELECT * FROM v"

MONTHLY_REPORT_SQL = f"""
WITH {_YEAR_LOANS}, {_STATS}, {_RANKS}, {_TOPS}, {_COVERAGE},
m AS (SELECT 2025 AS year, CAST(i AS INTEGER) AS month FROM range(1, 13) AS g(i))
SELECT m.year, m.month,
       ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
        'October', 'November', 'December'][m.month] AS month_name,
       coalesce(s.loans, 0) AS loans, coalesce(s.active_members, 0) AS active_members,
       coalesce(s.loans_per_member, 0.0) AS loans_per_member, coalesce(v.borrowed_pct, 0.0) AS borrowed_pct,
       coalesce(v.books_borrowed, 0) AS books_borrowed, n.total_books,
       coalesce(t.top_books, 'Aucun emprunt ce mois') AS top_books
FROM m CROSS JOIN n
LEFT JOIN s ON s.year = m.year AND s.month = m.month
LEFT JOIN v ON v.year = m.year AND v.month = m.month
LEFT JOIN t ON t.year = m.year AND t.month = m.month
"""

MONTHLY_ACTIVITY_REPORT_SQL = f"""
WITH {_YEAR_LOANS}, {_STATS}, {_RANKS},
e AS (
  SELECT r.year, r.month, b.title || ' (' || r.loans || ')' AS entry, min(r.rank) AS rank
  FROM r JOIN books b ON b.book_id = r.book_id
  WHERE r.rank <= 3 AND b.title IS NOT NULL GROUP BY r.year, r.month, entry),
t AS (SELECT year, month, string_agg(entry, ' | ' ORDER BY rank, entry) AS top_books FROM e GROUP BY year, month),
m AS (SELECT 2025 AS year, CAST(i AS INTEGER) AS month FROM range(1, 4) AS g(i))
SELECT m.year, m.month,
       ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre',
        'Octobre', 'Novembre', 'Décembre'][m.month] AS month_name,
       coalesce(s.loans, 0) AS loans, coalesce(s.active_members, 0) AS active_members,
       coalesce(s.loans_per_member, 0.0) AS loans_per_member,
       CASE WHEN coalesce(s.loans, 0) >= 50 THEN 'Forte activité'
            WHEN coalesce(s.loans, 0) >= 10 THEN 'Activité modérée'
            WHEN coalesce(s.loans, 0) >= 1 THEN 'Faible activité'
            ELSE 'Aucune activité' END AS activity_level,
       coalesce(t.top_books, 'N/A') AS top_books
FROM m
LEFT JOIN s ON s.year = m.year AND s.month = m.month
LEFT JOIN t ON t.year = m.year AND t.month = m.month
"""
