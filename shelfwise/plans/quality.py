"""Data quality checks on the inputs, and loans that reference nothing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import look_up
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.storage import fresh_dir
from shelfwise.sources.tables import Tables, report
from shelfwise.sources.writes import replace_table

EVENT_KINDS = ("checkout", "return", "renew")


def _checks(table_name: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """Turn one row of per-check counts plus ``total_rows`` into one row per check."""
    stacked = ", ".join(f"'{c}', {c}" for c in checks)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(checks)}, {stacked}) AS (check_name, failing_rows)"),
        "total_rows",
    )


def _unknown_rows(ids_with_rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Rows whose non-null ``key`` is not listed, from per-key row counts."""
    return (
        ids_with_rows.where(F.col(key).isNotNull())
        .join(listed.select(key).distinct(), key, "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unknown"))
    )


def _count(c) -> F.Column:
    return F.count(F.when(c, 1))


@report
def data_quality_report(t: Tables, target: str | None = None) -> DataFrame:
    """Failing and total rows of each table, check by check, written under ``target``.

    Membership tests run on per-key row counts, so each large table is scanned
    once and only its distinct keys meet the lookup table.
    """
    spark = t.spark
    target = target or fresh_dir(spark, "data_quality")

    loans = t.loans
    by_member = loans.groupBy("member_id").agg(F.count("*").alias("n"))
    by_book = loans.groupBy("book_id").agg(F.count("*").alias("n"))
    loan_counts = (
        loans.agg(
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count_distinct("loan_id")).alias("copy_rows"),
            _count(F.col("member_id").isNull()).alias("null_member"),
            _count(F.col("book_id").isNull()).alias("null_book"),
            _count(F.col("start_date").isNull()).alias("null_start"),
            _count(F.col("end_date") < F.col("start_date")).alias("end_before_start"),
        )
        .crossJoin(_unknown_rows(by_member, "member_id", t.members).withColumnRenamed("unknown", "unknown_member"))
        .crossJoin(_unknown_rows(by_book, "book_id", t.books).withColumnRenamed("unknown", "unknown_book"))
    )
    loan_rows = _checks(
        "loans", loan_counts,
        ["copy_rows", "null_member", "unknown_member", "null_book", "unknown_book", "null_start", "end_before_start"],
    )

    books = t.books
    by_author = books.groupBy("author_id").agg(F.count("*").alias("n"))
    book_counts = books.agg(
        F.count("*").alias("total_rows"),
        _count(F.col("title").isNull()).alias("null_title"),
        _count(F.col("author_id").isNull()).alias("null_author"),
        _count(F.col("published_year").isNull() | (F.col("published_year") == 0)).alias("unknown_year"),
    ).crossJoin(_unknown_rows(by_author, "author_id", t.authors).withColumnRenamed("unknown", "unknown_author"))
    book_rows = _checks("books", book_counts, ["null_title", "null_author", "unknown_author", "unknown_year"])

    author_rows = _checks(
        "authors",
        t.authors.agg(F.count("*").alias("total_rows"), _count(F.col("author_name").isNull()).alias("null_name")),
        ["null_name"],
    )
    member_rows = _checks(
        "members",
        t.members.agg(
            F.count("*").alias("total_rows"),
            _count(F.col("member_name").isNull()).alias("null_name"),
            _count(F.col("email").isNull()).alias("null_email"),
        ),
        ["null_name", "null_email"],
    )

    events = t.loan_events
    kind = F.lower(F.trim("kind"))
    known_loans = (
        t.loans.select("loan_id")
        .unionByName(events.where(kind == "checkout").select("loan_id"))
        .distinct()
    )
    by_loan = events.groupBy("loan_id").agg(F.count("*").alias("n"))
    event_counts = events.agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct("event_id")).alias("resent_rows"),
        _count(F.col("kind").isNull() | ~kind.isin(*EVENT_KINDS)).alias("bad_kind"),
    ).crossJoin(_unknown_rows(by_loan, "loan_id", known_loans).withColumnRenamed("unknown", "unknown_loan"))
    event_rows = _checks("loan_events", event_counts, ["resent_rows", "bad_kind", "unknown_loan"])

    update_rows = _checks(
        "member_updates",
        t.member_updates.agg(
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count_distinct("change_id")).alias("copy_rows"),
        ),
        ["copy_rows"],
    )

    report_rows = (
        loan_rows.unionByName(book_rows)
        .unionByName(author_rows)
        .unionByName(member_rows)
        .unionByName(event_rows)
        .unionByName(update_rows)
        .select(
            "table_name", "check_name",
            F.col("failing_rows").cast("bigint").alias("failing_rows"),
            F.col("total_rows").cast("bigint").alias("total_rows"),
        )
    )
    return replace_table(report_rows.coalesce(1), os.path.join(target, "data_quality_report"))


def _without(loans: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: whether a loan's ``key`` is missing from ``known``."""
    found = look_up(loans, known.select(key, F.lit(True).alias("_found")), key, "loan_id")
    return found.withColumn(flag, F.col("_found").isNull()).drop("_found")


@report
def orphan_loans(t: Tables) -> DataFrame:
    """Distinct loans whose member or book is null or unknown, flagged by which."""
    loans = distinct_loans(t.loans.select("loan_id", "member_id", "book_id", "start_date"))
    flagged = _without(_without(loans, t.members, "member_id", "member_missing"), t.books, "book_id", "book_missing")
    return flagged.where(F.col("member_missing") | F.col("book_missing")).select(
        "loan_id", "member_id", "book_id", "start_date", "member_missing", "book_missing"
    )


ORPHAN_LOANS_SQL = """
SELECT DISTINCT l.loan_id, l.member_id, l.book_id, l.start_date,
       m.member_id IS NULL AS member_missing, b.book_id IS NULL AS book_missing
FROM loans l LEFT JOIN members m ON m.member_id = l.member_id LEFT JOIN books b ON b.book_id = l.book_id
WHERE m.member_id IS NULL OR b.book_id IS NULL
"""

DATA_QUALITY_REPORT_SQL = """
WITH kl AS (SELECT loan_id FROM loans UNION SELECT loan_id FROM loan_events WHERE lower(trim(kind)) = 'checkout'),
l AS (SELECT count(*) AS total_rows, count(*) - count(DISTINCT loan_id) AS copy_rows,
             count(*) FILTER (WHERE member_id IS NULL) AS null_member,
             count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)) AS unknown_member,
             count(*) FILTER (WHERE book_id IS NULL) AS null_book,
             count(*) FILTER (WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books)) AS unknown_book,
             count(*) FILTER (WHERE start_date IS NULL) AS null_start,
             count(*) FILTER (WHERE end_date < start_date) AS end_before_start FROM loans),
b AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE title IS NULL) AS null_title,
             count(*) FILTER (WHERE author_id IS NULL) AS null_author,
             count(*) FILTER (WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors)) AS unknown_author,
             count(*) FILTER (WHERE published_year IS NULL OR published_year = 0) AS unknown_year FROM books),
a AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE author_name IS NULL) AS null_name FROM authors),
m AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE member_name IS NULL) AS null_name,
             count(*) FILTER (WHERE email IS NULL) AS null_email FROM members),
e AS (SELECT count(*) AS total_rows, count(*) - count(DISTINCT event_id) AS resent_rows,
             count(*) FILTER (WHERE kind IS NULL OR lower(trim(kind)) NOT IN ('checkout', 'return', 'renew')) AS bad_kind,
             count(*) FILTER (WHERE loan_id NOT IN (SELECT loan_id FROM kl)) AS unknown_loan FROM loan_events),
u AS (SELECT count(*) AS total_rows, count(*) - count(DISTINCT change_id) AS copy_rows FROM member_updates)
SELECT 'loans' AS table_name, k AS check_name, CAST(v AS BIGINT) AS failing_rows, total_rows FROM l,
  (VALUES ('copy_rows'), ('null_member'), ('unknown_member'), ('null_book'), ('unknown_book'), ('null_start'),
          ('end_before_start')) AS x(k),
  LATERAL (SELECT CASE k WHEN 'copy_rows' THEN copy_rows WHEN 'null_member' THEN null_member
           WHEN 'unknown_member' THEN unknown_member WHEN 'null_book' THEN null_book
           WHEN 'unknown_book' THEN unknown_book WHEN 'null_start' THEN null_start
           ELSE end_before_start END AS v)
UNION ALL SELECT 'books', 'null_title', null_title, total_rows FROM b
UNION ALL SELECT 'books', 'null_author', null_author, total_rows FROM b
UNION ALL SELECT 'books', 'unknown_author', unknown_author, total_rows FROM b
UNION ALL SELECT 'books', 'unknown_year', unknown_year, total_rows FROM b
UNION ALL SELECT 'authors', 'null_name', null_name, total_rows FROM a
UNION ALL SELECT 'members', 'null_name', null_name, total_rows FROM m
UNION ALL SELECT 'members', 'null_email', null_email, total_rows FROM m
UNION ALL SELECT 'loan_events', 'resent_rows', resent_rows, total_rows FROM e
UNION ALL SELECT 'loan_events', 'bad_kind', bad_kind, total_rows FROM e
UNION ALL SELECT 'loan_events', 'unknown_loan', unknown_loan, total_rows FROM e
UNION ALL SELECT 'member_updates', 'copy_rows', copy_rows, total_rows FROM u
"""
