"""Catalog reports: book and author counts, loans per author, borrowed shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import in_year
from shelfwise.functions.numeric import pct, ratio
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.tables import Tables, report

# DuckDB spelling of an exact ratio rounded half away from zero to 2 places,
# for integer n and positive integer d.
_R2 = "CAST(sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})) / 100.0 AS DOUBLE)"


@report
def book_count(t: Tables) -> DataFrame:
    """Catalog size, one row."""
    return t.books.agg(F.count("*").alias("total_books"))


BOOK_COUNT_SQL = "SELECT count(*) AS total_books FROM books"


@report
def catalog_stats(t: Tables) -> DataFrame:
    """Books, available books, distinct author ids and the % available."""
    agg = t.books.agg(
        F.count("*").alias("books"),
        F.coalesce(F.sum("available"), F.lit(0)).cast("bigint").alias("available"),
        F.count_distinct("author_id").alias("authors"),
    )
    return agg.withColumn("available_pct", pct("available", "books"))


CATALOG_STATS_SQL = f"""
WITH a AS (SELECT count(*) AS books, CAST(coalesce(sum(available), 0) AS BIGINT) AS available,
                  count(DISTINCT author_id) AS authors FROM books)
SELECT books, available, authors,
       CASE WHEN books > 0 THEN {_R2.format(n="100 * available", d="books")} END AS available_pct
FROM a
"""


def _books_per_author(books: DataFrame) -> DataFrame:
    return books.groupBy("author_id").agg(F.count("*").alias("books"))


@report
def books_per_author(t: Tables) -> DataFrame:
    """Books per author id found in books; a null id is one group."""
    return _books_per_author(t.books)


BOOKS_PER_AUTHOR_SQL = "SELECT author_id, count(*) AS books FROM books GROUP BY author_id"


@report
def books_per_author_named(t: Tables) -> DataFrame:
    """Books of each listed author with a book, with the author's name."""
    return t.authors.join(_books_per_author(t.books), "author_id").select("author_id", "author_name", "books")


BOOKS_PER_AUTHOR_NAMED_SQL = """
SELECT a.author_id, a.author_name, count(*) AS books
FROM authors a JOIN books b ON b.author_id = a.author_id
GROUP BY a.author_id, a.author_name
"""


@report
def multi_book_authors(t: Tables, more_than: int = 1) -> DataFrame:
    """Author ids with more than ``more_than`` books."""
    return _books_per_author(t.books).where(F.col("books") > more_than)


MULTI_BOOK_AUTHORS_SQL = """
SELECT author_id, count(*) AS books FROM books GROUP BY author_id HAVING count(*) > 1
"""


@report
def multi_book_authors_named(t: Tables, more_than: int = 1) -> DataFrame:
    """Listed authors with more than ``more_than`` books, with their names."""
    return books_per_author_named(t).where(F.col("books") > more_than)


MULTI_BOOK_AUTHORS_NAMED_SQL = """
SELECT a.author_id, a.author_name, count(*) AS books
FROM authors a JOIN books b ON b.author_id = a.author_id
GROUP BY a.author_id, a.author_name HAVING count(*) > 1
"""


def _author_books_and_loans(t: Tables) -> DataFrame:
    """Per author with a book: books and distinct loans of those books.

    Loans are counted per book first, so the join to books sees one row per book
    however popular it is.
    """
    per_book = distinct_loans(t.loans.where(F.col("book_id").isNotNull()).select("loan_id", "book_id"))
    per_book = per_book.groupBy("book_id").agg(F.count("*").alias("book_loans"))
    books = t.books.where(F.col("author_id").isNotNull()).select("book_id", "author_id")
    per_author = (
        books.join(per_book, "book_id", "left")
        .groupBy("author_id")
        .agg(F.count("*").alias("books"), F.coalesce(F.sum("book_loans"), F.lit(0)).cast("bigint").alias("loans"))
    )
    return t.authors.join(per_author, "author_id")


@report
def author_loan_totals(t: Tables) -> DataFrame:
    """Loans of each listed author's books; 0 for authors whose books never went out."""
    return _author_books_and_loans(t).select("author_id", "author_name", "loans")


AUTHOR_LOAN_TOTALS_SQL = """
SELECT a.author_id, a.author_name, count(DISTINCT l.loan_id) AS loans
FROM authors a JOIN books b ON b.author_id = a.author_id
LEFT JOIN loans l ON l.book_id = b.book_id
GROUP BY a.author_id, a.author_name
"""


@report
def high_turnover_authors(t: Tables, threshold: int = 2) -> DataFrame:
    """Listed authors with more than ``threshold`` loans per book, unborrowed books included.

    The test is made on integers (loans > threshold * books), not on the rounded ratio.
    """
    base = _author_books_and_loans(t)
    return base.where(F.col("loans") > F.lit(threshold) * F.col("books")).select(
        "author_id", "author_name", "loans", "books", ratio("loans", "books").alias("loans_per_book")
    )


HIGH_TURNOVER_AUTHORS_SQL = f"""
WITH s AS (
  SELECT a.author_id, a.author_name, count(DISTINCT l.loan_id) AS loans, count(DISTINCT b.book_id) AS books
  FROM authors a JOIN books b ON b.author_id = a.author_id
  LEFT JOIN loans l ON l.book_id = b.book_id
  GROUP BY a.author_id, a.author_name)
SELECT author_id, author_name, loans, books, {_R2.format(n="loans", d="books")} AS loans_per_book
FROM s WHERE loans > 2 * books
"""


def _borrowed_books(t: Tables) -> DataFrame:
    """Distinct book ids found in loans, one row each; copies need no de-duplication."""
    return t.loans.where(F.col("book_id").isNotNull()).select("book_id").distinct()


def _borrowed_flag_counts(t: Tables) -> DataFrame:
    flagged = t.books.select("book_id").join(
        _borrowed_books(t).withColumn("seen", F.lit(1)), "book_id", "left"
    )
    return flagged.agg(F.count("*").alias("books"), F.count("seen").alias("borrowed"))


@report
def borrowed_book_share(t: Tables) -> DataFrame:
    """% of catalog books borrowed at least once."""
    return _borrowed_flag_counts(t).select(pct("borrowed", "books").alias("borrowed_pct"))


BORROWED_BOOK_SHARE_SQL = f"""
WITH c AS (
  SELECT count(*) AS books,
         count(*) FILTER (WHERE book_id IN (SELECT book_id FROM loans WHERE book_id IS NOT NULL)) AS borrowed
  FROM books)
SELECT CASE WHEN books > 0 THEN {_R2.format(n="100 * borrowed", d="books")} END AS borrowed_pct FROM c
"""


@report
def never_borrowed_share(t: Tables) -> DataFrame:
    """Number and % of catalog books never borrowed, whatever their author."""
    c = _borrowed_flag_counts(t).withColumn("never_borrowed", F.col("books") - F.col("borrowed"))
    return c.select("never_borrowed", pct("never_borrowed", "books").alias("never_borrowed_pct"))


NEVER_BORROWED_SHARE_SQL = f"""
WITH c AS (
  SELECT count(*) AS books,
         count(*) FILTER (WHERE book_id NOT IN (SELECT book_id FROM loans WHERE book_id IS NOT NULL))
           AS never_borrowed
  FROM books)
SELECT never_borrowed,
       CASE WHEN books > 0 THEN {_R2.format(n="100 * never_borrowed", d="books")} END AS never_borrowed_pct
FROM c
"""


@report
def never_borrowed_books(t: Tables) -> DataFrame:
    """Books never borrowed whose author is listed, with title, author and availability."""
    unborrowed = t.books.join(_borrowed_books(t), "book_id", "left_anti")
    return unborrowed.join(t.authors, "author_id").select("book_id", "title", "author_name", "available")


NEVER_BORROWED_BOOKS_SQL = """
SELECT b.book_id, b.title, a.author_name, b.available
FROM books b JOIN authors a ON a.author_id = b.author_id
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.book_id = b.book_id)
"""


@report
def top_books_of_year(t: Tables, year: int = 2025, k: int = 10) -> DataFrame:
    """The ``k`` most borrowed books of a year with author and months borrowed.

    Books of listed authors with no loan that year are candidates too, so a thin
    year is still filled up to ``k``.
    """
    year_loans = distinct_loans(
        t.loans.where(in_year(F.col("start_date"), year) & F.col("book_id").isNotNull()).select(
            "loan_id", "book_id", "start_date"
        )
    )
    per_book = year_loans.groupBy("book_id").agg(
        F.count("*").alias("loans"), F.count_distinct(F.month("start_date")).alias("active_months")
    )
    candidates = (
        t.books.select("book_id", "title", "author_id")
        .join(t.authors, "author_id")
        .join(per_book, "book_id", "left")
        .withColumns(
            {
                "loans": F.coalesce("loans", F.lit(0)).cast("bigint"),
                "active_months": F.coalesce("active_months", F.lit(0)).cast("bigint"),
            }
        )
    )
    top = candidates.orderBy(F.desc("loans"), F.asc("book_id")).limit(k)
    w = Window.orderBy(F.desc("loans"), F.asc("book_id"))
    return top.select(
        F.row_number().over(w).alias("rank"), "book_id", "title", "author_name", "loans", "active_months"
    )


TOP_BOOKS_OF_YEAR_SQL = """
WITH y AS (
  SELECT book_id, count(DISTINCT loan_id) AS loans, count(DISTINCT month(start_date)) AS active_months
  FROM loans WHERE start_date >= TIMESTAMP '2025-01-01' AND start_date < TIMESTAMP '2026-01-01'
  GROUP BY book_id),
c AS (
  SELECT b.book_id, b.title, a.author_name, coalesce(y.loans, 0) AS loans,
         coalesce(y.active_months, 0) AS active_months
  FROM books b JOIN authors a ON a.author_id = b.author_id LEFT JOIN y ON y.book_id = b.book_id)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, book_id) AS INTEGER) AS rank, book_id, title,
       author_name, CAST(loans AS BIGINT) AS loans, CAST(active_months AS BIGINT) AS active_months
FROM c ORDER BY loans DESC, book_id LIMIT 10
"""
