"""Rankings over time: authors by year and books whose monthly rank moved most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import ts
from shelfwise.operators.ranking import top_k_per_group
from shelfwise.operators.segments import row_number_by
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.tables import Tables, report


@report
def author_yearly_ranking(t: Tables, k: int = 10) -> DataFrame:
    """Each year's top-``k`` listed authors by loans, with their rank the year before.

    The previous rank of a top author is 1 + the number of authors ahead of it in
    the previous year, counted against the small set of top rows, so no year's
    full ranking is ever sorted in one task.
    """
    loans = distinct_loans(
        t.loans.where(F.col("start_date").isNotNull() & F.col("book_id").isNotNull()).select(
            "loan_id", "book_id", "start_date"
        )
    )
    per_book = loans.groupBy(F.year("start_date").alias("year"), "book_id").agg(F.count("*").alias("n"))
    listed = t.books.select("book_id", "author_id").join(t.authors.select("author_id"), "author_id", "left_semi")
    per = (
        per_book.join(listed, "book_id")
        .groupBy("year", "author_id")
        .agg(F.sum("n").cast("bigint").alias("loans"))
    )
    top = top_k_per_group(per, ["year"], [F.desc("loans"), F.asc("author_id")], k)
    prev = per.select(F.col("year").alias("_py"), "author_id", F.col("loans").alias("_pl"))
    top = top.join(prev, (top.author_id == prev.author_id) & (prev._py == top.year - 1), "left").select(
        top.year, "rank", top.author_id, "loans", "_pl"
    )
    small = F.broadcast(top.where(F.col("_pl").isNotNull()))
    others = per.select(F.col("year").alias("_oy"), F.col("author_id").alias("_oa"), F.col("loans").alias("_ol"))
    ahead = (
        others.join(
            small,
            (others._oy == small.year - 1)
            & ((others._ol > small._pl) | ((others._ol == small._pl) & (others._oa < small.author_id))),
        )
        .groupBy("year", "author_id")
        .agg(F.count("*").alias("_ahead"))
    )
    out = top.join(ahead, ["year", "author_id"], "left").withColumn(
        "previous_rank",
        F.when(F.col("_pl").isNotNull(), F.coalesce("_ahead", F.lit(0)) + 1).cast("int"),
    )
    return out.join(t.authors, "author_id").select(
        "year", "rank", "author_id", "author_name", "loans", "previous_rank"
    )


AUTHOR_YEARLY_RANKING_SQL = """
WITH l AS (SELECT DISTINCT loan_id, book_id, start_date FROM loans WHERE start_date IS NOT NULL),
p AS (SELECT CAST(year(l.start_date) AS INTEGER) AS year, b.author_id, count(*) AS loans
      FROM l JOIN books b ON b.book_id = l.book_id JOIN authors a ON a.author_id = b.author_id
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY loans DESC, author_id) AS INTEGER) AS rank FROM p)
SELECT r.year, r.rank, r.author_id, a.author_name, r.loans, q.rank AS previous_rank
FROM r JOIN authors a ON a.author_id = r.author_id
LEFT JOIN r q ON q.author_id = r.author_id AND q.year = r.year - 1
WHERE r.rank <= 10
"""


@report
def book_rank_movers(t: Tables, year: int = 2025, k: int = 20) -> DataFrame:
    """Per month of ``year``, the ``k`` listed books whose rank moved most since the
    month before (January is compared with the December before).

    Full monthly ranks are numbered segment by segment, so a month with very many
    borrowed books is not sorted in one task.
    """
    window = (F.col("start_date") >= ts(f"{year - 1}-12-01 00:00:00")) & (
        F.col("start_date") < ts(f"{year + 1}-01-01 00:00:00")
    )
    loans = distinct_loans(
        t.loans.where(window & F.col("book_id").isNotNull()).select("loan_id", "book_id", "start_date")
    )
    counts = (
        loans.groupBy(F.trunc(F.to_date("start_date"), "month").alias("m"), "book_id")
        .agg(F.count("*").alias("loans"))
        .join(t.books.select("book_id"), "book_id", "left_semi")
    )
    ranks = row_number_by(counts, ["m"], [F.desc("loans"), F.asc("book_id")])
    cur = ranks.where(F.year("m") == year)
    prev = ranks.select(F.add_months("m", 1).alias("m"), "book_id", F.col("rank").alias("previous_rank"))
    moves = cur.join(prev, ["m", "book_id"]).withColumn("move", F.col("previous_rank") - F.col("rank"))
    top = top_k_per_group(moves, ["m"], [F.desc(F.abs("move")), F.asc("book_id")], k, "_pos")
    return top.select(
        F.year("m").alias("year"), F.month("m").alias("month"), "book_id", "rank", "previous_rank",
        F.col("move").cast("int").alias("move"),
    )


BOOK_RANK_MOVERS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, book_id, start_date FROM loans
           WHERE start_date >= TIMESTAMP '2024-12-01' AND start_date < TIMESTAMP '2026-01-01' AND book_id IS NOT NULL),
c AS (SELECT date_trunc('month', start_date) AS m, book_id, count(*) AS loans FROM l
      WHERE book_id IN (SELECT book_id FROM books) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY m ORDER BY loans DESC, book_id) AS INTEGER) AS rank FROM c),
mv AS (SELECT r.m, r.book_id, r.rank, p.rank AS previous_rank, CAST(p.rank - r.rank AS INTEGER) AS move
       FROM r JOIN r p ON p.book_id = r.book_id AND p.m + INTERVAL 1 MONTH = r.m WHERE year(r.m) = 2025),
t AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY abs(move) DESC, book_id) AS pos FROM mv)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, book_id, rank, previous_rank, move
FROM t WHERE pos <= 20
"""
