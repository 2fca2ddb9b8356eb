"""Duplicate records: author name variants, shared titles and probable member duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import BLIND, caseless_nfc_key, squeeze_blanks, trim_white
from shelfwise.operators.graph import connected_components
from shelfwise.operators.similarity import near_texts
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.storage import keep
from shelfwise.sources.tables import Tables, report


@report
def author_name_variants(t: Tables) -> DataFrame:
    """Authors whose names match once trimmed, NFC-normalized and compared without case.

    Accents still count. Groups are aggregated, then joined back on the key, so a
    very common name is never gathered in one task's memory.
    """
    keyed = t.authors.withColumn("_key", caseless_nfc_key(F.col("author_name"))).where(F.col("_key").isNotNull())
    groups = keyed.groupBy("_key").agg(
        F.min("author_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("author_name").alias("spellings"),
    ).where(F.col("group_size") >= 2)
    return keyed.join(groups, "_key").select("author_id", "group_id", "group_size", "spellings")


AUTHOR_NAME_VARIANTS_SQL = """
WITH k AS (SELECT author_id, author_name, lower(nfc_normalize(trim(author_name))) AS key FROM authors
           WHERE author_name IS NOT NULL),
g AS (SELECT key, min(author_id) AS group_id, count(*) AS group_size, count(DISTINCT author_name) AS spellings
      FROM k GROUP BY key HAVING count(*) >= 2)
SELECT k.author_id, g.group_id, g.group_size, g.spellings FROM k JOIN g ON g.key = k.key
"""


def title_key(c):
    """Title trimmed, NFC, lower case, with inner runs of white space made one space."""
    return squeeze_blanks(caseless_nfc_key(c))


@report
def title_variants(t: Tables) -> DataFrame:
    """Title keys held by two books or more, with their books, authors and loans."""
    keyed = t.books.withColumn("title_key", title_key(F.col("title"))).where(F.col("title_key").isNotNull())
    per_book = distinct_loans(t.loans.where(F.col("book_id").isNotNull()).select("loan_id", "book_id"))
    per_book = per_book.groupBy("book_id").agg(F.count("*").alias("n"))
    return (
        keyed.join(per_book, "book_id", "left")
        .groupBy("title_key")
        .agg(
            F.count("*").alias("books"),
            F.count_distinct("author_id").alias("authors"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("loans"),
        )
        .where(F.col("books") >= 2)
    )


TITLE_VARIANTS_SQL = """
WITH k AS (SELECT book_id, author_id, trim(regexp_replace(lower(nfc_normalize(trim(title))), '\\s+', ' ', 'g')) AS title_key
           FROM books WHERE title IS NOT NULL),
n AS (SELECT book_id, count(DISTINCT loan_id) AS n FROM loans GROUP BY book_id)
SELECT title_key, count(*) AS books, count(DISTINCT author_id) AS authors, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS loans
FROM k LEFT JOIN n ON n.book_id = k.book_id GROUP BY title_key HAVING count(*) >= 2
"""


@report
def title_near_matches(t: Tables, max_edits: int = 2) -> DataFrame:
    """Pairs of title keys that differ by at most ``max_edits`` characters, probably typing errors.

    Titles with different digits are different volumes and never match. Each pair comes with
    the number of books under both keys and of authors that have books under both.
    """
    keyed = t.books.select(title_key(F.col("title")).alias("title"), "author_id").where(F.col("title").isNotNull())
    authors = keep(keyed.groupBy("title", "author_id").agg(F.count("*").alias("books")), "title-authors")
    titles = authors.groupBy("title").agg(F.sum("books").alias("books"))
    digits = F.regexp_replace("title", "[^0-9]", "")
    pairs = keep(near_texts(titles.withColumn("digits", digits), "title", max_edits, same="digits"), "near-titles")
    pairs = pairs.withColumnsRenamed({"text_a": "title_a", "text_b": "title_b"})
    of_a, of_b = (authors.select(F.col("title").alias(f"title_{x}"), "author_id") for x in "ab")
    shared = pairs.join(of_a, "title_a").join(of_b, ["title_b", "author_id"]).groupBy("title_a", "title_b").agg(F.count("*").alias("shared_authors"))
    for x in "ab":
        pairs = pairs.join(titles.withColumnsRenamed({"title": f"title_{x}", "books": f"books_{x}"}), f"title_{x}")
    return (
        pairs.join(shared, ["title_a", "title_b"], "left").fillna(0, "shared_authors")
        .select("title_a", "title_b", "edits", "books_a", "books_b", "shared_authors")
    )


@report
def member_duplicate_clusters(t: Tables) -> DataFrame:
    """Members that are probably one person, grouped transitively.

    Two members are linked by an equal e-mail (trimmed, lower case) or by an equal
    name (trimmed, blanks squeezed, case and accents ignored) with an equal join
    date. Each key links its members to the key's smallest member id only, so a
    key shared by many members adds as many edges as members, never all pairs.
    """
    m = t.members
    by_email = m.where(F.col("email").isNotNull()).select(
        "member_id", F.lower(trim_white(F.col("email"))).alias("_link")
    )
    name = F.collate(squeeze_blanks(F.col("member_name")), BLIND)
    by_name = m.where(F.col("member_name").isNotNull() & F.col("joined_on").isNotNull()).select(
        "member_id", name.alias("_n"), F.col("joined_on").alias("_d")
    )
    name_links = by_name.groupBy("_n", "_d").agg(F.min("member_id").alias("_hub")).join(by_name, ["_n", "_d"])
    email_links = by_email.groupBy("_link").agg(F.min("member_id").alias("_hub")).join(by_email, "_link")
    edges = (
        name_links.select(F.col("member_id").alias("src"), F.col("_hub").alias("dst"))
        .unionByName(email_links.select(F.col("member_id").alias("src"), F.col("_hub").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = connected_components(edges, "src", "dst")
    sizes = labels.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("member_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
