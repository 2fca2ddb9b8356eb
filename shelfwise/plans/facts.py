"""The wide loans table that analyses start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.segments import latest_before
from shelfwise.operators.skew import look_up
from shelfwise.plans.changes import MEMBER_HISTORY_SQL, distinct_changes
from shelfwise.sources.ingest import LOAD_CATALOG_SQL, LOAD_LOANS_SQL, clean_books, clean_loans
from shelfwise.sources.storage import fresh_dir
from shelfwise.sources.tables import Tables, report
from shelfwise.sources.writes import replace_table


def member_states(members: DataFrame, updates: DataFrame) -> DataFrame:
    """What each member's record said from a time on: the stored record from the start, then
    every change. After a delete the state is there, but empty."""
    stored = members.select(
        "member_id", F.lit(None).cast("timestamp_ntz").alias("start_date"), F.lit(None).cast("bigint").alias("change_id"),
        F.struct(F.col("category").alias("member_category"), F.lit(None).cast("bigint").alias("member_change_id")).alias("state"),
    )
    there = F.col("op") != "delete"
    changed = distinct_changes(updates).select(
        "member_id", F.col("changed_at").alias("start_date"), "change_id",
        F.struct(F.when(there, F.col("category")).alias("member_category"), F.when(there, F.col("change_id")).alias("member_change_id")).alias("state"),
    )
    return stored.unionByName(changed)


@report
def loan_facts(t: Tables, target: str | None = None) -> DataFrame:
    """Write one row per clean loan with its book, its author and the member's category as it
    was at checkout; later changes of a member never alter earlier loans.

    Loans and member states are sorted together by member and time and cut into segments, so
    neither the loans nor the changes of one member have to fit one task.
    """
    target = target or fresh_dir(t.spark, "loan_facts")
    loans = clean_loans(t.loans)[0].select("loan_id", "member_id", "book_id", "start_date", "end_date")
    as_lent = latest_before(loans, member_states(t.members, t.member_updates), "member_id", "start_date", "state", ["change_id"])
    books = clean_books(t.books, t.authors).select("book_id", "title", "author_id", "author_name", "published_year")
    wide = look_up(as_lent, books, "book_id", "loan_id").select(
        "loan_id", "member_id", "book_id", "start_date", "end_date", "title", "author_id", "author_name", "published_year",
        "state.member_category", "state.member_change_id",
    )
    return replace_table(wide, os.path.join(target, "loan_facts"))


LOAN_FACTS_SQL = f"""
WITH l AS ({LOAD_LOANS_SQL}), b AS ({LOAD_CATALOG_SQL}), h AS ({MEMBER_HISTORY_SQL})
SELECT l.loan_id, l.member_id, l.book_id, l.start_date, l.end_date, b.title, b.author_id, b.author_name, b.published_year,
       h.category AS member_category, h.change_id AS member_change_id
FROM l LEFT JOIN b ON b.book_id = l.book_id
LEFT JOIN h ON h.member_id = l.member_id AND (h.valid_from IS NULL OR h.valid_from <= l.start_date)
           AND (h.valid_to IS NULL OR h.valid_to > l.start_date)
"""
