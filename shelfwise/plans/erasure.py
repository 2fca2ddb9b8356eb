"""Erasing deleted members from every stored table.

All tables of one erasure lie in a folder named after it. They count only once the
folder is committed, so readers see either all of them or none. An erasure that was
stopped is continued by the next call with the same name: tables that were written
completely stay, the others are written again. No list of the erased members is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.skew import look_up
from shelfwise.plans.changes import last_changes
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.storage import fresh_dir
from shelfwise.sources.tables import Tables, report
from shelfwise.sources.writes import exists

ERASED_FROM = ("loans", "loan_events", "members", "member_updates")


def deleted_members(updates: DataFrame) -> DataFrame:
    """Members whose last change is a delete."""
    return last_changes(updates).where(F.col("last.op") == "delete").select("member_id")


def without_persons(t: Tables) -> dict[str, DataFrame]:
    """The tables with deleted members erased: loans and events stay and lose the member id,
    records and changes go."""
    gone = deleted_members(t.member_updates)

    def anonymous(rows: DataFrame, by: str) -> DataFrame:
        marked = look_up(rows, gone.withColumn("_gone", F.lit(True)), "member_id", by)
        return marked.withColumn("member_id", F.when(F.col("_gone").isNull(), F.col("member_id"))).select(rows.columns)

    return {
        "loans": anonymous(distinct_loans(t.loans), "loan_id"),
        "loan_events": anonymous(t.loan_events, "event_id"),
        "members": t.members.join(gone, "member_id", "left_anti").select(t.members.columns),
        "member_updates": t.member_updates.join(gone, "member_id", "left_anti").select(t.member_updates.columns),
    }


def erased_tables(spark: SparkSession, target: str, name: str = "erasure") -> Tables:
    """The tables of a committed erasure."""
    folder = os.path.join(target, name)
    if not exists(spark, os.path.join(folder, "committed")):
        raise FileNotFoundError(f"{folder} is not committed")
    return Tables.of(spark, **{n: spark.read.schema(SCHEMAS[n]).parquet(os.path.join(folder, n)) for n in ERASED_FROM})


@report
def erase_deleted_members(t: Tables, target: str | None = None, name: str = "erasure") -> DataFrame:
    """Write loans, loan_events, members and member_updates without deleted members and return the loans.

    A member is erased if their last change is a delete. Loans per book and month stay the
    same. Give every erasure of a ``target`` a new ``name``; a call with the name of a stopped
    one finishes it, if the tables read are still the same, and one with the name of a committed
    one changes nothing.
    """
    spark = t.spark
    target = target or fresh_dir(spark, "erase_deleted_members")
    folder = os.path.join(target, name)
    if not exists(spark, os.path.join(folder, "committed")):
        for table, rows in without_persons(t).items():
            path = os.path.join(folder, table)
            if not exists(spark, os.path.join(path, "_SUCCESS")):
                rows.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "committed"))
    return erased_tables(spark, target, name).loans


ERASE_DELETED_MEMBERS_SQL = """
WITH g AS (SELECT member_id FROM member_updates WHERE member_id IS NOT NULL GROUP BY member_id
           HAVING arg_max(lower(trim(op)), (changed_at, change_id)) = 'delete')
SELECT DISTINCT loan_id, CASE WHEN member_id NOT IN (SELECT member_id FROM g) THEN member_id END AS member_id,
       book_id, start_date, end_date, recorded_at FROM loans
"""
