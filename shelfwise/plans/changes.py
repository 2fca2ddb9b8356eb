"""Member change log: current records, versioned history and member profiles.

Changes are delivered at least once, so copies (same ``change_id``) count once.
A member's changes apply in order of ``changed_at``, then ``change_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.common import distinct_loans
from shelfwise.sources.storage import fresh_dir
from shelfwise.sources.tables import Tables, report
from shelfwise.sources.writes import exists, replace_partitions, replace_table

RECORD = ["member_name", "email", "category"]


def distinct_changes(updates: DataFrame) -> DataFrame:
    """Changes once each, with ``op`` trimmed and lower-cased."""
    return updates.dropDuplicates(["change_id"]).withColumn("op", F.lower(F.trim("op")))


def last_changes(updates: DataFrame) -> DataFrame:
    """The last change of each member and the time of the earliest insert.

    Both are partial aggregates (the last change is the max of a struct ordered by time,
    then id), so no member's history is sorted as a whole. A change without a member id
    applies to nobody.
    """
    order = F.struct("changed_at", "change_id", "op", *RECORD)
    return distinct_changes(updates.where(F.col("member_id").isNotNull())).groupBy("member_id").agg(
        F.max(order).alias("last"),
        F.min(F.when(F.col("op") == "insert", F.col("changed_at"))).alias("first_insert"),
    )


def members_with_changes(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored records beside the last change of each member, deletes among them."""
    base = members.select("member_id", *RECORD, "joined_on").withColumn("stored", F.lit(True))
    return base.join(last_changes(updates), "member_id", "full")


def merged_members(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Each member's record after the change log; deleted members are absent."""
    return current_records(members_with_changes(members, updates))


def current_records(both: DataFrame) -> DataFrame:
    """The records that hold after the last changes of ``members_with_changes``."""
    changed = F.col("last").isNotNull()
    out = both.where(~changed | (F.col("last.op") != "delete")).select(
        "member_id",
        *[F.when(changed, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c) for c in RECORD],
        F.when(F.col("stored").isNotNull(), F.col("joined_on"))
        .otherwise(F.to_date("first_insert"))
        .alias("joined_on"),
        F.col("last.change_id").alias("last_change_id"),
    )
    return out


@report
def merge_member_updates(t: Tables, target: str | None = None, parts: int = 16) -> DataFrame:
    """Merge the change log into the members table under ``target`` and return the current records.

    The first run starts the table from ``members``, in ``parts`` partitions by member;
    size them to a few hundred MB. Later runs merge into it and rewrite only partitions
    with a changed member. Each row keeps its member's last change, deletes included, so
    changes may arrive in any order and more than once: known ones rewrite nothing.
    """
    target = target or fresh_dir(t.spark, "merge_member_updates")
    path = os.path.join(target, "members")
    part = F.pmod(F.xxhash64("member_id"), F.lit(parts)).cast("int")
    if not exists(t.spark, path):
        rows = members_with_changes(t.members, t.member_updates).withColumn("part", part)
        return current_records(replace_table(rows.repartition("part"), path, ["part"]))
    table = t.spark.read.parquet(path)
    arrived = last_changes(t.member_updates).select(
        "member_id", F.col("last").alias("_last"), F.col("first_insert").alias("_first_insert")
    )
    last, first = F.greatest("last", "_last"), F.least("first_insert", "_first_insert")
    both = table.drop("part").join(arrived, "member_id", "full").withColumn("part", part)
    changed = both.where(~last.eqNullSafe(F.col("last")) | ~first.eqNullSafe(F.col("first_insert")))
    touched = [r.part for r in changed.select("part").distinct().collect()]  # at most ``parts``
    if touched:
        merged = both.withColumns({"last": last, "first_insert": first}).select(table.columns)
        replace_partitions(merged.where(F.col("part").isin(touched)).repartition("part"), path, ["part"], fresh_dir(t.spark, "member-merge"))
    return current_records(t.spark.read.schema(table.schema).parquet(path))


MERGE_MEMBER_UPDATES_SQL = """
WITH c AS (SELECT DISTINCT change_id, member_id, lower(trim(op)) AS op, changed_at, member_name, email, category
           FROM member_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c),
l AS (SELECT * FROM r WHERE rn = 1),
i AS (SELECT member_id, CAST(min(changed_at) AS DATE) AS first_insert FROM c WHERE op = 'insert' GROUP BY member_id),
ids AS (SELECT member_id FROM members UNION SELECT member_id FROM c)
SELECT ids.member_id,
       CASE WHEN l.member_id IS NOT NULL THEN l.member_name ELSE m.member_name END AS member_name,
       CASE WHEN l.member_id IS NOT NULL THEN l.email ELSE m.email END AS email,
       CASE WHEN l.member_id IS NOT NULL THEN l.category ELSE m.category END AS category,
       CASE WHEN m.member_id IS NOT NULL THEN m.joined_on ELSE i.first_insert END AS joined_on,
       l.change_id AS last_change_id
FROM ids LEFT JOIN members m ON m.member_id = ids.member_id
LEFT JOIN l ON l.member_id = ids.member_id
LEFT JOIN i ON i.member_id = ids.member_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""


def member_versions(members: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of a member record with its validity interval."""
    changes = distinct_changes(updates)
    w = Window.partitionBy("member_id").orderBy("changed_at", "change_id")
    timed = changes.withColumn("valid_to", F.lead("changed_at").over(w))
    started = timed.where(F.col("op") != "delete").select(
        "member_id", "change_id", *RECORD, F.col("changed_at").alias("valid_from"), "valid_to"
    )
    first_change = changes.groupBy("member_id").agg(F.min(F.struct("changed_at", "change_id")).alias("first"))
    stored = (
        members.select("member_id", *RECORD)
        .join(first_change, "member_id", "left")
        .select(
            "member_id",
            F.lit(None).cast("bigint").alias("change_id"),
            *RECORD,
            F.lit(None).cast("timestamp_ntz").alias("valid_from"),
            F.col("first.changed_at").alias("valid_to"),
        )
    )
    return stored.unionByName(started).withColumn("is_current", F.col("valid_to").isNull())


@report
def member_history(t: Tables, target: str | None = None) -> DataFrame:
    """Write the versioned member history under ``target`` and return it."""
    target = target or fresh_dir(t.spark, "member_history")
    return replace_table(member_versions(t.members, t.member_updates), os.path.join(target, "member_history"))


MEMBER_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT change_id, member_id, lower(trim(op)) AS op, changed_at, member_name, email, category
           FROM member_updates),
t AS (SELECT *, lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at, change_id) AS valid_to FROM c),
f AS (SELECT member_id, min(changed_at) AS first_at FROM c GROUP BY member_id)
SELECT m.member_id, CAST(NULL AS BIGINT) AS change_id, m.member_name, m.email, m.category,
       CAST(NULL AS TIMESTAMP) AS valid_from, f.first_at AS valid_to, f.first_at IS NULL AS is_current
FROM members m LEFT JOIN f ON f.member_id = m.member_id
UNION ALL
SELECT member_id, change_id, member_name, email, category, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM t WHERE op <> 'delete'
"""


@report
def member_profile(t: Tables, target: str | None = None) -> DataFrame:
    """Current member records with a borrowing summary, written under ``target``.

    Loans are summarised per member before the join, so a member with a large
    share of all loans reaches the join as one row.
    """
    target = target or fresh_dir(t.spark, "member_profile")
    loans = distinct_loans(
        t.loans.where(F.col("member_id").isNotNull()).select("loan_id", "member_id", "start_date", "end_date")
    )
    summary = loans.groupBy("member_id").agg(
        F.count("*").alias("loans"),
        F.min(F.to_date("start_date")).alias("first_loan"),
        F.max(F.to_date("start_date")).alias("last_loan"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("open_loans"),
    )
    current = merged_members(t.members, t.member_updates)
    profile = current.join(summary, "member_id", "left").select(
        "member_id", *RECORD,
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        "first_loan", "last_loan",
        F.coalesce("open_loans", F.lit(0)).cast("bigint").alias("open_loans"),
    )
    return replace_table(profile, os.path.join(target, "member_profile"))


MEMBER_PROFILE_SQL = (
    "SELECT cur.member_id, cur.member_name, cur.email, cur.category, coalesce(s.loans, 0) AS loans, "
    "s.first_loan, s.last_loan, coalesce(s.open_loans, 0) AS open_loans FROM ("
    + MERGE_MEMBER_UPDATES_SQL
    + """) cur
LEFT JOIN (SELECT member_id AS mid, count(*) AS loans, min(CAST(start_date AS DATE)) AS first_loan,
                  max(CAST(start_date AS DATE)) AS last_loan, count(*) FILTER (WHERE end_date IS NULL) AS open_loans
           FROM (SELECT DISTINCT loan_id, member_id, start_date, end_date FROM loans WHERE member_id IS NOT NULL)
           GROUP BY member_id) s ON s.mid = cur.member_id
"""
)
