"""The members table takes changes in place, in any order and more than once."""

import os

from pyspark.sql import functions as F

from shelfwise.plans.changes import merge_member_updates, merged_members
from shelfwise.sources import Tables
from tests.helpers import bag


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_later_changes_merge_into_the_table(spark, sf001, scratch):
    t = Tables.load(spark, sf001)
    late = F.xxhash64("change_id") % 2 == 0

    def merge(updates):
        return bag(merge_member_updates(Tables.of(spark, members=t.members, member_updates=updates), target=scratch).collect())

    assert merge(t.member_updates.where(~late)) == bag(merged_members(t.members, t.member_updates.where(~late)).collect())
    whole = bag(merged_members(t.members, t.member_updates).collect())
    assert merge(t.member_updates.where(late)) == whole
    files = _files(scratch)
    assert merge(t.member_updates) == whole
    assert _files(scratch) == files


def test_one_change_rewrites_one_partition(spark, sf001, scratch):
    t = Tables.load(spark, sf001)
    merge_member_updates(t, target=scratch)
    files = _files(scratch)
    one = t.member_updates.limit(1).withColumns({
        "change_id": F.lit(-1).cast("long"), "changed_at": F.lit("2100-01-01 00:00:00").cast("timestamp_ntz"), "op": F.lit("delete"),
    })
    member = one.first().member_id
    left = merge_member_updates(Tables.of(spark, members=t.members, member_updates=one.where(F.col("member_id") == member)), target=scratch)
    assert left.where(F.col("member_id") == member).count() == 0
    assert len({os.path.dirname(f) for f in files - _files(scratch)}) == 1
