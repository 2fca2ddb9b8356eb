"""Look-ups spread over shares."""

import re

from shelfwise.operators.skew import look_up
from shelfwise.plans.feed import overdue_loans_as_of
from shelfwise.sources.schemas import SCHEMAS


def test_copies_of_the_known_rows_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, i % 3 or None) for i in range(20)], "id long, k long")
    known = spark.createDataFrame([(1, "a"), (3, "c")], "k long, name string")
    found = look_up(rows, known, "k", "id")
    assert {(r.id, r.k, r.name) for r in found.collect()} == {(i, i % 3 or None, "a" if i % 3 == 1 else None) for i in range(20)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_overdue_loans_meet_their_readers_without_a_broadcast(spark, tmp_path):
    for name in ("loans", "loan_events", "members", "member_updates"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = overdue_loans_as_of(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[member_id#\w+, _share#", plan)
