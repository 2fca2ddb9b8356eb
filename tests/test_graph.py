from shelfwise.operators.graph import connected_components
from shelfwise.plans.variants import member_duplicate_clusters
from shelfwise.sources import Tables
from shelfwise.sources.schemas import MEMBERS


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (10, 11), (2, 1)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 260).selectExpr("id AS src", "id - 1 AS dst")
    got = connected_components(edges).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, 260)]


def test_member_duplicates_are_transitive(spark):
    import datetime as dt

    j = dt.date(2024, 3, 1)
    # Made-up members: 1-2 share an e-mail, 2-3 share a name (with other case,
    # accents and blanks) and join date, 4 shares 3's name on another date.
    rows = [
        (1, "Léa Martin", "lea@x.invalid", "adult", dt.date(2020, 1, 1)),
        (2, "Lea  MARTIN ", " LEA@x.invalid ", "adult", j),
        (3, "léa martin", None, "adult", j),
        (4, "Lea Martin", None, "adult", dt.date(2021, 1, 1)),
        (5, None, None, "child", None),
    ]
    t = Tables.of(spark, members=spark.createDataFrame(rows, MEMBERS))
    got = sorted(tuple(r) for r in member_duplicate_clusters(t).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
