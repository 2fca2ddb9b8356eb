"""Segment operators against brute force, with one key holding most rows so it spans many segments."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.segments import gap_stats, latest_before, row_number_by, running_peak, sessions


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 40)
        out.append((key, rnd.randint(0, 500), rnd.choice([1, 1, -1]), i))
    return out


def test_row_number_by(spark, rows):
    df = spark.createDataFrame(rows, "k long, v long, delta int, id long")
    got = row_number_by(df, ["k"], [F.desc("v"), F.asc("id")], partitions=9).select("id", "rank").toPandas()
    p = pd.DataFrame(rows, columns=["k", "v", "delta", "id"]).sort_values(["k", "v", "id"], ascending=[True, False, True])
    p["rank"] = p.groupby("k").cumcount() + 1
    assert dict(zip(got.id, got["rank"])) == dict(zip(p.id, p["rank"]))


def test_running_peak(spark, rows):
    df = spark.createDataFrame(rows, "k long, v long, delta int, id long")
    got = {r.k: (r.peak, r.peak_at) for r in running_peak(df, "k", "v", "delta", partitions=9).collect()}
    p = pd.DataFrame(rows, columns=["k", "v", "delta", "id"]).sort_values(["k", "v", "delta"])
    want = {}
    for k, g in p.groupby("k"):
        run = g.delta.cumsum()
        peak = run.max()
        want[k] = (peak, g.v[run == peak].min())
    assert got == want


def test_gap_stats(spark, rows):
    df = spark.createDataFrame(rows, "k long, v long, delta int, id long")
    got = {r.k: (r.n, r.first, r.last, r.max_gap) for r in gap_stats(df, "k", "v", partitions=9).collect()}
    p = pd.DataFrame(rows, columns=["k", "v", "delta", "id"])
    for k, g in p.groupby("k"):
        s = g.v.sort_values()
        gaps = s.diff().dropna()
        assert got[k] == (len(s), s.min(), s.max(), int(gaps.max()) if len(gaps) else None)


def test_sessions(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    data = []
    for i in range(2500):
        key = 1 if rnd.random() < 0.7 else rnd.randint(2, 20)
        # Mostly short steps so sessions run across segment boundaries.
        data.append((key, base + dt.timedelta(minutes=rnd.randint(0, 4000) * 7)))
    df = spark.createDataFrame(data, "k long, t timestamp_ntz")
    got = sessions(df, "k", "t", 30 * 60, partitions=11)
    got = sorted(tuple(r) for r in got.groupBy("k", "session_start").agg(F.count("*").alias("n")).collect())
    p = pd.DataFrame(data, columns=["k", "t"]).sort_values(["k", "t"])
    want = []
    for k, g in p.groupby("k"):
        start, n, prev = None, 0, None
        for t in g.t:
            if prev is None or (t - prev).total_seconds() > 1800:
                if start is not None:
                    want.append((k, start.to_pydatetime(), n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((k, start.to_pydatetime(), n))
    assert got == sorted(want)


def test_row_number_keeps_other_columns(spark):
    """Ranks stay gapless with a column beside key and order, and without shared exchanges."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(200_000).selectExpr("id % 3 AS k", "hash(id) AS v", "id", "id * 2 AS other")
        ranked = row_number_by(df, ["k"], [F.asc("v"), F.asc("id")])
        got = ranked.groupBy("k").agg(F.count_distinct("rank").alias("n"), F.max("rank").alias("top"), F.count("*").alias("rows"))
        assert all(r.n == r.top == r.rows for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_latest_before(spark, rows):
    """Changes tie with rows and with each other; key 3 has none, key 2 one without a time."""
    rnd = random.Random(8)
    changes = [(k, t, n, (f"{k}@{t}#{n}" if rnd.random() < 0.8 else None,)) for n in range(300) if (k := rnd.choice([1, 1, 2, 5, 7])) and (t := rnd.randint(0, 500)) is not None]
    changes += [(2, None, 900, ("start",)), (1, None, 901, ("start",))]
    asked = [(k if k != 40 else None, v, i) for k, v, _, i in rows]
    got = latest_before(
        spark.createDataFrame(asked, "k long, t long, id long"),
        spark.createDataFrame(changes, "k long, t long, n long, said struct<text:string>"), "k", "t", "said", ["n"], partitions=9,
    ).collect()

    def said(key, time):
        known = [c for c in changes if c[0] == key and (c[1] is None or c[1] <= time)]
        return max(known, key=lambda c: (c[1] is not None, c[1] or 0, c[2]))[3] if known else None

    assert {r.id: r.said and tuple(r.said) for r in got} == {i: said(k, v) for k, v, i in asked}
    assert len(got) == len(asked)
