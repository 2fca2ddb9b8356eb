"""Streaming jobs give the batch result whatever the batch cuts, and restarts add nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.plans.feed import apply_events, distinct_events
from shelfwise.sources import Tables
from shelfwise.streaming import feed_stream
from shelfwise.streaming.feed_stream import (
    apply_loan_events,
    checkout_counts_stream,
    dedupe_loan_events,
    quarantined_returns,
    sliding_week_checkouts,
)
from tests.helpers import bag


def _cut_feed(spark, sf001, root, order):
    """The sf0.01 tables with the event feed cut into five files by ``order``."""
    ev = spark.read.parquet(os.path.join(sf001, "loan_events.parquet"))
    cut = ev.withColumn("_part", F.ntile(5).over(Window.orderBy(*order)))
    for i in range(1, 6):
        cut.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(os.path.join(root, "loan_events.parquet"))
    for name in ["loans", "books", "members", "authors", "member_updates"]:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def split_feed(spark, sf001, tmp_path_factory):
    return _cut_feed(spark, sf001, str(tmp_path_factory.mktemp("feed")), ["recorded_at", "event_id"])


@pytest.fixture(scope="module")
def reversed_feed(spark, sf001, tmp_path_factory):
    """Later copies of an event come before its first one."""
    return _cut_feed(spark, sf001, str(tmp_path_factory.mktemp("reversed")), [F.desc("recorded_at"), "event_id"])


def test_dedupe_is_independent_of_cuts_and_restarts(spark, sf001, split_feed, scratch):
    whole = dedupe_loan_events(spark, sf001, target=os.path.join(scratch, "a"))
    target = os.path.join(scratch, "b")
    cut = dedupe_loan_events(spark, split_feed, target=target)
    again = dedupe_loan_events(spark, split_feed, target=target)
    assert bag(whole.collect()) == bag(cut.collect()) == bag(again.collect())
    batch = distinct_events(Tables.load(spark, sf001).loan_events).where(F.col("kind").isin("checkout", "return", "renew"))
    assert whole.count() == batch.count()


def test_apply_matches_batch(spark, sf001, split_feed, scratch):
    t = Tables.load(spark, sf001)
    want, _ = apply_events(t.loans, distinct_events(t.loan_events))
    got = apply_loan_events(spark, split_feed, target=os.path.join(scratch, "loans"))
    assert bag(got.collect()) == bag(want.collect())


def test_checkout_counts_independent_of_cuts(spark, sf001, split_feed, scratch):
    a = checkout_counts_stream(spark, sf001, target=os.path.join(scratch, "c1"))
    b = checkout_counts_stream(spark, split_feed, target=os.path.join(scratch, "c2"))
    assert bag(a.collect()) == bag(b.collect())


def test_copies_may_arrive_in_any_order(spark, sf001, reversed_feed, scratch):
    for name, job in [("events", dedupe_loan_events), ("counts", checkout_counts_stream)]:
        want = job(spark, sf001, target=os.path.join(scratch, name))
        got = job(spark, reversed_feed, target=os.path.join(scratch, f"{name}-reversed"))
        assert bag(got.collect()) == bag(want.collect())


def test_days_are_written_once_when_final(spark, split_feed, scratch, monkeypatch):
    written, write = [], feed_stream._write

    def noted(df, path, *parts):
        if path.endswith("final_counts"):
            written.extend(r.day for r in df.select("day").distinct().collect())
        write(df, path, *parts)

    monkeypatch.setattr(feed_stream, "_write", noted)
    counts = checkout_counts_stream(spark, split_feed, target=scratch)
    latest = spark.read.parquet(os.path.join(split_feed, "loan_events.parquet")).agg(F.max("recorded_at")).first()[0]
    last = latest.date() - dt.timedelta(days=4)
    days = {r.day for r in counts.select("day").distinct().collect()}
    assert sorted(written) == sorted(d for d in days if d <= last)


def test_apply_survives_a_stop_at_any_write(spark, sf001, split_feed, scratch, monkeypatch):
    t = Tables.load(spark, sf001)
    want, unknown = apply_events(t.loans, distinct_events(t.loan_events))
    want, unknown = bag(want.collect()), bag(unknown.select(*feed_stream.EVENT_COLUMNS).collect())
    write, left = feed_stream._write, []

    def stopping(df, path, *parts):
        left[0] -= 1
        if left[0] == 0:
            raise RuntimeError("stopped")
        write(df, path, *parts)

    monkeypatch.setattr(feed_stream, "_write", stopping)
    for calls in (2, 5, 4):  # in the first load, then in two batches
        left[:] = [calls]
        with pytest.raises(Exception, match="stopped"):
            apply_loan_events(spark, split_feed, target=scratch)
    left[:] = [1000]
    assert bag(apply_loan_events(spark, split_feed, target=scratch).collect()) == want
    assert unknown and bag(quarantined_returns(spark, scratch).collect()) == unknown


def test_a_batch_rewrites_only_the_ranges_it_names(spark, sf001, tmp_path, scratch):
    """One return made up for the test: a single range of loan ids has new files afterwards."""
    root = str(tmp_path)
    for name in ["loans", "books", "members", "authors", "member_updates"]:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    events = spark.read.parquet(os.path.join(sf001, "loan_events.parquet"))
    known = events.join(spark.read.parquet(os.path.join(sf001, "loans.parquet")), "loan_id", "left_semi").select(events.columns)
    one = known.where(F.lower(F.trim("kind")) == "return").orderBy("event_id").limit(1)
    feed = os.path.join(root, "loan_events.parquet")
    one.coalesce(1).write.parquet(feed)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(scratch, "loans")) for f in names if f.endswith(".parquet")}

    apply_loan_events(spark, root, scratch, loans_per_range=3000)
    before = files()
    assert len({os.path.dirname(f) for f in before}) > 5
    one.withColumn("event_id", F.col("event_id") + 10**12).coalesce(1).write.mode("append").parquet(feed)
    apply_loan_events(spark, root, scratch, loans_per_range=3000)
    assert len({os.path.dirname(f) for f in files() - before}) == 1


@pytest.mark.parametrize("job,table", [(apply_loan_events, "loans"), (dedupe_loan_events, "events"), (sliding_week_checkouts, "final_counts"), (checkout_counts_stream, "final_counts")])
def test_a_run_merges_once_however_many_batches_it_takes(spark, split_feed, scratch, monkeypatch, job, table):
    written, write = [], feed_stream._write
    monkeypatch.setattr(feed_stream, "_write", lambda df, path, *parts: (written.append(os.path.basename(path)), write(df, path, *parts)))
    job(spark, split_feed, target=scratch)
    assert written.count("arrivals") == 5 and written.count(table) == 1


def test_loan_ids_may_lie_far_apart(spark, scratch):
    loans = spark.createDataFrame([(i * 10**13,) for i in range(10)], "loan_id long")
    assert feed_stream._range_width(Tables.of(spark, loans=loans), f"{scratch}/ranges", 4) == 36 * 10**12 + 1


@pytest.mark.parametrize("job", [dedupe_loan_events, checkout_counts_stream, sliding_week_checkouts])
def test_folders_do_not_grow_with_the_days(spark, tmp_path, scratch, job):
    """A feed made up for the test: one checkout on each of 300 days."""
    day = F.timestamp_add("DAY", F.col("id").cast("int"), F.lit(dt.datetime(2025, 1, 1, 9)).cast("timestamp_ntz"))
    events = spark.range(300).select(
        *[F.col("id").alias(c) for c in ("event_id", "loan_id", "member_id", "book_id")],
        F.lit("checkout").alias("kind"), day.alias("event_time"), day.alias("recorded_at"), F.lit("BR01").alias("branch"),
    )
    events.coalesce(1).write.parquet(str(tmp_path / "loan_events.parquet"))
    assert job(spark, str(tmp_path), target=scratch).count() == (306 if job is sliding_week_checkouts else 300)
    assert sum("=" in os.path.basename(folder) for folder, _, _ in os.walk(scratch)) < 20
