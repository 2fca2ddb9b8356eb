import os

import pytest
from pyspark.sql import functions as F

from shelfwise.sources import Tables, ingest
from shelfwise.sources.ingest import incremental_loans_load, load_loans
from tests.helpers import bag


def test_increments_add_up_to_the_full_load(spark, sf001, scratch):
    t = Tables.load(spark, sf001)
    full = load_loans(t, target=os.path.join(scratch, "full"))
    target = os.path.join(scratch, "inc")
    # Slices cut by arrival time; the middle one is run twice as if it had stopped.
    for upto in ["2021-06-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 00:00:00", None]:
        got = incremental_loans_load(t, target=target, upto=upto)
    assert bag(got.collect()) == bag(full.collect())
    again = incremental_loans_load(t, target=target)
    assert bag(again.collect()) == bag(full.collect())


@pytest.mark.parametrize("step", [0, 1, 2])
def test_a_stopped_load_is_finished_by_the_next(spark, sf001, scratch, monkeypatch, step):
    """Stops before the stage is recorded, before it is applied and before the new mark is stored."""
    t = Tables.load(spark, sf001)
    target, calls = os.path.join(scratch, "inc"), []

    def stopping(write):
        def run(*args):
            if len(calls) == step:
                raise InterruptedError
            calls.append(write)
            return write(*args)

        return run

    incremental_loans_load(t, target=target, upto="2024-01-01 00:00:00")
    with monkeypatch.context() as patch:
        for name in ("_write_state", "_apply_stage"):
            patch.setattr(ingest, name, stopping(getattr(ingest, name)))
        with pytest.raises(InterruptedError):
            incremental_loans_load(t, target=target)
    got = incremental_loans_load(t, target=target)
    assert bag(got.collect()) == bag(load_loans(t, target=os.path.join(scratch, "full")).collect())
    left, right = (spark.read.parquet(os.path.join(scratch, d, "loans_quarantine")).select("loan_id", "problem") for d in ("inc", "full"))
    assert bag(left.collect()) == bag(right.collect())


def test_load_loans_rerun_is_idempotent(spark, sf001, scratch):
    t = Tables.load(spark, sf001)
    target = os.path.join(scratch, "x")
    a = bag(load_loans(t, target=target).collect())
    b = bag(load_loans(t, target=target).collect())
    assert a == b
    q = spark.read.parquet(os.path.join(target, "loans_quarantine"))
    assert q.where(F.col("problem").isNull()).count() == 0 and q.count() > 0
