"""An erasure is whole or absent, wherever it stops."""

import pytest
from pyspark.sql import DataFrameWriter

from shelfwise.plans.erasure import ERASED_FROM, deleted_members, erase_deleted_members, erased_tables
from shelfwise.sources import Tables
from tests.helpers import bag


def contents(t):
    return {n: bag(t.table(n).collect()) for n in ERASED_FROM}


@pytest.fixture(scope="module")
def erased(spark, sf001, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("erased"))
    erase_deleted_members(spark, sf001, target)
    return erased_tables(spark, target)


def test_no_table_names_a_deleted_member(spark, sf001, erased):
    before = Tables.load(spark, sf001)
    gone = deleted_members(before.member_updates)
    assert gone.count() > 0
    for name in ERASED_FROM:
        assert erased.table(name).join(gone, "member_id", "left_semi").count() == 0
    assert erased.loan_events.count() == before.loan_events.count()
    books = [t.loans.dropDuplicates(["loan_id"]).groupBy("book_id").count() for t in (before, erased)]
    assert bag(books[0].collect()) == bag(books[1].collect())


def test_erasing_again_changes_nothing(erased, scratch):
    again = erase_deleted_members(erased, scratch)
    assert bag(again.collect()) == bag(erased.loans.collect())
    assert contents(erased_tables(erased.spark, scratch)) == contents(erased)


@pytest.mark.parametrize("writes", range(5))
def test_a_stopped_erasure_is_finished(spark, sf001, scratch, monkeypatch, erased, writes):
    write, done = DataFrameWriter.parquet, []

    def stop(self, path, *args, **kwargs):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(path)
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(DataFrameWriter, "parquet", stop)
        erase_deleted_members(spark, sf001, scratch)
    with pytest.raises(FileNotFoundError):
        erased_tables(spark, scratch)
    erase_deleted_members(spark, sf001, scratch)
    assert contents(erased_tables(spark, scratch)) == contents(erased)
