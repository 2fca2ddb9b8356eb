"""Estimates stay within their allowed errors of the exact results."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.estimates import approx_monthly_borrowers, approx_top_books, borrowers_of_any_period, loan_duration_quantiles
from shelfwise.sources import Tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables.load(spark, sf001)


def test_borrowers_are_within_eight_percent(tables):
    known = tables.loans.where("start_date IS NOT NULL AND member_id IS NOT NULL")
    exact = known.groupBy(F.date_format("start_date", "yyyy-MM").alias("m")).agg(F.count_distinct("member_id").alias("n"))
    want = {r.m: r.n for r in exact.collect()}
    got = {r.year_month: r.borrowers for r in approx_monthly_borrowers(tables).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[m] - n) <= 0.08 * n for m, n in want.items())


def test_borrowers_of_overlapping_periods(tables):
    days = {}
    for r in tables.loans.where("start_date IS NOT NULL AND member_id IS NOT NULL").select(F.to_date("start_date").alias("day"), "member_id").collect():
        days.setdefault(r.day, set()).add(r.member_id)

    def exact(a, b):
        return len(set().union(*(members for day, members in days.items() if a <= day <= b)))

    years = borrowers_of_any_period(tables).collect()
    assert len(years) == 74 and (min(years).first_day, max(years).last_day) == (dt.date(2019, 1, 1), dt.date(2026, 1, 31))
    day = dt.date(2024, 5, 15)
    some = [(day, day), (day, day), (day, dt.date(2024, 6, 20)), (dt.date(2030, 1, 1), dt.date(2030, 2, 1)), (day, dt.date(2024, 5, 1))]
    rows = borrowers_of_any_period(tables, some).collect()
    assert len(rows) == 4
    assert all(abs(r.borrowers - exact(r.first_day, r.last_day)) <= 0.08 * exact(r.first_day, r.last_day) for r in years + rows)


def test_quantiles_are_within_one_percent_of_their_rank(tables):
    lengths = {}
    for r in tables.loans.dropDuplicates(["loan_id"]).where("start_date IS NOT NULL AND end_date IS NOT NULL").select(
        F.year("start_date").alias("year"), F.datediff("end_date", "start_date").alias("days")
    ).collect():
        lengths.setdefault(r.year, []).append(r.days)
    rows = loan_duration_quantiles(tables).collect()
    assert {r.year: r.loans for r in rows} == {year: len(days) for year, days in lengths.items()}
    for r in rows:
        n, days = r.loans, lengths[r.year]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(d < value for d in days) <= (share + 0.01) * n
            assert sum(d <= value for d in days) >= (share - 0.01) * n


def test_top_books_are_the_most_borrowed(tables):
    rows = tables.loans.where("book_id IS NOT NULL").select("loan_id", "book_id").distinct().collect()
    exact = Counter(r.book_id for r in rows)
    got = [(r.book_id, r.est_loans) for r in approx_top_books(tables, k=20).collect()]
    assert got == sorted(exact.items(), key=lambda b: (-b[1], b[0]))[:20]
