"""Expected rows of the reports on the hand-made library."""

import datetime as dt

import pytest

from shelfwise.plans import catalog, members, monthly, patterns, trends
from tests.fixture import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_member_reports(t):
    assert rows(members.member_count(t)) == [(6,)]
    assert rows(members.avg_loans_per_borrower(t)) == [(1.8,)]
    assert sorted(rows(members.loans_per_member(t))) == [(1, 3), (2, 1), (3, 1), (4, 2), (6, 2)]
    assert rows(members.frequent_borrowers(t)) == [(1, 3)]
    totals = sorted(rows(members.member_loan_totals(t)))
    assert totals == [(1, "Alix", 3), (2, "Camille", 1), (3, "Camille", 1), (4, "Élie", 2), (5, "Noa", 0), (6, "Sacha", 2)]


def test_top_members_breaks_ties_by_id(t):
    assert rows(members.top_members(t)) == [(1, 1, "Alix", 3), (2, 4, "Élie", 2), (3, 6, "Sacha", 2)]


def test_inactive_members_boundary(t):
    got = sorted(rows(members.inactive_members(t, as_of="2025-09-01")))
    assert got == [
        (2, "Camille", dt.date(2025, 1, 5), 239),
        (3, "Camille", dt.date(2025, 1, 5), 239),
        (4, "Élie", dt.date(2025, 3, 4), 181),
        (5, "Noa", None, None),
    ]


def test_catalog_reports(t):
    assert rows(catalog.catalog_stats(t)) == [(6, 4, 3, 66.67)]
    assert sorted(rows(catalog.books_per_author(t)), key=repr) == sorted([(1, 2), (2, 2), (3, 1), (None, 1)], key=repr)
    assert sorted(rows(catalog.author_loan_totals(t))) == [(1, "Arden", 5), (2, "Bellac", 4), (3, "Corin", 0)]
    assert rows(catalog.borrowed_book_share(t)) == [(66.67,)]
    assert rows(catalog.never_borrowed_share(t)) == [(2, 33.33)]
    assert rows(catalog.never_borrowed_books(t)) == [(14, "Écume", "Corin", 1)]
    # Bellac has exactly 2 loans per book: not above the threshold.
    assert rows(catalog.high_turnover_authors(t)) == [(1, "Arden", 5, 2, 2.5)]


def test_top_books_of_year_fills_with_unborrowed(t):
    got = rows(catalog.top_books_of_year(t, 2025, 10))
    assert [(r[2], r[4], r[5]) for r in got] == [("Aube", 3, 2), ("Cime", 3, 3), ("Brume", 1, 1), ("Dune", 1, 1), ("Écume", 0, 0)]


def test_time_reports(t):
    assert sorted(rows(trends.loans_by_weekday(t))) == [(1, "Dimanche", 6, 1.2), (3, "Mardi", 1, 0.2), (4, "Mercredi", 2, 0.4)]
    assert rows(trends.avg_loan_duration(t)) == [(8.83,)]
    assert sorted(rows(trends.monthly_loan_trend(t))) == [
        ("2024-12", 1, None, None), ("2025-01", 5, 1, 400.0), ("2025-03", 2, 5, -60.0), ("2025-08", 1, 2, -50.0),
    ]
    assert rows(trends.year_coverage(t, 2025)) == [(dt.date(2025, 1, 5), dt.date(2025, 8, 20), 8)]
    assert sorted(rows(trends.selected_months_summary(t, 2025))) == [(1, 5, 5, 4), (3, 2, 2, 2)]
    assert sorted(rows(trends.loans_by_month(t, "2025-09-01"))) == [
        (2025, 1, "January", 5), (2025, 3, "March", 2), (2025, 8, "August", 1),
    ]


def test_monthly_report(t):
    got = sorted(rows(monthly.monthly_report(t, 2025)))
    assert len(got) == 12
    assert got[0] == (2025, 1, "January", 5, 5, 1.0, 66.67, 4, 6, "Aube (2), Brume (1), Cime (1)")
    assert got[1] == (2025, 2, "February", 0, 0, 0.0, 0.0, 0, 6, "Aucun emprunt ce mois")
    assert got[2] == (2025, 3, "March", 2, 2, 1.0, 33.33, 2, 6, "Aube (1), Cime (1)")
    assert got[7] == (2025, 8, "August", 1, 1, 1.0, 16.67, 1, 6, "Cime (1)")
    assert sum(r[3] for r in got) == rows(trends.year_coverage(t, 2025))[0][2]


def test_monthly_activity_report(t):
    got = sorted(rows(monthly.monthly_activity_report(t, 2025)))
    assert got == [
        (2025, 1, "Janvier", 5, 5, 1.0, "Faible activité", "Aube (2) | Brume (1) | Cime (1)"),
        (2025, 2, "Février", 0, 0, 0.0, "Aucune activité", "N/A"),
        (2025, 3, "Mars", 2, 2, 1.0, "Faible activité", "Aube (1) | Cime (1)"),
    ]


def test_daily_borrowers_sorts_names_without_accents(t):
    got = rows(members.daily_borrowers(t, 2025, 1))
    assert got == [(dt.date(2025, 1, 5), 5, 4, "Alix, Camille, Élie, Sacha")]


def test_unknown_book_uses_up_a_rank(spark):
    extra = [(20, 1, 99, "2025-05-02", None), (21, 2, 99, "2025-05-02", None), (22, 3, 10, "2025-05-03", None)]
    t = tables(spark, loan_rows=extra)
    got = rows(monthly.monthly_top_books(t, 2025, k=1))
    assert got == []
    got = rows(monthly.monthly_top_books(t, 2025, k=2))
    assert got == [(2025, 5, "Aube (1)")]


def test_equal_entries_listed_once(spark):
    books = [(10, "Aube", 1, 1, None), (11, "Aube", 1, 1, None), (12, "Cime", 2, 1, None)]
    loans = [(1, 1, 10, "2025-01-02", None), (2, 1, 11, "2025-01-02", None), (3, 2, 12, "2025-01-03", None)]
    t = tables(spark, loan_rows=loans, book_rows=books)
    got = sorted(rows(monthly.monthly_activity_report(t, 2025, months=[1])))
    assert got[0][-1] == "Aube (1) | Cime (1)"


@pytest.mark.parametrize("n,label", [(9, "Faible activité"), (10, "Activité modérée"), (49, "Activité modérée"), (50, "Forte activité")])
def test_activity_bands(spark, n, label):
    loans = [(i, 1, 10, "2025-02-03", None) for i in range(n)]
    got = rows(monthly.monthly_activity_report(tables(spark, loan_rows=loans), 2025, months=[2]))
    assert got[0][6] == label


def test_empty_inputs_still_give_twelve_months(spark):
    t = tables(spark, loan_rows=[])
    got = rows(monthly.monthly_report(t, 2025))
    assert len(got) == 12 and all(r[3] == 0 and r[-1] == "Aucun emprunt ce mois" for r in got)
    assert rows(trends.year_coverage(t, 2025)) == [(None, None, 0)]
    t = tables(spark, loan_rows=[], book_rows=[])
    got = rows(monthly.monthly_report(t, 2025))
    assert len(got) == 12 and all(r[8] == 0 for r in got)
    assert rows(catalog.catalog_stats(t)) == [(0, 0, 0, None)]


def test_return_time_curves_count_loans_still_out(t):
    got = {(r.category, r.days): (r.at_risk, r.returned, round(r.still_out, 6)) for r in patterns.return_time_curves(t, as_of="2025-03-10").collect()}
    assert got == {
        # Five loans, of which one was out for six days at the time.
        ("adult", 1): (5, 1, 0.8), ("adult", 7): (3, 1, 0.533333), ("adult", 10): (2, 1, 0.266667), ("adult", 14): (1, 1, 0.0),
        ("senior", 0): (2, 1, 0.5),
    }
