"""A small hand-made library: namesakes, accents, ties, empty months and boundary cases.

All names, titles and dates are made up for the tests.
"""

import datetime as dt

from shelfwise.sources import Tables
from shelfwise.sources.schemas import AUTHORS, BOOKS, LOAN_EVENTS, LOANS, MEMBER_UPDATES, MEMBERS


def d(s):
    return dt.datetime.fromisoformat(s)


AUTHOR_ROWS = [(1, "Arden"), (2, "Bellac"), (3, "Corin"), (4, "Dorval")]

MEMBER_ROWS = [
    (1, "Alix", None, "adult", None),
    (2, "Camille", None, "adult", None),
    (3, "Camille", None, "student", None),
    (4, "Élie", None, "adult", None),
    (5, "Noa", None, "child", None),
    (6, "Sacha", None, "senior", None),
]

BOOK_ROWS = [
    (10, "Aube", 1, 1, 1990),
    (11, "Brume", 1, 0, 1991),
    (12, "Cime", 2, 1, 2001),
    (13, "Dune", 2, 1, 2002),
    (14, "Écume", 3, 1, 2010),
    (15, "Falaise", None, 0, None),
]

LOAN_ROWS = [
    (1, 1, 10, "2024-12-29", "2025-01-08"),
    (2, 1, 10, "2025-01-05", "2025-01-12"),
    (3, 2, 10, "2025-01-05", "2025-01-19"),
    (4, 3, 11, "2025-01-05", None),
    (5, 4, 12, "2025-01-05", "2025-01-06"),
    (6, 6, 13, "2025-01-05", "2025-01-05"),
    (7, 4, 10, "2025-03-04", "2025-03-25"),
    (8, 6, 12, "2025-03-05", None),
    (9, 1, 12, "2025-08-20", None),
]


def tables(spark, loan_rows=LOAN_ROWS, book_rows=BOOK_ROWS):
    loans = [
        (i, m, b, d(s + " 10:00:00"), d(e + " 16:00:00") if e else None, d(s + " 10:05:00"))
        for i, m, b, s, e in loan_rows
    ]
    # A delivery copy of loan 2: it must count once everywhere.
    loans = loans + [loans[1]] if loans else loans
    return Tables.of(
        spark,
        authors=spark.createDataFrame(AUTHOR_ROWS, AUTHORS),
        members=spark.createDataFrame(MEMBER_ROWS, MEMBERS),
        books=spark.createDataFrame(book_rows, BOOKS),
        loans=spark.createDataFrame(loans, LOANS),
        loan_events=spark.createDataFrame([], LOAN_EVENTS),
        member_updates=spark.createDataFrame([], MEMBER_UPDATES),
    )
