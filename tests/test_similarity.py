"""Nearly equal texts against the edit distance of all pairs."""

import random
from itertools import combinations

import pytest

from shelfwise.operators.similarity import near_texts
from shelfwise.plans.variants import title_near_matches
from shelfwise.sources import Tables
from shelfwise.sources.schemas import BOOKS


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_pairs_equal_brute_force(spark, edits):
    r = random.Random(edits)
    texts = {"", "a", "é", "ab", "ba", "𝔸b"}
    for _ in range(25):
        text = "".join(r.choices("abé", k=r.randint(1, 14)))
        for _ in range(8):  # drifts away, one made-up typing error after the other
            texts.add(text)
            at = r.randint(0, len(text))
            text = text[:at] + r.choice(["", "a", "b", "é𝔸"]) + text[at + r.randint(0, 1) :]
    rows = spark.createDataFrame([(t, str(t.count("𝔸"))) for t in texts], "text string, same string")
    want = {(a, b, distance(a, b)) for a, b in combinations(sorted(texts), 2) if a.count("𝔸") == b.count("𝔸")}
    got = [tuple(p) for p in near_texts(rows, "text", edits, "same").collect()]
    assert len(got) == len(set(got)) and set(got) == {p for p in want if p[2] <= edits}


def test_titles_with_typing_errors(spark):
    titles = [("The Salt Archive", 1), (" the salt archive", 2), ("The Slat Archive", 2), ("Tide, volume 1", 3), ("Tide, volume 2", 3),
              ("Tides, volume 2", None), (None, 1), ("x" * 5000, 4), ("x" * 4999 + "y", 4)]
    books = spark.createDataFrame([(i, title, author, 1, 2000) for i, (title, author) in enumerate(titles)], BOOKS)
    assert {tuple(p) for p in title_near_matches(Tables.of(spark, books=books)).collect()} == {
        ("the salt archive", "the slat archive", 2, 2, 1, 1), ("tide, volume 2", "tides, volume 2", 1, 1, 1, 0),
        ("x" * 5000, "x" * 4999 + "y", 1, 1, 1, 1),
    }
