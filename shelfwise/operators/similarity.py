"""Joins of texts that are nearly equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, i: int, segments: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment ``i`` of a text cut into ``segments`` of nearly equal size."""
    start, end = (F.floor(length * j / segments).cast("int") for j in (i, i + 1))
    return start, end - start


def near_texts(texts: DataFrame, text: str, max_edits: int, same: str) -> DataFrame:
    """Pairs of different texts at most ``max_edits`` apart: text_a (the smaller), text_b and edits.

    ``texts`` has each text once, without nulls; the column ``same`` must be equal in both
    texts of a pair. An edit inserts, deletes or replaces one character.

    A text cut into one segment more than there may be edits keeps at least one of them
    whole. So texts meet on a segment and its place, shifted by no more than the edits
    before and after it allow, and only pairs that pass the exact test leave the join.
    """
    segments, length = max_edits + 1, F.length("text")
    rows = texts.select(F.col(text).alias("text"), F.col(same).alias("same"))

    def meeting(size: Column, i: int, start: Column, width: Column) -> Column:
        part = F.when((start >= 0) & (start + width <= length), F.substring(F.col("text"), start + 1, width))
        return F.when(part.isNotNull(), F.xxhash64(size, F.lit(i), part, "same"))

    own = [meeting(length, i, *_segment(length, i, segments)) for i in range(segments)]
    others = []
    for shorter in range(max_edits + 1):  # the other text has so many characters less
        size = length - shorter
        for i in range(segments):
            start, width = _segment(size, i, segments)
            shifts = range(max(-i, shorter - max_edits + i), min(i, shorter + max_edits - i) + 1)
            others += [meeting(F.when(size >= 0, size), i, start + shift, width) for shift in shifts]
    a = rows.select(F.explode(F.array(*own)).alias("at"), F.col("text").alias("a"), F.col("same").alias("same_a"))
    b = rows.select(F.explode(F.array_distinct(F.array(*others))).alias("at"), F.col("text").alias("b"), F.col("same").alias("same_b"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    near = F.levenshtein("a", "b", max_edits) >= 0
    pairs = a.join(b, (a["at"] == b["at"]) & (F.col("same_a") == F.col("same_b")) & once & near)
    return pairs.select(
        F.least("a", "b").alias("text_a"), F.greatest("a", "b").alias("text_b"), F.levenshtein("a", "b").alias("edits")
    ).distinct()
