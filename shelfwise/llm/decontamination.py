"""Benchmark decontamination with suffix arrays of the training texts.

Every batch of documents is a shard with its own suffix array over words. All
suffixes of all benchmark items are looked up in it by binary search, which gives
every place where an item's words stand in a document; runs of such places are
joined into the longest verbatim matches. Shards need no exchange of data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.carried import carries_columns
from shelfwise.llm.words import PUNCTUATION, WordHasher

#: Documents of a shard, and benchmark words looked up in one pass over the documents.
SHARD_ROWS, BLOCK_WORDS = 2000, 2_000_000

MATCH = "struct<item_id: string, item_word: int, doc_word: int, words: int>"


@dataclass
class _Items:
    """Benchmark texts as numbers of their distinct words; 0 stands between items."""

    names: list[str]
    vocabulary: np.ndarray  # sorted word hashes
    words: np.ndarray
    starts: np.ndarray  # of each item in words
    sizes: np.ndarray
    depth: int

    @classmethod
    def of(cls, names: list[str], texts: list[str], depth: int) -> "_Items":
        hashes, offsets = WordHasher(PUNCTUATION)(pa.array(texts, pa.string()))
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        sizes = np.diff(offsets)
        starts = offsets[:-1] + np.arange(len(sizes))
        words = np.zeros(len(hashes) + len(sizes) + depth, np.int32)
        words[np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)] = numbers + 1
        return cls(names, vocabulary, words, starts, sizes, depth)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """1 + a word's place in the vocabulary, 0 for words of no item."""
        maybe = np.zeros(1 << 16, bool)
        maybe[self.vocabulary >> np.uint64(48)] = True
        out = np.zeros(len(hashes), np.int32)
        at = np.flatnonzero(maybe[hashes >> np.uint64(48)])
        found = np.searchsorted(self.vocabulary, hashes[at])
        found[found == len(self.vocabulary)] = 0
        hit = self.vocabulary[found] == hashes[at]
        out[at[hit]] = found[hit] + 1
        return out


def _suffix_array(words: np.ndarray, depth: int, least: int) -> np.ndarray:
    """Starts of the suffixes in order of their first ``depth`` words. Suffixes that reach
    a word of no item before ``least`` words can hold no match and are left out."""
    stops = np.append(np.flatnonzero(words == 0), len(words))
    at = np.flatnonzero(words)
    at = at[stops[np.searchsorted(stops, at)] - at >= least]
    padded = np.concatenate([words, np.zeros(depth, np.int32)])
    return at[np.lexsort([padded[at + j] for j in reversed(range(depth))])]


def _search(words: np.ndarray, order: np.ndarray, queries: np.ndarray, after: bool) -> np.ndarray:
    """For each query, how many suffixes sort before it (or, if ``after``, before or with it)."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order), np.int64)
    for _ in range(len(order).bit_length()):
        open_, middle = low < high, (low + high) // 2
        start = order[np.minimum(middle, len(order) - 1)]
        less, equal = np.zeros(len(queries), bool), np.ones(len(queries), bool)
        for j in range(queries.shape[1]):
            word = words[start + j]
            less |= equal & (word < queries[:, j])
            equal &= word == queries[:, j]
        right = open_ & (less | equal if after else less)
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _windows(words: np.ndarray, items: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Item, item word, text word and length of every place where an item's window of
    ``depth`` words (or a shorter item) stands in the shard."""
    parts, usable = [], items.sizes > 0
    if not usable.any():
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    order = _suffix_array(words, items.depth, min(items.depth, items.sizes[usable].min()))
    padded = np.concatenate([words, np.zeros(items.depth, np.int32)])
    lengths = np.minimum(items.sizes, items.depth)
    for length in np.unique(lengths[usable]) if len(order) else []:
        own = np.flatnonzero(lengths == length)
        counts = items.sizes[own] - length + 1
        item = np.repeat(own, counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        queries = items.words[(items.starts[item] + offset)[:, None] + np.arange(length)]
        first, last = (_search(padded, order, queries, after) for after in (False, True))
        found = last - first
        places = order[np.repeat(first - (np.cumsum(found) - found), found) + np.arange(found.sum())]
        parts.append((np.repeat(item, found), np.repeat(offset, found), places, np.full(len(places), length)))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else tuple(np.zeros(0, np.int64) for _ in range(4))


def _longest(item, offset, place, length) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that continue one another into the longest matches."""
    order = np.lexsort([place, place - offset, item])
    item, offset, place, length = item[order], offset[order], place[order], length[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1) | (offset[1:] != offset[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(item)) - 1 if len(first) else first
    return item[first], offset[first], place[first], place[last] + length[last] - place[first]


def _matcher(items: _Items):
    def shard(rows: pa.RecordBatch, hasher: WordHasher) -> pa.RecordBatch:
        hashes, offsets = hasher(rows.column(rows.num_columns - 1))
        n, docs = np.diff(offsets), rows.num_rows
        words = np.zeros(len(hashes) + docs, np.int32)  # a 0 after each text
        doc_starts = offsets[:-1] + np.arange(docs)
        words[np.arange(len(hashes)) + np.repeat(np.arange(docs), n)] = items.number(hashes)
        item, offset, place, length = _longest(*_windows(words, items))
        doc = np.searchsorted(doc_starts, place, side="right") - 1
        by_doc = np.lexsort([place, doc])
        names = pa.array(items.names, pa.string()).take(pa.array(item[by_doc]))
        numbers = [offset, place - doc_starts[doc], length]
        matches = pa.StructArray.from_arrays(
            [names, *(pa.array(x[by_doc].astype(np.int32)) for x in numbers)], ["item_id", "item_word", "doc_word", "words"]
        )
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=docs))]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [*rows.columns[:-1], pa.array(n.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), matches)],
            [*rows.schema.names[:-1], "_words", "_matches"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for batch in batches:
            for i in range(0, batch.num_rows, SHARD_ROWS):
                yield shard(batch.slice(i, SHARD_ROWS), hasher)

    return run


@carries_columns
def benchmark_matches(docs: DataFrame, items: DataFrame, columns: list[str], text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = 10) -> DataFrame:
    """Find benchmark passages of at least ``window`` words in ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased;
    case and punctuation never hide a passage. An item with fewer words is matched as a
    whole; an item or document without words, or null, matches nothing. Returns, for
    every row of ``docs``, the given ``columns`` and n_words, n_hit (words inside a
    passage) and matches, an array of the longest verbatim matches: item_id, item_word
    and doc_word (first word in either, from 0) and words (length). Items with a null id
    are reported as the empty string. Only the benchmark passes through the driver; a
    large one is searched in blocks of items.
    """
    blocks, names, texts, size = [], [], [], 0
    for row in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), item_text).where(F.col(item_text).isNotNull()).toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 5
        if size > BLOCK_WORDS:
            blocks.append((names, texts))
            names, texts, size = [], [], 0
    blocks += [(names, texts)] if names or not blocks else []
    found = docs.select(*columns, F.array().cast(f"array<{MATCH}>").alias("_earlier"), F.col(text).alias("_text"))
    for i, (names, texts) in enumerate(blocks, 1):
        carried = found.columns[: None if i < len(blocks) else -1]
        found = found.select(*carried, F.col("_text").alias("_search"))
        fields = ", ".join(f"`{c}` {t}" for c, t in found.dtypes[:-1])
        found = found.mapInArrow(_matcher(_Items.of(names, texts, window)), f"{fields}, _words long, _matches array<{MATCH}>")
        matches = F.concat("_earlier", "_matches")
        if i < len(blocks):
            found = found.select(*columns, matches.alias("_earlier"), "_text")
    return found.select(*columns, F.col("_words").alias("n_words"), _covered(matches).alias("n_hit"), matches.alias("matches"))


def _covered(matches: Column) -> Column:
    """Words of a document that lie inside any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.words).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span.b - F.greatest(span.a, done.upto))
        return F.struct((done.n + fresh).alias("n"), F.greatest(done.upto, span.b).alias("upto"))

    return F.aggregate(spans, start, add, lambda done: done.n)


def leaks_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in ``documents``: hit words and the items found, per document."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return benchmark_matches(docs, items, ["doc_id"]).select(
        "doc_id", "n_words", "n_hit", F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
