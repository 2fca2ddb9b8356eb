"""What a chain of filters really costs, for every order in which it could run.

A filter removes fewer documents the later it runs, as others have removed some before it.
Documents are counted once by which filters they fail: a tensor with one axis of length two
for each filter. Every figure of every order is then a contraction of that tensor that takes
the passing ones, the failing ones or all along each axis, so no order is ever run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import WHITE_SPACE, WordHasher, distinct, flat_text
from shelfwise.sources.storage import keep

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
#: Texts that are measured at a time.
TEXTS = 64


def _choices(filters: int) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """For each order and step its filter and, for each figure, what is taken along each axis."""
    orders = np.array(list(permutations(range(filters))))
    steps = [(order, i) for order in orders for i in range(filters)]
    taken = {name: np.empty((len(steps), filters, 2), np.int64) for name in ("kept", "removed", "failing", "unique")}
    for s, (order, i) in enumerate(steps):
        earlier, own, later = order[:i], order[i], order[i + 1 :]
        for name, before, at, after in (("kept", PASS, PASS, ALL), ("removed", PASS, FAIL, ALL), ("failing", ALL, FAIL, ALL), ("unique", PASS, FAIL, PASS)):
            taken[name][s, earlier], taken[name][s, own], taken[name][s, later] = before, at, after
    return orders, np.array([order[i] for order, i in steps]), taken


def _contract(names: str, losses: list[str]):
    n = len(names)
    orders, own, taken = _choices(n)
    labels = pa.array(["".join(names[f] for f in order) for order in orders for _ in range(n)])
    steps = pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)))
    axes = "abcdefgh"[:n]

    def figure(counts: np.ndarray, which: str) -> np.ndarray:
        """The sum over the chosen cells: (step of an order, measure)."""
        chosen = [taken[which][:, axis] for axis in range(n)]
        return np.einsum(f"{axes}m,{','.join('s' + a for a in axes)}->sm", counts, *chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.zeros((1 << n, 1 + len(losses)), np.int64)
                for cell in cells:
                    counts[cell["failed"]] = cell["counts"]
                counts = counts.reshape(*[2] * n, -1)
                removed = figure(counts, "removed")
                shared = np.zeros(n, np.int64)
                np.add.at(shared, own, removed[:, 0])
                columns = {
                    "part": pa.array([part] * len(own), pa.string()), "filter_order": labels, "step": steps,
                    "kept": figure(counts, "kept")[:, 0], "removed": removed[:, 0],
                    "redundant": figure(counts, "failing")[:, 0] - removed[:, 0], "unique_fails": figure(counts, "unique")[:, 0],
                    **{name: removed[:, i + 1] for i, name in enumerate(losses)}, "shapley": shared[own],
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def audit_filters(judged: DataFrame, part: str, failures: dict[str, str], losses: dict[str, str]) -> DataFrame:
    """Figures of each filter at each place in each order, for every value of ``part``.

    ``failures`` maps a letter for each filter (at most eight) to the boolean column that says
    whether a row fails it, ``losses`` names kinds of rows whose removal is to be counted, each
    with its boolean column. Null means no in both. Returns part (string, null as the empty
    one), filter_order (the letters), step (from 1) and counts of rows: kept after the step,
    removed by it, redundant (failing, but removed earlier), unique_fails (failing this filter
    alone), those of ``losses``, and shapley: what the filter removes, summed over all orders.
    """
    bits = [F.when(F.col(column), 1 << i).otherwise(0) for i, column in enumerate(reversed(failures.values()))]
    counts = [F.count("*"), *(F.sum(F.when(F.col(column), 1).otherwise(0)) for column in losses.values())]
    cells = (
        judged.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), sum(bits, F.lit(0)).alias("failed"))
        .agg(F.array(*counts).alias("counts"))
        .groupBy("part").agg(F.collect_list(F.struct("failed", "counts")).alias("cells"))
    )
    more = "".join(f"`{name}` long, " for name in losses)
    return cells.mapInArrow(
        _contract("".join(failures), list(losses)),
        f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, {more}shapley long",
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The figures of each text that filters judge, and a key that only equal texts share."""
    capital, symbol, character = 1, 2, 4
    kind = np.full(256, character, np.uint8)
    kind[0x80:0xC0] = 0  # later bytes of a character
    kind[ord("A") : ord("Z") + 1] |= capital
    kind[list(b"#$%&*|")] |= symbol
    hasher = WordHasher(WHITE_SPACE, fold_case=False)
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS):
            rows = batch.slice(i, TEXTS)
            data, offsets = flat_text(rows.column(2))
            words, first = hasher(rows.column(2))
            kinds, bounds = kind[data], list(zip(offsets[:-1], offsets[1:]))
            counts = [[np.count_nonzero(marked[a:b]) for a, b in bounds] for marked in (kinds & capital, kinds & symbol, kinds & character)]
            columns = [
                np.diff(first), [len(distinct(words[a:b])) for a, b in zip(first[:-1], first[1:])], *counts,
                pa.array([hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in bounds], pa.binary()),
            ]
            names = ["n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars", "text_key"]
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], *(pa.array(c) for c in columns)], ["doc_id", "part", *names])


def judge_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Which of five common filters each document fails: short (under 200 words), repetitive
    (under half of its words distinct), capitals (over 2 % of its characters), symbols (any of
    ``#$%&*|``) and copy (the same text stands under a smaller id, in whatever part).

    Words are runs of characters other than white space, case and all. A null text is an
    empty one. A row without an id is no copy and makes none. ``labels`` (doc_id, quality,
    toxic) adds is_good and is_toxic. Returns doc_id, part and these columns.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(part).cast("string").alias("part"), F.col(text).alias("text"))
    measures = "n_words long, n_distinct long, n_capitals long, n_symbols long, n_chars long, text_key binary"
    measured = keep(source.mapInArrow(_measure, f"doc_id long, part string, {measures}"), "text-measures")
    # One row for each distinct text, whatever the number of its copies, goes back to its first document.
    firsts = measured.where("doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.groupBy("doc_id").agg(F.collect_list("text_key").alias("first_of"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    return measured.join(firsts, "doc_id", "left").join(known, "doc_id", "left").select(
        "doc_id", "part", (F.col("n_words") < 200).alias("short"), (100 * F.col("n_distinct") < 50 * F.col("n_words")).alias("repetitive"),
        (100 * F.col("n_capitals") > 2 * F.col("n_chars")).alias("capitals"), (F.col("n_symbols") > 0).alias("symbols"),
        (F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("first_of", F.col("text_key")), F.lit(False))).alias("copy"),
        "is_good", "is_toxic",
    )


def filter_losses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the five filters over ``documents`` in all 120 orders, for every source."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    failures = dict(zip("ABCDE", ("short", "repetitive", "capitals", "symbols", "copy")))
    return audit_filters(judge_texts(docs, labels), "part", failures, {"good_lost": "is_good", "toxic_lost": "is_toxic"})
