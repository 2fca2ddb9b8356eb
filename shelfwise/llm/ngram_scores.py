"""Language-model scores from the corpus itself: stupid backoff over runs of words.

A word scores the share of its predecessors' occurrences that it follows, as counted in
all other documents; a run of words found in no other document backs off to the run
without its first word, and at last to the word's own frequency. Documents are dealt into
chunks. The distinct runs of a chunk are counted, sorted by hash and cut into ranges of
hashes. Each range is summed over all chunks, and every chunk gets back how often the others
hold its runs, in the order in which it sent them. A sorted range travels as the packed steps
from one hash to the next, and the answers, mostly zeros, need no hashes at all. A run counts
once for each chunk that holds it, however common it is, and no task holds more than a chunk
or a range at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import PUNCTUATION, WordHasher, mix
from shelfwise.sources.storage import keep

BACKOFF = 0.4
#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK = 8 << 20
#: Bytes of text whose runs one range of hashes holds.
RANGE = 8 << 20
#: Documents that are compressed together.
TOGETHER = 256
#: Bits of a run's hash.
BITS = 56
RUNS = "chunk long, part long, size long, runs binary, n binary"
OTHERS = "chunk long, part long, size long, others binary"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the number of its chunk before each document; the documents of a chunk follow one another."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        ends, a = np.cumsum(batch.column(2).to_numpy()), 0
        chunks = np.empty(batch.num_rows, np.int64)
        while a < batch.num_rows:
            before = int(ends[a - 1]) if a else 0
            b = max(a + 1, int(np.searchsorted(ends, before + CHUNK - size, side="right")))
            chunks[a:b] = chunk
            size += int(ends[b - 1]) - before
            a = b
            if a < batch.num_rows or size >= CHUNK:
                chunk, size = chunk + 1, 0
        yield pa.RecordBatch.from_arrays([pa.array(chunks), *batch.columns], ["chunk", "id", "text", "size"])


def _runs(texts: pa.Array, hasher: WordHasher, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For each length up to ``order``, the hashes of all runs of words and the places of their
    last words; and the text of each word."""
    words, offsets = hasher(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    place = np.arange(len(words)) - offsets[text]
    run, hashes, ends = words, [words], [np.arange(len(words))]
    for length in range(2, order + 1):
        run = np.append(run[:1], mix(run[:-1] * _STEP + words[1:]))
        ends.append(np.flatnonzero(place >= length - 1))
        hashes.append(run[ends[-1]])
    return [h >> np.uint64(64 - BITS) for h in hashes], ends, text


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where the rows of sorted columns differ from the row before."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _wrap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the documents of each chunk, some at a time."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        chunks, wrapped = batch.column(0).to_numpy(), []
        first = _starts(chunks)
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(chunks)]):
            for i in range(a, b, TOGETHER):
                sink = pa.BufferOutputStream()
                part = batch.slice(i, min(TOGETHER, b - i))
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part)
                wrapped.append((int(chunks[a]), sink.getvalue().to_pybytes()))
        numbers, docs = zip(*wrapped) if wrapped else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(docs, pa.binary())], ["chunk", "docs"])


def _unwrap(chunk: pa.Table) -> tuple[pa.Array, pa.Array]:
    """The ids and texts of a chunk."""
    docs = pa.concat_tables(pa.ipc.open_stream(d).read_all() for d in chunk["docs"].to_pylist())
    return pa.concat_arrays(docs["id"].chunks), pa.concat_arrays(docs["text"].chunks)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress integers: the lowest bytes of all come first, then the second lowest, and so on."""
    return pa.compress(np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpack(column: pa.ChunkedArray, sizes: pa.ChunkedArray) -> list[np.ndarray]:
    """The integers packed in each row."""
    rows = zip(column.to_pylist(), sizes.to_pylist())
    planes = (np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd"), np.uint8).reshape(8, n) for packed, n in rows)
    return [np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in planes]


def _count(order: int, parts: int):
    """The distinct runs of a chunk and their counts, in ``parts`` ranges of hashes."""
    bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << BITS) // parts)

    def run(chunk: pa.Table) -> pa.Table:
        runs = np.sort(np.concatenate(_runs(_unwrap(chunk)[1], WordHasher(PUNCTUATION), order)[0]))
        first = _starts(runs)
        runs, n = runs[first], np.diff(first, append=len(runs))
        cuts = np.searchsorted(runs, bounds)
        rows = [
            (part, len(r), _pack(np.diff(r, prepend=np.uint64(0))), _pack(k))
            for part, (r, k) in enumerate(zip(np.split(runs, cuts), np.split(n, cuts))) if len(r)
        ]
        part, size, packed, counts = zip(*rows) if rows else ([], [], [], [])
        columns = [pa.array(part, pa.int64()), pa.array(size, pa.int64()), pa.array(packed, pa.binary()), pa.array(counts, pa.binary())]
        return pa.table([pa.repeat(chunk["chunk"][0], len(rows)), *columns], ["chunk", "part", "size", "runs", "n"])

    return run


def _sum(rows: pa.Table) -> pa.Table:
    """How often other chunks hold each run of a range, for every chunk in the order of its runs."""
    runs = np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps in _unpack(rows["runs"], rows["size"])])
    n = np.concatenate(_unpack(rows["n"], rows["size"]))
    by_run = np.argsort(runs, kind="stable")
    first = _starts(runs[by_run])
    n = n[by_run]
    others = np.empty(len(n), np.uint64)
    others[by_run] = np.repeat(np.add.reduceat(n, first), np.diff(first, append=len(n))) - n
    packed = [_pack(x) for x in np.split(others, np.cumsum(rows["size"].to_numpy())[:-1])]
    return rows.select(["chunk", "part", "size"]).append_column("others", pa.array(packed, pa.binary()))


def _score(order: int):
    """Words of each document, those scored by their own frequency, and the sum of all scores
    but for the corpus size that these are to be divided by."""

    def run(chunk: pa.Table, sums: pa.Table) -> pa.Table:
        ids, texts = _unwrap(chunk)
        hashes, ends, text = _runs(texts, WordHasher(PUNCTUATION), order)
        every, owner = np.concatenate(hashes), np.concatenate([text[e] for e in ends])
        score, alone = np.zeros(len(text)), np.ones(len(text), bool)
        if len(every):
            by_run = np.argsort(every, kind="stable")  # runs of equal hash stay in the order of their texts
            first, own = _starts(every[by_run]), _starts(every[by_run], owner[by_run])
            counts = np.diff(first, append=len(every))
            sums = sums.sort_by("part")
            elsewhere = np.concatenate(_unpack(sums["others"], sums["size"])).view(np.int64)
            total, others = np.empty(len(every), np.int64), np.empty(len(every), np.int64)
            total[by_run] = np.repeat(counts + elsewhere, counts)
            n_own = np.diff(own, append=len(every))
            others[by_run] = total[by_run] - np.repeat(n_own, n_own)
            cuts = np.cumsum([len(h) for h in hashes])[:-1]
            total, others = np.split(total, cuts), np.split(others, cuts)
            score = before = np.log(total[0])
            for at, n, rest in zip(ends[1:], total[1:], others[1:]):
                found = rest > 0
                score = score.copy()
                score[at] = np.where(found, np.log(np.maximum(rest, 1)) - before[at - 1], score[at] + np.log(BACKOFF))
                alone[at[found]] = False
                before = np.zeros(len(text))
                before[at] = np.log(n)
        return pa.table({
            "id": ids, "n_words": np.bincount(text, minlength=len(ids)).astype(np.int64),
            "n_alone": np.bincount(text[alone], minlength=len(ids)).astype(np.int64),
            "score": np.bincount(text, score, len(ids)).astype(np.float64),
        })

    return run


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Stupid-backoff score of every document: id, n_words, log_score (natural logarithm,
    summed over the words) and mean_log_score (null without words).

    A word is scored after up to ``order`` - 1 words before it. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lower-cased. Counts cover all words of all
    documents; a document's own runs of two and more words do not count for itself. Null and empty texts have no words and the sum 0. Rows with a null id are left
    out, and the scores of rows that repeat an id are summed.
    """
    source = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size")
    )
    # Stored by document: Spark's writers and readers hold many rows at a time, so a row must not be a whole chunk.
    chunks = keep(source.mapInArrow(_deal, "chunk long, id long, text string, size long"), "chunks")
    parts = max(1, (chunks.agg(F.sum("size")).first()[0] or 0) // RANGE)
    by_chunk = chunks.select("chunk", "id", "text").mapInArrow(_wrap, "chunk long, docs binary").groupBy("chunk")  # one exchange serves both uses
    runs = by_chunk.applyInArrow(_count(order, parts), RUNS)
    sums = runs.groupBy("part").applyInArrow(_sum, OTHERS)
    scored = by_chunk.cogroup(sums.groupBy("chunk")).applyInArrow(_score(order), "id long, n_words long, n_alone long, score double")
    scored = keep(scored, "scores")
    log_total = float(np.log(max(scored.agg(F.sum("n_words")).first()[0] or 0, 1)))
    sums = scored.groupBy("id").agg(
        F.sum("n_words").alias("n_words"), (F.sum("score") - F.sum("n_alone") * F.lit(log_total)).alias("log_score")
    )
    return sums.select(
        F.col("id").alias(doc_id), "n_words", "log_score",
        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"),
    )


def scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by the runs of up to three words of all others."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
