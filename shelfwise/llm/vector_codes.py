"""Short codes for vectors: each part of a vector is replaced by the number of the nearest
entry in a codebook learned for that part.

Components are whole numbers, and every distance is exact. Products run as floating-point
matrix products all the same: numbers are split into limbs so small that no sum exceeds
2^53, and the products of limbs are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.storage import keep

#: Vectors that are compared with all entries at a time.
BLOCK = 2048
#: Rows of one label are spread over so many keys when label totals are joined back.
SALTS = 32


def _limbs(x: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Limbs of ``bits`` bits, lowest first; only the last one has a sign."""
    while x.size and (x.max() > 1 << bits or x.min() < -(1 << bits)):
        yield (x & ((1 << bits) - 1)).astype(np.float64)
        x = x >> bits
    yield x.astype(np.float64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` and ``b`` (part, row, component), exact as long as they fit 64 bits."""
    bits = (53 - (a.shape[2] - 1).bit_length()) // 2
    right = list(_limbs(b, bits))
    total = np.zeros((a.shape[0], a.shape[1], b.shape[1]), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.transpose(0, 2, 1)).astype(np.int64) << bits * (i + j)
    return total


def nearest(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part and vector, the first entry of least squared distance, and that distance."""
    distance = (codebooks**2).sum(axis=2)[:, None, :] - 2 * exact_products(parts, codebooks)
    code = distance.argmin(axis=2)
    return code, np.take_along_axis(distance, code[:, :, None], axis=2)[:, :, 0] + (parts**2).sum(axis=2)


def _parts(vectors: pa.Array, parts: int, scale: int, width: int) -> np.ndarray:
    """Components as whole numbers: (part, vector, component)."""
    values = np.floor(vectors.flatten().to_numpy().reshape(-1, width) * scale)
    # Far-off components stop where squared distances would no longer fit 64 bits.
    far = isqrt((1 << 60) // width)
    return np.ascontiguousarray(np.clip(values, -far, far).astype(np.int64).reshape(len(values), parts, -1).transpose(1, 0, 2))


def _blocks(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time with their parts, codes and errors."""
    n, _, width = codebooks.shape
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(i, BLOCK)
            parts = _parts(rows.column(0), n, scale, n * width)
            yield rows, parts, *nearest(parts, codebooks)


def _gather(codebooks: np.ndarray, scale: int):
    """For each codebook entry, the number and the sum of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, entries, width = codebooks.shape
        count, sums = np.zeros(n * entries, np.int64), np.zeros((n * entries, width), np.int64)
        for _, parts, code, _ in _blocks(batches, codebooks, scale):
            place = (code + np.arange(n)[:, None] * entries).ravel()
            count += np.bincount(place, minlength=len(count))
            for c in range(width):  # sums over a block stay below 2^53
                sums[:, c] += np.bincount(place, parts[:, :, c].ravel(), len(count)).astype(np.int64)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["place", "n", "sums"])

    return run


def _usable(vectors: DataFrame, vector: str, parts: int, width: int | None = None) -> DataFrame:
    """Rows whose vector can be cut into equal parts and holds finite numbers only."""
    fits = F.size("v") == width if width else (F.size("v") > 0) & (F.size("v") % parts == 0)
    return vectors.withColumn("v", F.col(vector).cast("array<double>")).where(fits & F.forall("v", lambda x: F.abs(x) < float("inf")))


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                    vec_id: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks of whole numbers: (part, entry, component).

    Components are multiplied by ``scale`` and rounded down. The parts of the ``entries``
    vectors with the smallest ids are the first entries; each round then moves every entry to
    the mean, rounded down, of the parts nearest to it over all vectors. Entries that no part
    is nearest to stay. Vectors that are null, hold null or non-finite components, or differ in
    length from the one with the smallest id are left out; without any vector there are no entries.
    """
    def first(width: int | None) -> list:
        usable = _usable(vectors, vector, parts, width)
        return [r.v for r in usable.orderBy(F.col(vec_id).asc_nulls_last(), "v").select("v").limit(entries).collect()]

    start = first(None)
    if len({len(v) for v in start}) > 1:
        start = first(len(start[0]))
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(start[0])
    codebooks = _parts(pa.array(start, pa.list_(pa.float64())), parts, scale, width)
    rows = _usable(vectors, vector, parts, width).select("v")
    for _ in range(rounds):
        gathered = rows.mapInArrow(_gather(codebooks, scale), "place long, n long, sums array<long>")
        sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width // parts)]
        codebooks = codebooks.copy()
        for place, n, *total in gathered.groupBy("place").agg(F.sum("n"), *sums).collect():
            codebooks[place // codebooks.shape[1], place % codebooks.shape[1]] = [t // n for t in total]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Codes of all usable vectors: vec_id, label, code (one byte for each part) and error, the
    squared distance to the entries it stands for. Repeated ids stay separate rows."""
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook has at most 256 entries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, code, error in _blocks(batches, codebooks, scale):
            codes = pa.array([c.tobytes() for c in code.T.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(1), rows.column(2), codes, pa.array(error.sum(axis=0))], ["vec_id", "label", "code", "error"])

    rows = _usable(vectors, vector, parts, parts * width).select("v", F.col(vec_id).alias("vec_id"), F.col(label).alias("label"))
    kinds = dict(rows.dtypes)
    return rows.where(F.lit(entries > 0)).mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add label_error, the sum of ``error`` over all rows of the same label; nulls are one label."""
    codes = keep(codes, "vector-codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = codes.withColumn("salt", F.pmod(F.hash("vec_id"), F.lit(SALTS)))
    same = rows["label"].eqNullSafe(totals["label"]) & (rows["salt"] == totals["salt"])
    return rows.join(totals, same).select(*(rows[c] for c in codes.columns), "label_error")


def codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with their errors and the checksum of the codebooks."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = learn_codebooks(vectors)
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_label_error(encode_vectors(vectors, codebooks)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
