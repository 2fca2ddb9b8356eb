"""Token files: the ids of many documents end to end, with compact document boundaries.

A shard is one binary record: a header, the ids as 16- or 32-bit integers, and the
document boundaries in Elias-Fano form, about two bits a document plus the bits of the
mean length. Shards are rows of a Parquet table, so any store that Spark writes can hold
them, a failed task leaves nothing behind, and readers take only the shards they need.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.subwords import PieceEncoder, slices
from shelfwise.sources.storage import fresh_dir

_HEADER = struct.Struct("<4sBBxxQQ")  # magic, bytes an id, low bits, documents, ids
MAGIC = b"TOK1"

_WIDE, _SPACE = re.compile(r" (?:\s|$)"), re.compile(r" (?=\S)")

#: A space as byte-level vocabularies write it, and pieces that are encoded as one text.
SPACE, JOINED = "Ġ", 64

#: ``first`` is the number of ids in the earlier shards of the same part.
SHARDS = "part int, first long, n_tokens long, doc_ids array<long>, data binary"


class EliasFano:
    """A non-decreasing sequence of counts: the low bits of each value as they are, the
    high bits as gaps in unary. Every 64th one bit is noted, so ``select`` reads a few bytes."""

    EVERY = 64

    def __init__(self, low_bits: int, size: int, low: np.ndarray, high: np.ndarray):
        self.low_bits, self.size, self.low, self.high = low_bits, size, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        self.noted = np.searchsorted(ones, np.arange(0, size, self.EVERY), side="right").astype(np.uint32)
        self.before = np.where(self.noted > 0, ones[self.noted.astype(np.int64) - 1], 0).astype(np.uint32) if size else self.noted

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(low_bits, n, np.packbits(low.astype(np.uint8), bitorder="little"), np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """The value at place ``i``."""
        byte, seen = int(self.noted[i // self.EVERY]), int(self.before[i // self.EVERY])
        while seen + (count := int(self.high[byte]).bit_count()) <= i:
            seen, byte = seen + count, byte + 1
        bits = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))
        return byte * 8 + int(bits[i - seen]) - i << self.low_bits | self._low(i)

    def _low(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        bits = int.from_bytes(self.low[first // 8 : -(-last // 8)].tobytes(), "little") >> first % 8
        return bits & (1 << self.low_bits) - 1


def pack(ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """A shard of documents; ``offsets`` has the start of each and the end of the last."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    bounds = EliasFano.of(offsets[1:].astype(np.int64))
    return b"".join([
        _HEADER.pack(MAGIC, width, bounds.low_bits, bounds.size, len(ids)),
        ids.astype(f"<u{width}").tobytes(), bounds.low.tobytes(), bounds.high.tobytes(),
    ])


class Shard:
    """A packed shard; documents are read by their place without decoding the others."""

    def __init__(self, data: bytes):
        magic, width, low_bits, size, n = _HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = _HEADER.size + n * width
        self.ids = np.frombuffer(data, f"<u{width}", n, _HEADER.size)
        low = np.frombuffer(data, np.uint8, -(-size * low_bits // 8), at)
        self.ends = EliasFano(low_bits, size, low, np.frombuffer(data, np.uint8, -1, at + len(low)))

    def __len__(self) -> int:
        return self.ends.size

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


def _cut(text: str) -> list[str]:
    """Cut before each space that a visible character follows. The first piece, which has
    no such space, is marked by one: no other piece begins with white space."""
    pieces = _SPACE.split(text) if _WIDE.search(text) else text.split(" ")
    pieces[0] = " " + pieces[0]
    return pieces


@lru_cache(1)
def piece_encoder(tokenizer: str) -> PieceEncoder:
    """Ids of the tokenizers library for a byte-level BPE without prefix space.

    A worker process keeps the encoder, and the pieces it knows, for its next tasks.
    """
    library = Tokenizer.from_file(tokenizer)
    vocabulary = library.get_vocab()
    if any(SPACE in token and token[0] != SPACE for token in vocabulary):
        raise ValueError(f"{tokenizer}: tokens may not span words")
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def ids_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return sizes, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spaced = np.fromiter((" " in p for p in pieces), bool, len(pieces))
        # Without a space inside, only a piece's first token begins with one: many
        # pieces are encoded as one text, which takes half the time.
        plain, others = list(compress(pieces, ~spaced)), list(compress(pieces, spaced))
        ids = ids_of([" " + " ".join(plain[i : i + JOINED]) for i in range(0, len(plain), JOINED)])[1]
        sizes = np.zeros(len(pieces), np.int64)
        sizes[~spaced] = np.diff(np.flatnonzero(opens[ids]), append=len(ids))
        sizes[spaced], more = ids_of([p[1:] if p[0] == " " else " " + p for p in others])
        owner = np.concatenate([np.repeat(np.flatnonzero(kind), sizes[kind]) for kind in (~spaced, spaced)])
        return sizes, np.concatenate([ids, more])[np.argsort(owner, kind="stable")]

    return PieceEncoder(encode, _cut, np.uint32)


def _writer(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, part, first = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, texts in slices(batch.column(1)):
                ids, offsets = encoder(texts, end_id)
                columns = [[part], [first], [len(ids)], [batch.column(0)[a : a + len(texts)].to_pylist()], [pack(ids, offsets)]]
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "first", "n_tokens", "doc_ids", "data"])
                first += len(ids)

    return run


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, docs, data in zip(*(c.to_pylist() for c in batch.columns)):
            shard = Shard(data)
            ids = [shard[i] for i in range(len(shard))]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            tokens = [x.astype("<u4").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(tokens, pa.binary())],
                ["doc_id", "start", "n_tokens", "tokens"],
            )


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids to ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizers JSON file on every executor. ``end_id``
    closes every document; a null or empty text is that id alone. Null ids of documents
    come first, and rows that repeat an id stay separate documents.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(_writer(tokenizer, end_id), SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it),
    n_tokens and tokens, its ids as little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One row for each task that wrote: few enough to be sent to all readers, so no token is shuffled.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return shards.join(F.broadcast(parts), "part").select(F.col("before") + F.col("first"), "doc_ids", "data").mapInArrow(
        _reader, "doc_id long, start long, n_tokens long, tokens binary"
    )


def token_files_of_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` to a new shared folder and read them back:
    place, length and checksum of every document.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
