"""Training sequences without padding: documents cut into pieces of binary lengths.

A document of n tokens becomes pieces whose lengths are the powers of two that add up to n,
none longer than a sequence may be. Each piece is a sequence of its own, so no sequence
crosses documents and none needs padding. Pieces are stored in one folder for each length:
a trainer draws every batch from a single folder, with more short ones in a batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.subwords import PieceEncoder, slices
from shelfwise.sources.storage import fresh_dir

#: Words that are encoded as one text.
JOINED = 256
SEQUENCES = "doc_id long, start long, doc_tokens long, length int, tokens binary"


def binary_pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The document and the length of each piece, longest pieces first: as many of ``longest``
    as fit, then the binary digits of the rest."""
    powers = longest >> np.arange(1, longest.bit_length())
    digits = (sizes[:, None] % longest & powers) > 0
    counts = np.hstack([sizes[:, None] // longest, digits])
    lengths = np.repeat(np.tile(np.append(longest, powers), len(sizes)), counts.ravel())
    return np.repeat(np.arange(len(sizes)), counts.sum(axis=1)), lengths


def _cut(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


@lru_cache(1)
def word_encoder(tokenizer: str) -> PieceEncoder:
    """Ids of the tokenizers library for a vocabulary whose tokens never hold white space.

    Words are encoded many at a time, kept apart by a special token of the vocabulary. A
    worker process keeps the encoder, and the words it knows, for its next tasks.
    """
    library = Tokenizer.from_file(tokenizer)
    plain = [(i, t.content) for i, t in library.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
    if not plain:
        raise ValueError(f"{tokenizer}: no special token to keep words apart")
    between, mark = plain[0]

    def ids_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return sizes, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A word that may hold a special token, or a part of one, is encoded alone.
        alone = np.fromiter((mark[0] in w for w in words), bool, len(words))
        joined, others = list(compress(words, ~alone)), list(compress(words, alone))
        ids = ids_of([mark.join([*joined[i : i + JOINED], ""]) for i in range(0, len(joined), JOINED)])[1]
        sizes = np.zeros(len(words), np.int64)
        sizes[~alone] = np.diff(np.flatnonzero(ids == between), prepend=-1) - 1
        sizes[alone], more = ids_of(others)
        owner = np.concatenate([np.repeat(np.flatnonzero(kind), sizes[kind]) for kind in (~alone, alone)])
        return sizes, np.concatenate([ids[ids != between], more])[np.argsort(owner, kind="stable")]

    return PieceEncoder(encode, _cut, np.uint32)


def _packer(tokenizer: str, end_id: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                ids, offsets = encoder(texts, end_id)
                doc, lengths = binary_pieces(np.diff(offsets), longest)
                ends = np.cumsum(lengths)
                # Pieces follow each other as their ids do, so the ids need no copy.
                bounds = pa.py_buffer(np.append(0, 4 * ends).astype(np.int64))
                tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, bounds, pa.py_buffer(ids.astype("<u4"))])
                columns = [
                    batch.column(0).take(pa.array(first + doc)), pa.array(ends - lengths - offsets[doc]), pa.array(np.diff(offsets)[doc]),
                    pa.array(lengths.astype(np.int32)), tokens.cast(pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "doc_tokens", "length", "tokens"])

    return run


def write_sequences(docs: DataFrame, path: str, tokenizer: str, end_id: int, longest: int = 2048, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write its pieces to ``path``, one folder for each length.

    ``tokenizer`` is the path of a tokenizers JSON file on every executor. ``end_id`` closes
    every document; a null or empty text is that id alone. ``longest`` is a power of two.
    Rows that repeat an id, or have none, stay separate documents; other columns are not used.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    pieces = rows.mapInArrow(_packer(tokenizer, end_id, longest), SEQUENCES)
    # The ids are stored with the pieces, so they are the same for every reader.
    pieces.withColumn("sequence_id", F.monotonically_increasing_id()).write.partitionBy("length").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Every sequence: doc_id, start (ids of its document before it), doc_tokens (all ids of the
    document), length, tokens (little-endian unsigned 32-bit ids) and sequence_id."""
    return spark.read.schema(f"{SEQUENCES}, sequence_id long").parquet(path)


def sequences_of_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Cut ``documents`` into sequences of at most 2048 tokens, written to a new shared folder:
    place, length and checksum of every piece.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "sequences")
    write_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=1)
    return read_sequences(spark, path).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
