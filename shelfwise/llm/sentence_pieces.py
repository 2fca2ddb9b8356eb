"""SentencePiece BPE encoding and decoding in numpy.

All distinct words of a batch are merged at once: their symbols lie in one flat array,
and in each round every word merges all its pairs of the best rank, leftmost first, until
no word has a pair that the model knows. Ids are those of the sentencepiece library for BPE
models with identity normalization, a leading blank and byte fallback.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.carried import carries_columns
from shelfwise.llm.subwords import PieceEncoder, slices

BLANK = "▁"
_NO_PAIR = np.iinfo(np.int32).max

_WORD = re.compile(" ( *[^ ]*)")


class PieceModel:
    """The vocabulary of a model file as arrays."""

    def __init__(self, path: str):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(sp.get_piece_size())
        self.pieces = [sp.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if sp.is_byte(i)}
        self.id = {self.pieces[i]: i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        if any(BLANK in p.lstrip(BLANK) for p in self.id) or len(self.bytes) < 256:
            raise ValueError(f"{path}: pieces may not span words, and all bytes need a piece")
        # Equal scores share a rank, so that among them the leftmost pair comes first.
        scores = np.array([sp.get_score(i) for i in ids])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = sorted(
            (self.id[p[:c]] << 32 | self.id[p[c:]], i)
            for p, i in self.id.items() for c in range(1, len(p)) if p[:c] in self.id and p[c:] in self.id
        )
        self.pair = np.array([p for p, _ in pairs], np.int64)
        self.merged = np.array([i for _, i in pairs], np.int32)
        self.rank = rank[self.merged].astype(np.int32)
        raw = [b"" if sp.is_control(i) else bytes([int(p[3:5], 16)]) if sp.is_byte(i) else
               " ⁇ ".encode() if sp.is_unknown(i) else p.replace(BLANK, " ").encode() for i, p in zip(ids, self.pieces)]
        self.text = np.frombuffer(b"".join(raw), np.uint8)
        self.text_sizes = np.array([len(r) for r in raw])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.is_byte = np.array([sp.is_byte(i) for i in ids])

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the piece it makes; unknown characters are negative and in no pair."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.searchsorted(self.pair, key)
        at[at == len(self.pair)] = 0
        known = (self.pair[at] == key) & (left >= 0)
        return np.where(known, self.rank[at], _NO_PAIR), self.merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word and all ids; a blank is put before every word."""
        texts = [BLANK + w.replace(" ", BLANK) for w in words]
        joined = "".join(texts)
        unknown = sorted(set(joined).difference(self.id))
        number = self.id | {c: -k for k, c in enumerate(unknown, 1)}
        word = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
        word, symbols = self._merge(np.fromiter(map(number.__getitem__, joined), np.int32, len(joined)), word)
        for k, c in enumerate(unknown, 1):  # spelled in bytes
            at = np.flatnonzero(symbols == -k)
            spelled = [self.bytes[b] for b in c.encode()]
            symbols[at] = spelled[0]
            symbols = np.insert(symbols, np.repeat(at + 1, len(spelled) - 1), spelled[1:] * len(at))
            word = np.insert(word, np.repeat(at + 1, len(spelled) - 1), np.repeat(word[at], len(spelled) - 1))
        return np.bincount(word, minlength=len(words)), symbols[np.argsort(word, kind="stable")]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word; returns the word of each symbol and the symbols,
        those of one word together and in order."""
        finished = [(word[:0], symbols[:0])]
        rank, made = np.full(len(symbols), _NO_PAIR, np.int32), np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], made[inner] = self.find(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            over = best == _NO_PAIR
            finished.append((word[over], symbols[over]))
            at = np.flatnonzero((rank == best) & ~over)
            at = self._together(at, symbols, word, made, best)
            symbols[at] = made[at]
            keep = ~over
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, word, rank, made = symbols[keep], word[keep], rank[keep], made[keep]
            # Only the pairs beside a merged symbol have changed.
            beside = np.zeros(len(word) + 1, bool)
            beside[at] = beside[at - 1] = True
            changed = np.flatnonzero(beside[:-1])
            rank[changed] = _NO_PAIR
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], made[changed] = self.find(symbols[changed], symbols[changed + 1])
        return tuple(np.concatenate(x) for x in zip(*finished))

    def _together(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray, made: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Those of the best pairs, which begin at ``at``, that can be merged in one round with
        the same result as one after the other from the left."""
        first = np.diff(word[at], prepend=-1) != 0
        if first.all():
            return at
        # Of pairs that overlap, as in "aaaa", every other one is merged.
        n = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, n, 0))
        free = (n - run) % 2 == 0
        at, first = at[free], first[free]
        # A merge may make a pair that comes before the others; such words merge their leftmost pair alone.
        left, right = np.maximum(at - 1, 0), np.minimum(at + 2, len(word) - 1)
        before = symbols[left]
        touching = np.flatnonzero(np.diff(at) == 2) + 1
        before[touching] = made[at[touching - 1]]
        sooner = (self.find(before, made[at])[0] <= best[at]) & (word[left] == word[at]) & (left < at)
        sooner |= (self.find(made[at], symbols[right])[0] <= best[at]) & (word[right] == word[at]) & (right == at + 2)
        return at[first | ~np.isin(word[at], word[at[sooner]])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids, without the blank that encoding put first."""
        sizes = self.text_sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.text[np.repeat(self.text_starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[offsets]
        whole = [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        first = ids[np.minimum(offsets[:-1], max(len(ids) - 1, 0))] if len(ids) else offsets[:-1]
        out = []
        for i, raw in enumerate(whole):
            try:
                text = raw.decode()
            except UnicodeDecodeError:  # ids that spell no valid UTF-8
                out.append(self.library.decode(ids[offsets[i] : offsets[i + 1]].tolist()))
                continue
            out.append(text[1:] if text.startswith(" ") and self.pieces[first[i]].startswith(BLANK) else text)
        return pa.array(out, pa.string())


def _cut(text: str) -> list[str]:
    text = text.replace(BLANK, " ")
    return _WORD.findall(" " + text) if "  " in text or text[0] == " " else text.split(" ")


@lru_cache(1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _encoder(path: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(_model(path).encode_words, _cut, np.int32)
        for batch in batches:
            for a, texts in slices(batch.column(batch.num_columns - 1)):
                ids, offsets = encoder(texts, end_id)
                ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                part = batch.slice(a, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*part.schema.names[:-1], "ids"])

    return run


def _decoder(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                part = batch.slice(a, 1000)
                ids = part.column(part.num_columns - 1)
                offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0)))])
                text = _model(path).decode(np.asarray(ids.flatten()), offsets)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "decoded"])

    return run


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


@carries_columns
def encode(docs: DataFrame, columns: list[str], model: str, text: str = "text", end: bool = True) -> DataFrame:
    """The given ``columns`` of every row and ids, its text's token ids as array<int>.

    ``model`` is the path of a SentencePiece model file on every executor. A null or
    empty text has no ids but the end id, which closes every text if ``end``.
    """
    end_id = sentencepiece.SentencePieceProcessor(model_file=model).eos_id() if end else None
    kept = docs.select(*columns)
    return docs.select(*columns, F.col(text).alias("_text")).mapInArrow(_encoder(model, end_id), f"{_fields(kept)}{', ' * bool(columns)}ids array<int>")


@carries_columns
def decode(encoded: DataFrame, columns: list[str], model: str, ids: str = "ids") -> DataFrame:
    """The given ``columns`` of every row, ids and decoded, their text. Null ids give an empty text."""
    rows = encoded.select(*columns, F.col(ids).alias("ids"))
    return rows.mapInArrow(_decoder(model), f"{_fields(rows)}, decoded string")


def pieces_of_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every text of ``documents`` encoded and decoded again: number of ids and digests of both.

    ``model`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode(encode(docs, ["doc_id"], model), ["doc_id"], model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
