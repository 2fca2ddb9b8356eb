"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often each byte followed each context
of up to three bytes. A byte that a context has not seen escapes to the next shorter
context, whose seen bytes are then ruled out. With the statistics frozen, the code
length of a byte depends on the three bytes before it alone, so the trees become one
table and whole texts are scored by look-ups. The language that codes a text in the
fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.carried import carries_columns
from shelfwise.llm.words import flat_text

ORDER = 3
UNKNOWN = "und"
BLOCK = 1 << 18


@dataclass
class LanguageModel:
    """``rows`` leads from three bytes to their longest known context, ``bits`` from a
    context and the next byte to its code length in every language."""

    languages: list[str]
    symbol: np.ndarray  # of each byte; 0 for those in no training text
    rows: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray, least: int) -> "LanguageModel":
        """From the ``count`` of each 4-byte ``gram`` in each language (by number). Contexts
        seen fewer than ``least`` times in a language are left to their shorter ones."""
        if not languages:
            return cls([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
        parts = np.stack([gram >> 24 & 255, gram >> 16 & 255, gram >> 8 & 255, gram & 255]).astype(np.int64)
        seen = np.unique(parts[3])
        symbol = np.zeros(256, np.int64)
        symbol[seen[seen > 0]] = np.arange(1, (seen > 0).sum() + 1)
        parts, size = symbol[parts], int(symbol.max()) + 1
        many = np.ones(size)
        many[0] = 257 - size  # bytes that share the symbol 0
        parent_rows = np.zeros(1, np.int64)  # from a context without its first byte to its row
        tables = [np.full((1, size), 1 / 256) for _ in languages]
        for order in range(ORDER + 1):
            context = np.zeros(len(gram), np.int64)
            for j in range(ORDER - order, ORDER):
                context = context * size + parts[j]
            rows = np.tile(parent_rows, size if order else 1)
            known, place = np.unique(context, return_inverse=True)
            lower_rows = rows[known]
            new_tables = []
            for i, lower in enumerate(tables):
                own = language == i
                n = np.bincount(place[own] * size + parts[3][own], count[own], len(known) * size).reshape(-1, size)
                n[n.sum(axis=1) < (least if order else 0)] = 0
                new_tables.append(np.vstack([lower, _with_escapes(n, lower[lower_rows], many)]))
            rows[known] = len(tables[0]) + np.arange(len(known))
            parent_rows, tables = rows, new_tables
        return cls(languages, symbol, parent_rows.astype(np.int32), np.stack([-np.log2(t).ravel() for t in tables], axis=1).astype(np.float32))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of every text (rows) in every language (columns)."""
        data, offsets = flat_text(texts)
        out, size = np.zeros((len(texts), len(self.languages))), int(self.symbol.max()) + 1
        for a in range(0, len(data), BLOCK):
            b = min(a + BLOCK, len(data))
            first, last = np.searchsorted(offsets, a, side="right") - 1, np.searchsorted(offsets, b)
            starts = np.maximum(offsets[first:last], a)
            s = self.symbol[data[max(a - ORDER, 0) : b]]
            s = np.concatenate([np.zeros(ORDER - min(a, ORDER), np.int64), s])
            context = np.zeros(b - a, np.int64)
            for j in range(ORDER):
                # Bytes of the text before are no context.
                before = s[j : j + b - a].copy()
                for k in range(ORDER - j):
                    at = offsets[first:last] + k
                    before[at[(at >= a) & (at < b) & (at < offsets[first + 1 : last + 1])] - a] = 0
                context = context * size + before
            bits = self.bits[self.rows[context].astype(np.int64) * size + s[ORDER:]]
            own = np.flatnonzero(np.minimum(offsets[first + 1 : last + 1], b) > starts)  # texts with bytes in this block
            out[first + own] += np.add.reduceat(bits, starts[own] - a, axis=0, dtype=np.float64)
        return out


def _with_escapes(n: np.ndarray, lower: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Probability of each symbol after each context: its share of the count, or the share
    of the escape that the shorter context gives it among the symbols not seen here."""
    total, kinds = n.sum(axis=1, keepdims=True), (n > 0).sum(axis=1, keepdims=True)
    rest = np.where(n > 0, 0, lower * many).sum(axis=1, keepdims=True)
    escape = np.where(rest > 1e-12, kinds, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        own = np.where(n > 0, n / (total + escape), escape / (total + escape) * lower / rest)
    return np.where(total > 0, own, lower)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = np.asarray(batch.column(0).to_pylist(), object)
        for name in sorted(set(language)):
            texts = [t.encode() for t in batch.column(1).filter(pa.array(language == name)).to_pylist()]
            data = np.frombuffer(b"".join(b"\0" * ORDER + t for t in texts), np.uint8).astype(np.int64)
            gram = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
            gram, n = np.unique(gram[data[3:] > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = 1000, least: int = 4) -> LanguageModel:
    """Fit the context trees on at most ``per_language`` whole texts of each language.

    They are chosen by a hash of the id, so the choice does not depend on the order or
    layout of the rows. Rows with a null text, language or id are not used.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(doc_id).isNotNull())
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    chosen = usable.select(F.col(doc_id).alias("_id"), F.col(lang).alias("_lang"))
    chosen = chosen.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_language)
    sample = usable.join(F.broadcast(chosen.select("_id").distinct()), F.col(doc_id) == F.col("_id"), "left_semi")
    counts = sample.select(lang, text).mapInArrow(_count_grams, "lang string, gram long, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    number = {name: i for i, name in enumerate(languages)}
    language = np.fromiter((number[x] for x in names), np.int64, len(names))
    return LanguageModel.of(languages, language, table.column("gram").to_numpy(), table.column("n").to_numpy(), least)


@carries_columns
def identify_languages(docs: DataFrame, columns: list[str], model: LanguageModel, text: str = "text") -> DataFrame:
    """The given ``columns`` of every row, lang_pred and score.

    lang_pred is the language that codes the whole text in the fewest bits, the first in
    alphabetical order of equal ones, and score its probability among the model's
    languages. A null text and one without a letter are "und" with score 0, as are all
    texts if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if len(names) > 1:
                bits = shared.value.code_lengths(texts)
                best, bits = bits.argmin(axis=1), bits - bits.min(axis=1, keepdims=True)
                score = 1 / np.exp2(-np.minimum(bits, 1000)).sum(axis=1)
            blank = np.asarray(texts.is_null())
            best[blank], score[blank] = -1, 0
            out = [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(out, [*batch.schema.names[:-1], "lang_pred", "score"])

    fields = "".join(f"`{name}` {kind}, " for name, kind in docs.select(*columns).dtypes)
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return docs.select(*columns, lettered.alias("_text")).mapInArrow(run, f"{fields}lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no language model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model of three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.withColumn("held_out", held_out(F.col("doc_id"))), ["doc_id", "held_out"], model)
