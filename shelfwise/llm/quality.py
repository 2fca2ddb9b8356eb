"""Quality rules: how much a text reads like trusted documents rather than like the raw corpus.

Single words and pairs of neighbouring words are hashed into a fixed number of features.
Two multinomials over the features, one of trusted documents and one of all documents,
give every feature a log-likelihood ratio; a text's score is the mean over its features.
Plain rules on length and repetition come first.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.carried import carry
from shelfwise.llm.word_columns import blank_words

FEATURES = 8192
SYMBOLS = "#*$%&|<>"
#: Trusted documents that the target multinomial is counted on, at most.
TRUSTED = 20_000
#: Documents with a lower mean log-likelihood ratio go.
THRESHOLD = -0.05


def _runs(hashes: Column | str, step: int) -> Column:
    """Join each hash with the one ``step`` places on: runs of words of twice the length.

    A word's hash is shifted by its distance from the end of the run, which keeps the order.
    """
    return F.transform(hashes, lambda h, i: F.shiftleft(h, step).bitwiseXOR(F.coalesce(F.get(hashes, i + step), F.lit(0))))


def _single(word: Column) -> Column:
    return word.bitwiseAND(F.lit(FEATURES // 2 - 1)).cast("int")


def _pair(pair: Column) -> Column:
    """Pairs have the other half of the features."""
    return _single(pair) + FEATURES // 2


def learn_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", most: int = TRUSTED) -> list[float]:
    """Log-likelihood ratio of each feature.

    ``trusted`` holds ids of good documents; of more than ``most``, those with the
    smallest hash are used. The raw counts cover all documents. Without trusted documents
    every ratio is 0. Both counts are smoothed by one.
    """
    ids = trusted.select(F.col(doc_id).alias("_good")).where("_good IS NOT NULL").distinct().orderBy(F.xxhash64("_good"), "_good").limit(most)
    rows = docs.join(F.broadcast(ids), F.col(doc_id) == F.col("_good"), "left").select(
        F.col("_good").isNotNull().cast("int").alias("good"), blank_words(F.col(text)).alias("words")
    )
    words = rows.select("good", "words", F.posexplode("words").alias("place", "word"))
    after = F.get("words", F.col("place") + 1)
    pair = F.shiftleft(F.xxhash64("word"), 1).bitwiseXOR(F.when(after.isNotNull(), F.xxhash64(after)).otherwise(0))
    features = F.array(_single(F.xxhash64("word")), _pair(pair))
    counts = words.select("good", F.explode(features).alias("feature")).groupBy("feature")
    table = {r.feature: (r.good, r.raw) for r in counts.agg(F.sum("good").alias("good"), F.count("*").alias("raw")).collect()}
    good = [table.get(i, (0, 0))[0] for i in range(FEATURES)]
    raw = [table.get(i, (0, 0))[1] for i in range(FEATURES)]
    if not sum(good):
        return [0.0] * FEATURES
    scale = math.log((sum(raw) + FEATURES) / (sum(good) + FEATURES))
    return [math.log((g + 1) / (r + 1)) + scale for g, r in zip(good, raw)]


def judge_quality(docs: DataFrame, ratios: list[float], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add to every row n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score and kept; they replace columns of these names.

    Words are runs of characters other than white space. base_failed is true with fewer
    than 20 words, or if over 30 % of the words lie in windows of eight words that the text
    holds twice or more. kept is false for those and for a score below ``threshold``. A
    null or empty text has no words and fails.
    """
    return carry(docs, docs.columns, lambda rows, names: _judged(rows.select(*names, F.col(text).alias("text")), ratios, threshold).drop("text"))


def _judged(docs: DataFrame, ratios: list[float], threshold: float) -> DataFrame:
    body = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # A literal array: constant, and read in place by every task.
    weights = F.from_json(F.lit("[" + ",".join(f"{r:.5f}" for r in ratios) + "]"), "array<double>")

    def total(hashes: Column, feature: Callable) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda s, h: s + F.get(weights, feature(h)))

    hashed = F.transform("_words", lambda w: F.xxhash64(w))
    read = _let(hashed, lambda words: _let(_runs(words, 1), lambda pairs: F.struct(
        ((total(words, _single) + total(pairs, _pair)) / F.greatest(F.lit(1), 2 * F.size(words))).alias("score"),
        _let(_runs(pairs, 2), _repeated_words).alias("repeated"),
    )))
    return (
        docs.withColumn("_words", blank_words(F.col("text")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "_read": read,
        })
        .withColumns({"n_repeat_words": F.col("_read.repeated"), "score": F.col("_read.score")})
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .drop("_words", "_read")
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(fours: Column) -> Column:
    """Words inside windows of eight that occur twice or more, from the hashes of all runs of four."""
    windows = F.slice(_runs(fours, 4), F.lit(1), F.greatest(F.size(fours) - 7, F.lit(0)))
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(placed: Column) -> Column:
        same = F.filter(placed, lambda w, i: (w.h == F.get(placed, i - 1).h) | (w.h == F.get(placed, i + 1).h))
        return F.array_sort(F.transform(same, lambda w: w.i))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
        return F.aggregate(starts, first, lambda s, i: F.struct(
            (s.n + i + 8 - F.greatest(i, s.upto)).alias("n"), (i + 8).alias("upto")), lambda s: s.n)

    # No run of four occurs twice in most texts, and then no window of eight does.
    count = _let(_let(placed, twice), covered)
    return F.when(F.size(F.array_distinct(fours)) < F.size(fours), count).otherwise(F.lit(0).cast("long"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 AND toxic = 0").select("doc_id")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ratios = learn_quality(docs, trusted_documents(spark, data_dir))
    return judge_quality(docs.select("doc_id", "text"), ratios).drop("text")
