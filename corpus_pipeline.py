"""Cleaning a training corpus in stages: documents go in, token ids come out.

Each stage takes the documents that the stage before it kept and returns those that it
keeps, with the same columns; the last one returns their ids and decoded texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import benchmark_matches
from shelfwise.llm.language_id import UNKNOWN, identify_languages, learn_languages
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.quality import judge_quality, learn_quality, trusted_documents
from shelfwise.llm.sentence_pieces import decode, encode
from shelfwise.sources.storage import keep


def _kept(docs: DataFrame, judge: Callable[[DataFrame, list[str], str], DataFrame], condition: Column | str) -> DataFrame:
    """The rows of ``docs`` whose judgement meets ``condition``, with their own columns whatever these are called."""
    rows = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    judged = judge(rows, rows.columns, rows.columns[docs.columns.index("text")])
    return judged.where(condition).select(rows.columns).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter and those that fit no language better than all others together."""
    model = learn_languages(docs.select("doc_id", "text", "lang"))
    fits = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)
    return _kept(docs, lambda rows, columns, text: identify_languages(rows, columns, model, text), fits)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and noisy texts."""
    ratios = learn_quality(docs.select("doc_id", "text"), trusted_documents(spark, data_dir))
    return _kept(docs, lambda rows, columns, text: judge_quality(rows, ratios, text), "kept")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, and one of those that share it."""
    # Ids may repeat or be null, so each row gets a key of its own; it is stored, as it would differ when computed again.
    rows = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    doc_id, text = (rows.columns[docs.columns.index(c)] for c in ("doc_id", "text"))
    keyed = keep(rows.withColumn("row", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates(keyed, "row", text).select("row", "component_id")
    order = F.struct(F.col(doc_id).isNull(), doc_id, "row")
    first = keyed.select("row", doc_id).join(groups, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return keyed.join(first.select("row"), "row", "left_semi").select(rows.columns).toDF(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _kept(docs, lambda rows, columns, text: benchmark_matches(rows, items, columns, text), "n_hit = 0")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as ids and decoded; these replace columns of their names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    columns = [c for c in docs.columns if c != "text"]
    return decode(encode(docs, columns, model), columns, model)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
