"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Changes arrive in batches. Each batch is reduced to signed sums and written as its own
partition of the store, named by the batch; writing a batch again replaces that partition,
so a repeated or resumed commit changes nothing. Totals are the sum over all batches, and
no document is counted twice to keep them current.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.carried import carries_columns
from shelfwise.llm.subwords import slices
from shelfwise.llm.token_files import piece_encoder

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]
_STORE = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


@carries_columns
def count_tokens(docs: DataFrame, columns: list[str], tokenizer: str, text: str = "text") -> DataFrame:
    """The given ``columns`` of every row, tokenizer (the file's name) and n_tokens of its
    whole text; 0 for a null or empty one. ``tokenizer`` is a tokenizers JSON file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            for a, texts in slices(batch.column(batch.num_columns - 1)):
                n = np.diff(encoder(texts)[1])
                part = batch.slice(a, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(n)], [*part.schema.names[:-1], "n_tokens"])

    fields = "".join(f"`{name}` {kind}, " for name, kind in docs.select(*columns).dtypes)
    counted = docs.select(*columns, F.col(text).alias("_text")).mapInArrow(run, f"{fields}n_tokens long")
    version = os.path.splitext(os.path.basename(tokenizer))[0]
    return counted.select(*columns, F.lit(version).alias("tokenizer"), "n_tokens")


def commit_changes(changes: DataFrame, path: str, batch: str) -> None:
    """Add a batch of changes to the store at ``path``.

    ``changes`` has source, lang, tokenizer, kind and n_tokens: an insert adds a document
    and its tokens, a delete takes both away, and a revise adds the difference n_tokens -
    old_tokens to a document counted before. A null n_tokens or old_tokens counts as 0, and
    rows of another kind change nothing. Null keys form groups of their own.
    """
    sign = F.when(F.col("kind") == "insert", 1).when(F.col("kind") == "delete", -1).otherwise(0)
    n = F.coalesce("n_tokens", F.lit(0))
    old = F.coalesce("old_tokens", F.lit(0)) if "old_tokens" in changes.columns else F.lit(0)
    tokens = F.when(F.col("kind") == "revise", n - old).otherwise(sign * n)
    # Null keys stay columns of the files; only the batch is a folder.
    deltas = changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))
    # A row that adds nothing: without any, a batch that has become empty would keep its old sums.
    nothing = changes.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(k) for k in KEYS], *[F.lit(0).cast("long").alias(c) for c in SUMS])
    (
        deltas.unionByName(nothing).withColumn("batch", F.lit(batch)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
    )


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches.

    Groups whose documents have all been deleted are left out.
    """
    store = spark.read.schema(_STORE).parquet(path)
    return store.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS)).where("documents <> 0 OR tokens <> 0")
