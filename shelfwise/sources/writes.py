"""Idempotent table writes on plain Parquet folders.

A job that reads a table and rewrites part of it first stages the new rows in a
folder of its own, then replaces only the touched partitions from that copy, so
it never overwrites the files it is reading.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and return it read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], staging_root: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for, and no others.

    ``df`` may read ``path`` itself: its rows are staged first.
    """
    spark = df.sparkSession
    stage = os.path.join(staging_root, f"stage-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
