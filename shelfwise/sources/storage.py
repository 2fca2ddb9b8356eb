"""Where jobs write: a fresh folder under the cluster's shared checkpoint location.

The location is the session's ``spark.checkpoint.dir``, which a cluster points at
shared storage that every executor can read. Jobs never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; give the job an explicit output path")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder named after ``name`` under the shared root."""
    return os.path.join(shared_root(spark), "shelfwise", f"{name}-{uuid.uuid4().hex}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back, so that several uses
    share one computation, its lineage ends and a lost executor takes nothing with it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
