"""The set of input tables a job reads, and how it is loaded."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import SCHEMAS


class Tables:
    """Input tables by name; each is read on first use with its declared schema.

    Build it from a folder of Parquet tables (``Tables.load``) or from DataFrames
    already in hand (``Tables.of``), for instance tables of a catalog or a JDBC read.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.path = path
        self._frames = dict(frames or {})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tables":
        return cls(spark, path=path)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def table_path(self, name: str) -> str:
        if self.path is None:
            raise KeyError(f"table {name!r} was not given")
        return os.path.join(self.path, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.table_path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def report(fn):
    """Let a job take either ``(tables, ...)`` or ``(spark, data_dir, ...)``."""

    @functools.wraps(fn)
    def wrapper(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            path, *args = args
            source = Tables.load(source, path)
        return fn(source, *args, **kwargs)

    return wrapper
