"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import SHARES, look_up
from shelfwise.sources.storage import keep


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", shares: int = SHARES) -> DataFrame:
    """Label every node that has an edge with the smallest node id of its component.

    Alternates two star operations until nothing changes: each node hands its
    larger neighbours (large star), then its smaller neighbours and itself (small
    star), to the smallest node it knows. A component collapses into a star around
    its smallest node in a number of rounds that grows with the logarithm of its
    size, so long chains are no obstacle. The neighbours of one node are dealt over
    ``shares`` tasks; take 1 where no node has very many. Every round is written to the shared
    folder, which cuts the lineage and survives lost executors. Edges with a null
    end are ignored. Returns (node, component).
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = keep(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct(), "links")
    alone = links.where("node = parent").select("node", F.col("node").alias("component"))
    stars, before = links.where("node <> parent"), None
    while (now := _fingerprint(stars)) != before:
        stars, before = keep(_small_star(_large_star(stars, shares), shares), "stars"), now
    return (
        stars.select("node", F.col("parent").alias("component"))
        .unionByName(stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")))
        .unionByName(alone)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _large_star(links: DataFrame, shares: int) -> DataFrame:
    both = links.select(F.col("node").alias("u"), F.col("parent").alias("v")).unionByName(
        links.select(F.col("parent").alias("u"), F.col("node").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return look_up(both.where("v > u"), smallest, "u", "v", "inner", shares).select(F.col("v").alias("node"), F.col("m").alias("parent")).distinct()


def _small_star(links: DataFrame, shares: int) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("parent").alias("m"))
    moved = look_up(links, smallest, "node", "parent", "inner", shares).where("parent <> m").select(F.col("parent").alias("node"), F.col("m").alias("parent"))
    return smallest.withColumnRenamed("m", "parent").unionByName(moved).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
