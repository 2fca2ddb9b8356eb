"""URL allow and block lists in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.carried import carries_columns

#: (verdict, host, path): a rule fits its host and all subdomains if the path starts with the rule's.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


@dataclass
class _Node:
    labels: dict[str, "_Node"] = field(default_factory=dict)  # next host labels, from the right
    segments: dict[str, "_Node"] = field(default_factory=dict)  # next whole path segments
    #: Rules that end here: the start of the next segment, "" for any, and the verdict.
    ends: list[tuple[str, str, str]] = field(default_factory=list)


class UrlTrie:
    """Finds the rule with the longest host, and among those with the longest path."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = _Node()
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")) if host else ():
                node = node.labels.setdefault(label, _Node())
            *whole, rest = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.ends.append((rest, host + path, verdict))
            # The longest start first; a block entry before an equal allow entry.
            node.ends.sort(key=lambda end: (-len(end[0]), end[2] != "block"))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The deciding rule and its verdict."""
        node, hosts = self.root, [self.root]
        for label in reversed(host.split(".")):
            if (node := node.labels.get(label)) is None:
                break
            hosts.append(node)
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for i, segment in enumerate(segments):
                best = next((end[1:] for end in node.ends if segment.startswith(end[0])), best)
                # Only a segment that a slash closes can be walked through.
                if i == len(segments) - 1 or (node := node.segments.get(segment)) is None:
                    break
            if best:
                return best
        return None


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z lower-cased; empty for a null or without ://."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, _HOST, 1), upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; empty for a null or without ://."""
    return F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))


@carries_columns
def judge_urls(pages: DataFrame, columns: list[str], rules: Iterable[tuple[str, str, str]] = tuple(RULES),
               url: str = "url", default: str = "allow") -> DataFrame:
    """The given ``columns`` of every row and host, path, rule and verdict of its ``url``.

    Rules are (verdict, host, path) with verdict allow or block and a lower-case host. The
    rule with the longest host decides, then the longest path; of equal ones, block. A url
    that no rule fits, a null among them, has a null rule and the verdict ``default``.
    The rule list is a setting of a few thousand entries and is sent to every task.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = trie.value.find
        for batch in batches:
            host, path = batch.columns[-2:]
            found = [find(h, p) or (None, default) for h, p in zip(host.to_pylist(), path.to_pylist())]
            decided = [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *decided], [*batch.schema.names, "rule", "verdict"])

    rows = pages.select(*columns, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{fields}, rule string, verdict string")


def verdicts_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), ["page_id"])
