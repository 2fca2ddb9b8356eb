"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each distinct set of word shingles gets a MinHash signature. Every tree of the forest
puts documents that share a few signature values into one region. Within a region, those
whose whole signatures agree well enough are joined to a family. A family may be too wide,
but documents similar enough are in the same one, so full shingle sets only need to meet
inside families. There they are compared until each document is either linked to its group
or known to be like no other outside it. Each set is sent to its family once, and only the
links that hold a group together leave a task, so rows grow with the documents and
not with the pairs in a group. Regions and families too large for one task are cut into
parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import WHITE_SPACE, WordHasher, distinct, mix, word_windows
from shelfwise.operators.graph import connected_components
from shelfwise.operators.skew import look_up
from shelfwise.sources.storage import keep

#: Signature values; every tree takes its regions from others.
VALUES = 64
TREES = 16
#: Signature values that the documents of a region share.
HEAD = 3
#: Documents of a region, and shingles of a family, that one part holds.
REGION_PART, FAMILY_PART = 1 << 16, 1 << 21
#: Documents of a region that are compared without a further division.
CROWD = 1 << 11

LINKS = "a long, b long"

_MULTIPLIERS = mix(np.arange(1000, 1000 + VALUES, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(texts: pa.Array, hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    step = 256
    for i in range(0, len(texts), step):
        shingles, offsets = word_windows(*hasher(texts[i : i + step]), words)
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield distinct(shingles[a:b])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values as 16-bit numbers."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i : i + 2048, None] * _MULTIPLIERS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for s in _shingle_sets(batch.column(1), hasher, words):
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signatures.append(_signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["id", "n_shingles", "set_key", "signature"],
            )

    return run


def _sets(words: int):
    """The shingle sets of texts, in place of these; other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                sets = list(_shingle_sets(part.column("text"), hasher, words))
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "family", "parts")), lists], ["id", "family", "parts", "shingles"])

    return run


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The region of each document in every tree: the tree's number and its signature values."""
    for batch in batches:
        signatures = _matrix(batch.column(1))
        for tree in range(TREES):
            head = np.full(len(signatures), tree, np.int64)
            for value in range(HEAD):
                head = head << 16 | signatures[:, tree * (VALUES // TREES) + value]
            yield pa.RecordBatch.from_arrays([pa.array(head), batch.column(0)], ["head", "id"])


def _matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, VALUES)


def _dealt(rows: DataFrame, group: str) -> DataFrame:
    """Rows with a ``cell``, such that every two of a group share one.

    A group of several ``parts`` has a cell for every two of them, and its rows are copied to those of their part.
    """
    part = F.pmod(F.xxhash64("id"), "parts")
    both = rows.withColumn("_part", part).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    cell = F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other"))
    return both.where("parts = 1 OR _part <> _other").withColumn("cell", cell).drop(group, "parts", "_part", "_other")


def _parts(size: Column, most: int) -> Column:
    return F.ceil(size / most).cast("bigint")


def _by_cell(rows: DataFrame, link: Callable[[pa.Table, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """The links that ``link`` finds in whole cells, given their rows and where each cell begins and ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            cell = table.column("cell").to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]])
            ids = table.column("id").to_numpy()
            found = [(ids[a], ids[b]) for a, b in link(table, bounds)]
            a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, LINKS)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        cut = int(np.searchsorted(cell, cell[-1]))  # where the batch's last cell begins
        if held and (cut or held[-1].column("cell")[0].as_py() != cell[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _joined(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first row of the group of each of ``count`` rows.

    ``alike`` tells which of some rows are linked with one. Rows already in a group are not compared again.
    """
    first, left = np.arange(count), np.arange(count)
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            linked = alike(reached.pop(), left)
            if linked.any():
                first[left[linked]] = root
                reached += left[linked].tolist()
                left = left[~linked]
    return first


def _agreeing(least: int):
    """Links documents of a region of which ``least`` signature values or more are equal."""

    def narrowed(signatures: np.ndarray) -> Iterator[np.ndarray]:
        """The rows of a crowded region by three further values, for each three: similar ones share some of them."""
        headed = False
        for value in range(0, VALUES - 2, 3):
            key = signatures[:, value : value + 3].astype(np.int64) @ np.array([1 << 32, 1 << 16, 1])
            if not headed and (key == key[0]).all():  # as a rule the values that make the region
                headed = True
                continue
            order = np.argsort(key, kind="stable")
            yield from (x for x in np.split(order, np.flatnonzero(np.diff(key[order])) + 1) if len(x) > 1)

    def link(table: pa.Table, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        signatures = _matrix(table.column("signature"))
        for start, end in zip(bounds[:-1], bounds[1:]):
            region = signatures[start:end]
            for rows in narrowed(region) if len(region) > CROWD else [np.arange(len(region))]:
                own = region[rows]
                first = rows[_joined(len(own), lambda row, others: (own[others] == own[row]).sum(axis=1) >= least)]
                yield start + first[first != rows], start + rows[first != rows]

    return link


def _similar(percent: int):
    """Links documents of a family whose full shingle sets are similar enough."""

    def compare(shingles: np.ndarray, sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        shingles = np.unique(shingles, return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        wanted = np.zeros(shingles.max() + 1, bool)
        held, row_of, left = shingles, np.repeat(np.arange(len(sizes)), sizes), None  # the shingles of the rows left

        def alike(row: int, others: np.ndarray) -> np.ndarray:
            nonlocal held, row_of, left
            if others is not left:
                stays = np.zeros(len(sizes), bool)
                stays[others] = True
                held, row_of, left = held[stays[row_of]], row_of[stays[row_of]], others
            own = shingles[starts[row] : starts[row] + sizes[row]]
            wanted[own] = True
            shared = np.add.reduceat(wanted[held], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            wanted[own] = False
            return 100 * shared >= percent * (sizes[row] + sizes[others] - shared)

        return alike

    def link(table: pa.Table, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(bounds[:-1], bounds[1:]):
            sets = table.column("shingles").slice(start, end - start).combine_chunks()
            first = _joined(end - start, compare(sets.flatten().to_numpy(), sets.value_lengths().to_numpy().astype(np.int64)))
            rows = np.arange(end - start)
            yield start + first[first != rows], start + rows[first != rows]

    return link


def _search(classes: DataFrame, percent: int, most: int = REGION_PART) -> DataFrame:
    """Links (a, b) that join all ``classes`` (rep, signature) that may be similar enough to families.

    A region is searched in parts of about ``most`` documents.
    """
    # Five standard deviations below the expected agreement of a pair just similar enough.
    share = percent / 100
    least = max(HEAD, int(VALUES * share - 5 * (VALUES * share * (1 - share)) ** 0.5))
    signatures = classes.select(F.col("rep").alias("id"), "signature")
    heads = signatures.mapInArrow(_heads, "head long, id long").withColumn("size", F.count("*").over(Window.partitionBy("head")))
    regions = heads.where("size > 1").select("head", "id", _parts(F.col("size"), most).alias("parts"))
    return _by_cell(_dealt(regions, "head").join(signatures, "id"), _agreeing(least))


def _link(source: DataFrame, classes: DataFrame, words: int, percent: int, most: int = FAMILY_PART) -> DataFrame:
    """The groups (node, component) of similar ``classes``; families are compared in parts of about ``most`` shingles."""
    families = connected_components(_search(classes, percent), "a", "b", shares=1)
    members = classes.join(families, F.col("rep") == F.col("node")).select(F.col("rep").alias("id"), F.col("component").alias("family"), "n_shingles")
    size = F.sum("n_shingles").over(Window.partitionBy("family"))
    members = keep(members.select("id", "family", _parts(size, most).alias("parts")).distinct(), "families")
    # Texts are too large for a broadcast, so none is planned for small inputs either.
    texts = source.join(members.hint("merge"), "id").dropDuplicates(["id", "text"])
    sets = texts.select("id", "family", "parts", "text").mapInArrow(_sets(words), "id long, family long, parts long, shingles array<long>")
    return keep(connected_components(_by_cell(_dealt(sets, "family"), _similar(percent)), "a", "b", shares=1), "groups")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Words are runs of characters other than white space, with A-Z lower-cased. A
    text with fewer words has its whole sequence as its one shingle; a text without
    words, or a null, has none and is like no other. Similarity is the size of the
    intersection over that of the union, and is followed transitively. Returns one
    row per row of ``docs`` with a non-null id: the id, n_shingles, component_id (the smallest
    id of the group, the document's own if it has no near duplicate) and kept (true
    for that one document). Rows that repeat an id count as one document if their
    texts are equal. Other columns of ``docs`` are not used.
    """
    source = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = keep(source.mapInArrow(_sign(words), "id long, n_shingles long, set_key binary, signature binary"), "signatures")
    # Equal sets need no search: the smallest id stands for all of them.
    classes = keep(
        signed.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "shingle-classes",
    )
    groups = _link(source, classes.select("rep", "n_shingles", "signature"), words, percent)
    named = classes.select("set_key", "rep").join(groups, F.col("rep") == F.col("node"), "left")
    named = named.select("set_key", F.coalesce("component", "rep").alias("component"))
    # A text may have very many copies, so they are spread over several tasks.
    return (
        look_up(signed.select("id", "n_shingles", "set_key"), named, "set_key", "id")
        .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col(doc_id))
    )


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among ``documents``, compared by pairs of words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)
