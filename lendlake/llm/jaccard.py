"""Near-duplicate documents by Jaccard similarity, with R-trees of count vectors.

A document is the set of its word shingles. Hashed into groups, the set gives a point: how many
shingles fall in each group. Two sets cannot share more than the sum of the smaller counts, so in
a tree whose nodes know the largest count of each group below them, a search passes over all
branches that cannot hold a partner. Pairs that are left are compared shingle by shingle.

One tree over all documents could be neither built nor searched in parallel, so there are many
small ones. Documents meet in a tree if they agree in one of many samples of their shingles, taken
by least hashes. Two documents that are similar enough miss each other in all samples with a
chance below 1e-11.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.shingles import shingle_set
from lendlake.llm.tables import components, runs, saved, whole_runs

PERCENT = 80
GROUPS = 256
# A pair with similarity 0.8 misses one sample with a chance of 1 - 0.8**4, all with 4e-12.
SAMPLES, SAMPLE_SIZE = 50, 4
FANOUT = 16
# Members of a tree that one task searches at a time.
TREE_ROWS = 2000

_FACTORS = np.random.default_rng(29).integers(0, 2**31, (SAMPLES * SAMPLE_SIZE, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def _samples(shingles: np.ndarray) -> np.ndarray:
    """A key for each sample of the set: the shingles whose hashes come first in some orders."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(short), 2048):
        order = short[i:i + 2048] * _FACTORS
        least = np.minimum(least, (order ^ (order >> np.uint32(15))).min(1))
    key = np.arange(1, SAMPLES + 1, dtype=np.uint64)
    for column in least.reshape(SAMPLES, SAMPLE_SIZE).T.astype(np.uint64):
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _point(shingles: np.ndarray) -> bytes:
    """The number of shingles in each group, 255 at most; see :func:`_points` for the rest."""
    count = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    return np.minimum(count, 255).astype(np.uint8).tobytes()


def _points(stored: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Stored points with one more coordinate: all shingles beyond 255 in a group.

    Two sets share no more of those than the smaller number, so the bound stays a sum of minima.
    """
    counts = np.frombuffer(b"".join(stored), np.uint8).reshape(-1, GROUPS).astype(np.int32)
    return np.column_stack([counts, sizes - counts.sum(1)]).astype(np.int32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([_samples(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            pa.array([_point(s) for s in sets], pa.binary()),
        ], ["doc_id", "n_shingles", "content", "samples", "point"])


def _can_link(bound: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether a set of ``size`` can be linked to one of at least ``other`` shingles.

    They share up to ``bound``; what the other set has beyond that adds to the union.
    """
    bound = np.minimum(bound, size)
    return 100 * bound >= PERCENT * (size + np.maximum(other - bound, 0))


def search_tree(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows, first before second, that the bound lets pass.

    The tree is packed: rows in the order of their size, ``FANOUT`` to a node. A node's corner has
    the largest count of each group, and its smallest size asks for the least in common.
    """
    order = np.lexsort((points[:, 0], sizes))
    levels = [(points[order], sizes[order])]
    while len(levels[-1][0]) > FANOUT:
        corners, least = levels[-1]
        starts = np.arange(0, len(corners), FANOUT)
        levels.append((np.maximum.reduceat(corners, starts), least[starts]))
    rows = np.arange(len(order))
    top = len(levels[-1][0])
    query, node = np.repeat(rows, top), np.tile(np.arange(top), len(rows))
    for depth in range(len(levels) - 1, -1, -1):
        corners, least = levels[depth]
        if depth == 0:
            query, node = query[query < node], node[query < node]
        keep = np.zeros(len(query), bool)
        for i in range(0, len(query), 1 << 16):
            q, n = query[i:i + (1 << 16)], node[i:i + (1 << 16)]
            bound = np.minimum(levels[0][0][q], corners[n]).sum(1)
            keep[i:i + (1 << 16)] = _can_link(bound, levels[0][1][q], least[n])
        query, node = query[keep], node[keep]
        if depth:
            below = len(levels[depth - 1][0])
            query, node = np.repeat(query, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            query, node = query[node < below], node[node < below]
    return order[query], order[node]


def first_partners(points: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the first row before them, in their tree, that the bound lets pass.

    ``starts`` are the first rows of the trees. Each row walks along its tree's nodes, looks only
    into those that its bound lets pass, and stops at its first partner. Copies of one text thus
    all meet the same partner at once, however many they are.
    """
    tree = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(sizes))))
    place = np.arange(len(sizes)) - starts[tree]
    opens = place % FANOUT == 0
    nodes = np.flatnonzero(opens)
    corners, least = np.maximum.reduceat(points, nodes), np.minimum.reduceat(sizes, nodes)
    query = np.flatnonzero(place)
    node = (np.cumsum(opens) - 1)[starts][tree][query]
    partner = np.full(len(sizes), -1)
    while len(query):
        near = _can_link(np.minimum(points[query], corners[node]).sum(1), sizes[query], least[node])
        inside, row = query[near], nodes[node[near]]
        for _ in range(FANOUT):
            before = row < inside
            inside, row = inside[before], row[before]
            fits = _can_link(np.minimum(points[inside], points[row]).sum(1), sizes[inside], sizes[row])
            partner[inside[fits]] = row[fits]
            inside, row = inside[~fits], row[~fits] + 1
        more = (partner[query] < 0) & (place[query] >= place[nodes[node]] + FANOUT)
        query, node = query[more], node[more] + 1
    found = np.flatnonzero(partner >= 0)
    return found, partner[found]


def _search_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each member of a tree with the first other one that it may be linked to."""
    for trees in whole_runs(batches, ["sample", "part"]):
        node, sample, part, size = (trees.column(c).to_numpy() for c in ("node", "sample", "part", "n_shingles"))
        starts = np.flatnonzero(np.append(True, (sample[1:] != sample[:-1]) | (part[1:] != part[:-1])))
        b, a = first_partners(_points(trees.column("point").to_pylist(), size), size, starts)
        yield pa.RecordBatch.from_pydict({"a": node[a], "b": node[b]})


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each tree that may be linked and are not in one component yet."""
    for tree in runs(batches, ["sample", "low", "high"]):
        node, component, part, low, high, size = (
            tree.column(c).to_numpy() for c in ("node", "component", "part", "low", "high", "n_shingles"))
        points = _points(tree.column("point").to_pylist(), size)
        a, b = search_tree(points, size)
        new = (component[a] != component[b]) & ((low[0] == high[0]) | (part[a] != part[b]))
        if new.any():
            a, b = node[a[new]], node[b[new]]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose shingle sets are similar enough."""
    known: tuple[str | None, np.ndarray] = (None, shingle_set(None))
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True):
            if known[0] != one:
                known = one, shingle_set(one)
            b = shingle_set(other)
            common = len(np.intersect1d(known[1], b, assume_unique=True))
            keep.append(100 * common >= PERCENT * (len(known[1]) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough, by the whole texts of both."""
    left, right = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(right, "b").join(left, "a").mapInArrow(_verify, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Size of each document's shingle set, and the component it is in by links of similar sets.

    ``docs`` has doc_id and text. The component is the least id that links lead to, the document's
    own included. Documents without words are linked with nothing, not even each other. Rows
    without an id are in no component. First, equal sets become one node. Then each node looks for
    its first possible partner in each of its trees, which joins large groups of copies by few
    comparisons. Last, trees that still hold several components are searched for all other pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = saved(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, content binary, samples array<long>, point binary"))
    some = described.where("n_shingles > 0 and doc_id is not null")
    equal = some.groupBy("content").agg(F.min("doc_id").alias("node"))
    nodes = saved(some.join(equal.select(F.col("node").alias("doc_id"), "content"), ["doc_id", "content"]).dropDuplicates(["doc_id"]))

    members = nodes.select(F.col("doc_id").alias("node"), F.explode("samples").alias("sample"))
    trees = members.groupBy("sample").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(trees, "sample"))
    texts = saved(docs.withColumnRenamed("doc_id", "node").join(members.select("node").distinct(), "node").dropDuplicates(["node"]))

    points = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "point")
    parts = F.ceil(F.col("n") / TREE_ROWS).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    # Every part of a large tree also has the tree's first member, where groups of copies meet.
    places = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(part))
    first = saved(
        members.withColumn("part", F.explode(places)).join(points, "node")
        .select("sample", "part", "node", "n_shingles", "point")
        .repartition("sample", "part").sortWithinPartitions("sample", "part", "node")
        .mapInArrow(_search_first, "a long, b long").distinct()
    )
    links = saved(_linked(first, texts))
    joined = components(links)
    placed = saved(members.drop("first").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("sample").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    dealt = (
        placed.join(mixed.select("sample"), "sample").withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .join(points, "node")
        .select("sample", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                "part", "node", "component", "n_shingles", "point")
        .repartition("sample", "low", "high").sortWithinPartitions("sample", "low", "high")
    )
    pairs = dealt.mapInArrow(_search, "a long, b long").distinct().join(first, ["a", "b"], "left_anti")
    found = components(links.union(_linked(pairs, texts)))

    groups = equal.join(found, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    described = described.select("doc_id", "n_shingles", "content")
    return described.join(groups, "content", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one with the least id.

    Of rows that repeat an id one stays. Rows without an id, in no component, all stay.
    """
    kept = near_duplicates(docs).where("component_id = doc_id").select(F.col("doc_id").alias("kept")).distinct()
    known = docs.where(docs["doc_id"].isNotNull())
    once = known.join(kept, known["doc_id"] == kept["kept"], "left_semi").dropDuplicates(["doc_id"])
    return once.union(docs.where(docs["doc_id"].isNull()))


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
