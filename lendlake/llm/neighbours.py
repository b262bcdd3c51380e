"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in halves and each half is quantised by itself, so a few centroids make many fine
cells: one for each pair. A query visits the pairs in the order of their summed distance, with a
heap, until the cells it has seen hold enough entries, and these are ranked by true distance. How
many are enough is measured on the sample that the centroids are fitted on.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
# Distinct vectors that the centroids are fitted on, at most.
FIT_ROWS = 20_000
# Share of the true neighbours that a query should meet.
RECALL = 0.95
PROBES = 400
MAX_CENTROIDS = 256
# Entries with one first-half centroid, and queries, that are compared at a time.
BLOCK = 4096


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def _centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Plain k-means, started from k of the points."""
    centres = points[np.random.default_rng(3).permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        count = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def _halves(vectors: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of both halves to their centroids."""
    cut = index[0].shape[1]
    return _squares(vectors[:, :cut], index[0]), _squares(vectors[:, cut:], index[1])


def _visits(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Cells in the order of summed distance, until they hold ``enough`` entries."""
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    a, b = first[rows].tolist(), second[columns].tolist()
    heap, cells, seen = [(a[0] + b[0], 0, 0)], [], 0
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]), int(columns[j])
        if sizes[cell]:
            cells.append(cell)
            seen += sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return cells


def _needed_share(sample: np.ndarray, index: tuple[np.ndarray, np.ndarray], recall: float) -> float:
    """The share of all entries that queries must see to meet ``recall`` of their true neighbours."""
    if len(sample) <= 10 * NEIGHBOURS:
        return 1.0
    first, second = _halves(sample, index)
    sizes = np.zeros((first.shape[1], second.shape[1]), np.int64)
    np.add.at(sizes, (first.argmin(1), second.argmin(1)), 1)
    seen_at = []
    for probe in range(min(PROBES, len(sample))):
        distance = ((sample - sample[probe]) ** 2).sum(1)
        distance[probe] = np.inf
        true = np.argpartition(distance, NEIGHBOURS)[:NEIGHBOURS]
        order = (first[probe][:, None] + second[probe]).ravel().argsort(kind="stable")
        seen = np.empty(len(order))
        seen[order] = sizes.ravel()[order].cumsum()
        seen_at.append(seen[first[true].argmin(1) * second.shape[1] + second[true].argmin(1)])
    return float(np.quantile(seen_at, recall)) / len(sample)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _rerank(key: tuple, entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Each query's nearest entries in its cells of one block, by true distance, then smallest id."""
    found = []
    if len(entries) and len(queries):
        vectors, least = _matrix(entries["vector"]), np.array([ids[0] for ids in entries["ids"]])
        ids, column = entries["ids"].to_numpy(), entries["column"].to_numpy()
        for query, vector, columns in zip(queries["query_id"], _matrix(queries["vector"]), queries["columns"], strict=True):
            seen = np.flatnonzero(np.isin(column, columns))
            distance = np.sqrt(((vectors[seen] - vector) ** 2).sum(1))
            best = np.lexsort((least[seen], distance))[:NEIGHBOURS + 1]
            found.append(pd.DataFrame({"query_id": query, "ids": ids[seen[best]], "score": distance[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "ids": [], "score": []}, dtype=object)


def nearest(vectors: DataFrame, is_query: Column, recall: float = RECALL) -> DataFrame:
    """The ten nearest other rows of each row of ``vectors`` (vec_id, embedding) that is a query.

    Distances are Euclidean; ties go to smaller ids. Unusable vectors, and those whose length is
    not the most common one, take no part. Equal vectors are one entry with its smallest ids,
    which are all that can be among the nearest, so a vector with very many copies costs no more.
    Repeated rows count once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector")).where(_usable(F.col("vector")))
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == width["width"]).distinct()
    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = (
        usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= NEIGHBOURS + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )

    sample = _matrix(entries.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(FIT_ROWS).toPandas()["vector"])
    k = int(np.clip(np.sqrt(width["count"]) / 4, 1, MAX_CENTROIDS))
    cut = max(1, width["width"] // 2)
    index = _centroids(sample[:, :cut], k), _centroids(sample[:, cut:], k)

    share = _needed_share(sample, index, recall)

    @F.pandas_udf("row int, column int")
    def cell_of(column: pd.Series) -> pd.DataFrame:
        first, second = _halves(_matrix(column), index) if len(column) else (np.zeros((0, 1)), np.zeros((0, 1)))
        return pd.DataFrame({"row": first.argmin(1), "column": second.argmin(1)})

    placed = entries.withColumn("cell", cell_of("vector")).select("vector", "ids", "cell.*")
    sizes = np.zeros((len(index[0]), len(index[1])), np.int64)
    for row in placed.groupBy("row", "column").count().collect():
        sizes[row["row"], row["column"]] = row["count"]
    blocks = -(-sizes.sum(1) // BLOCK)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = _halves(_matrix(batch.column(1).to_pandas()), index)
            rows = []
            for i in range(batch.num_rows):
                columns = defaultdict(list)
                for row, column in _visits(first[i], second[i], sizes, max(share * sizes.sum(), 10 * NEIGHBOURS)):
                    columns[row].append(column)
                rows += [(i, row, block, columns[row]) for row in columns for block in range(blocks[row])]
            at, row, block, columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(at)).columns, pa.array(row, pa.int32()), pa.array(block, pa.int32()),
                 pa.array(columns, pa.list_(pa.int32()))], ["query_id", "vector", "row", "block", "columns"])

    queries = usable.where(is_query).select(F.col("vec_id").cast("long").alias("query_id"), "vector")
    query_blocks = max(1, -(-queries.count() // BLOCK))
    visits = queries.mapInArrow(visit, "query_id long, vector array<float>, row int, block int, columns array<int>").withColumn(
        "queries", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
    parts = F.get(F.lit([int(b) for b in blocks]), F.col("row"))
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("vector"), F.greatest(parts, F.lit(1))).cast("int"))
    dealt = dealt.withColumn("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    near = (
        dealt.groupBy("row", "block", "queries").cogroup(visits.groupBy("row", "block", "queries"))
        .applyInPandas(_rerank, "query_id long, ids array<long>, score double")
    )
    rows = near.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The nearest embeddings of every hundredth one, searched among all."""
    return nearest(spark.read.parquet(f"{source}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
