"""Helpers for jobs of several steps: saved intermediate tables, groups of rows, and components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that no lost executor makes it run again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by the number columns ``keys``."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        starts = np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(1)))
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
            key = tuple(values[start])
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches again, cut so that all rows of a key are in one table."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        last = int(np.argmax((values == values[-1]).all(1)))
        if waiting and (last or any(waiting[-1].column(k)[-1] != batch.column(k)[0] for k in keys)):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with its ``component``: the least node that it is linked to.

    In each round every node joins the first of its neighbours, or stays if it comes before them
    all, and the links are carried over to the joined nodes. The first round goes by the nodes'
    own order, which joins a star around its least node at once. Every other round draws a new
    order, which shortens chains, however long, by a constant factor. No group is ever gathered in
    one place.
    """
    edges = saved(links.where("a != b").select("a", "b").distinct())
    at = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        ranks = {c: F.xxhash64(F.lit(turn), c) if turn % 2 else F.col(c) for c in "ab"}
        neighbour, own = (F.struct(ranks[c].alias("rank"), F.col(c).alias("to")) for c in "ba")
        turn += 1
        moved = saved(
            edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(neighbour).alias("first"))
            .select(F.col("a").alias("root"), F.least("first", own)["to"].alias("to")))
        at = at.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        left, right = (moved.select(F.col("root").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        edges = saved(
            edges.join(left, "a").join(right, "b").where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct()
        )
    at = saved(at)
    return at.join(at.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
