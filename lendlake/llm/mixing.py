"""Mix sources to target weights, with a token budget that flows down a tree.

The tree's levels are columns, such as domain, language and source. Each node shares its budget
among its children by weight. A child that has too little text passes what it cannot use to its
siblings, and only what a whole family cannot use goes to the next family. A source then gives as
many whole epochs as its budget holds, and the start of one more, each in an order of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_EPOCHS = 4
SEED = 17
LEVELS = ("domain", "lang", "source")
# Share of the whole budget by domain, and within a domain by language; sources share evenly.
WEIGHTS = {
    ("crawl",): 0.4, ("curated",): 0.6,
    **{(domain, lang): share for domain in ("crawl", "curated")
       for lang, share in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))},
}
OTHER_WEIGHT = 0.05
CRAWLED = ("src0",)

_SLICE_BITS = 12


def _shares(budget: float, rooms: Sequence[float], weights: Sequence[float]) -> list[float]:
    """Split a budget by weight, where no child gets more than its room and the others take the rest."""
    shares = [0.0] * len(rooms)
    still = [i for i, w in enumerate(weights) if w > 0 and rooms[i] > 0]
    for i in sorted(still, key=lambda i: rooms[i] / weights[i]):
        open_weight = sum(weights[k] for k in still)
        shares[i] = min(rooms[i], budget * weights[i] / open_weight)
        budget -= shares[i]
        still.remove(i)
    return shares


def budgets(rooms: Mapping[tuple, float], weights: Mapping[tuple, float], total: float) -> dict[tuple, float]:
    """The budget of each leaf, from the room of each leaf by its path in the tree.

    ``weights`` has the weight of a node among its siblings by the node's path; nodes that it
    doesn't name weigh ``OTHER_WEIGHT`` each.
    """
    found: dict[tuple, float] = {}

    def descend(node: tuple, budget: float, leaves: list[tuple]) -> None:
        if leaves == [node]:
            found[node] = budget
            return
        families = defaultdict(list)
        for leaf in leaves:
            families[leaf[:len(node) + 1]].append(leaf)
        children = sorted(families, key=repr)
        shares = _shares(
            budget, [sum(rooms[x] for x in families[c]) for c in children], [weights.get(c, OTHER_WEIGHT) for c in children])
        for child, share in zip(children, shares, strict=True):
            descend(child, share, families[child])

    if rooms:
        descend((), total, list(rooms))
    return found


def _order(epoch: Column, seed: int) -> Column:
    """Place of a document in an epoch: a hash, as a number from 0 up."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("doc_id")), 1)


def _planned(rows: DataFrame, names: Sequence[str], plan: Mapping[tuple, tuple], *columns: str) -> DataFrame:
    """Join numbers planned for each leaf; rows of other leaves go. Null names equal each other.

    The plan is a local table of a known size, which Spark broadcasts only if it is small.
    """
    table = pa.table(
        [pa.array([path[i] for path in plan], pa.string()) for i in range(len(names))]
        + [pa.array([values[i] for values in plan.values()], pa.int64()) for i in range(len(columns))],
        names=[*names, *columns])
    found = rows.sparkSession.createDataFrame(table)
    same = [F.col(f"leaf.path.{c}").eqNullSafe(F.col(f"plan.{c}")) for c in names]
    return rows.alias("leaf").join(found.alias("plan"), reduce(Column.__and__, same)).select(
        "leaf.*", *[f"plan.{c}" for c in columns])


def epochs(
    docs: DataFrame, tokens: Column, levels: Mapping[str, Column], weights: Mapping[tuple, float],
    total: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
) -> DataFrame:
    """Rows of ``docs`` as ``doc``, with their ``path``, ``tokens`` and the ``copies`` the mix takes.

    ``total`` is the budget in tokens, by default as many as ``docs`` has. No source is read more
    than ``max_epochs`` times or beyond its budget. Nulls form branches of their own. A source
    without tokens gives nothing. Rows that repeat an id are taken or left together. The driver
    holds one row per source.
    """
    names = list(levels)
    path = F.struct(*[c.cast("string").alias(k) for k, c in levels.items()])
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "doc_id", path.alias("path"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
    size = {tuple(r["path"]): r["n"] for r in rows.groupBy("path").agg(F.sum("tokens").alias("n")).collect()}
    budget = budgets({p: n * max_epochs for p, n in size.items() if n}, weights, sum(size.values()) if total is None else total)
    whole = {p: int(b + 1e-6) // size[p] for p, b in budget.items()}
    part = {p: int(b + 1e-6) % size[p] for p, b in budget.items()}

    # The last epoch of a source stops inside one slice of its order: find the slice, then the place.
    slim = _planned(rows.select("doc_id", "path", "tokens"), names, {p: (whole[p], part[p]) for p in part}, "whole", "part")
    placed = slim.withColumn("place", _order(F.col("whole"), seed)).withColumn("slice", F.shiftright("place", 63 - _SLICE_BITS))
    slices = placed.groupBy("path", "slice").agg(F.sum("tokens").alias("n"), F.first("part").alias("part"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("slice")) - F.col("n")
    ends = {
        tuple(r["path"]): tuple(r["end"])
        for r in slices.withColumn("before", before).where("before <= part")
        .groupBy("path").agg(F.max(F.struct("slice", "before")).alias("end")).collect()
    }
    last = _planned(placed, names, ends, "end", "before").where("slice = end")
    until = F.sum("tokens").over(Window.partitionBy("path").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    stops = {
        tuple(r["path"]): r["stop"]
        for r in last.withColumn("until", F.col("before") + until).where("until <= part")
        .groupBy("path").agg(F.max("place").alias("stop")).collect()
    }
    plan = {p: (whole[p], stops.get(p, (ends[p][0] << 63 - _SLICE_BITS) - 1)) for p in ends}
    copies = F.col("whole") + (_order(F.col("whole"), seed) <= F.col("stop")).cast("long")
    return _planned(rows, names, plan, "whole", "stop").select("doc", "path", "tokens", copies.cast("int").alias("copies"))


def document_levels() -> dict[str, Column]:
    """The tree for the documents table: crawled and curated sources, by language."""
    domain = F.when(F.col("source").isin(*CRAWLED), "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def words(text: Column) -> Column:
    """Number of words, the measure of budgets."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents with the columns of ``docs``, each as often as the mix reads it."""
    found = epochs(docs, words(F.col("text")), document_levels(), WEIGHTS)
    return found.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def mixture(spark: SparkSession, source: str) -> DataFrame:
    """Every reading of a document that the mix plans: its epoch, and its place in that epoch."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = epochs(docs, words(F.col("text")), document_levels(), WEIGHTS)
    read = found.where("copies > 0").select(
        F.col("doc.doc_id").alias("doc_id"), "path.*", "tokens", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
    return read.withColumn("place", _order(F.col("epoch"), SEED))
