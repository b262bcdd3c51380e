"""Temporal operators: validity intervals, as-of lookups and date spines.

State that changes over time is kept sparse, one row per change, and valid on
``[day, next_update_day)``. These operators turn change rows into intervals and
look the state up for other rows, without a range join: a range join on
``start <= t < end`` is a residual filter that Spark evaluates per key pair, so
it scales with rows x updates. The as-of lookup here sorts both sides once per
key instead, so its cost grows with the rows alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def validity_intervals(df: DataFrame, keys: Sequence[str], day: str = "day", out: str = "next_update_day") -> DataFrame:
    """End each state row at the key's next change day (NULL for the last row)."""
    w = Window.partitionBy(*keys).orderBy(F.col(day).asc())
    return df.withColumn(out, F.lead(day).over(w))


def latest_open(
    df: DataFrame, keys: Sequence[str], start: str, end: str, state: Column, order: Sequence[Column] = ()
) -> DataFrame:
    """Resolve overlapping intervals ``[start, end)``: the one that started last applies.

    Returns the keys, ``at``, where an interval starts or ends, and the
    ``state`` that applies from there to the key's next row (NULL if no
    interval is open). When an inner interval ends, the outer one applies
    again. ``order`` decides between intervals of equal start. A NULL end is
    open; intervals without a start, and empty ones, never apply.

    Keys whose intervals follow one another, nearly all of them, are resolved
    by one window. Only the intervals of the other keys go through a sweep with
    a stack. Both take one sorted pass.
    """
    rank = [F.col(f"order{i}").asc_nulls_first() for i in range(len(order))]
    spans = df.select(
        *keys, F.col(start).alias("start"), F.col(end).alias("end"), state.alias("state"),
        *[o.alias(f"order{i}") for i, o in enumerate(order)],
    ).where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("start") < F.col("end"))))
    w = Window.partitionBy(*keys).orderBy("start", *rank)
    meets_next = F.col("next").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("next")))
    spans = spans.withColumn("next", F.lead("start").over(w)).withColumn("overlaps", F.max(meets_next).over(Window.partitionBy(*keys)))

    apart = spans.where(~F.col("overlaps"))
    gap = F.col("end").isNotNull() & (F.col("next").isNull() | (F.col("end") < F.col("next")))
    nothing = F.lit(None).cast(spans.schema["state"].dataType)
    edges = F.array(F.struct(F.col("start").alias("at"), "state"), F.when(gap, F.struct(F.col("end").alias("at"), nothing.alias("state"))))
    plain = apart.select(*keys, F.explode(F.array_compact(edges)).alias("edge")).select(*keys, "edge.at", "edge.state")

    nested = spans.where("overlaps").repartition(*keys).sortWithinPartitions(*keys, "start", *rank).select(*keys, "start", "end", "state")
    schema = StructType([spans.schema[k] for k in keys])
    schema.add("at", spans.schema["start"].dataType).add("state", spans.schema["state"].dataType)
    return plain.union(nested.mapInArrow(_sweep(list(keys), schema), schema))


def _sweep(keys: list[str], schema: StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step from sorted intervals to the states that apply, with a stack of the intervals still open."""

    def resolved(rows: Iterator[dict]) -> Iterator[tuple]:
        for _, spans in groupby(rows, key=lambda r: tuple(r[k] for k in keys)):
            stack: list[dict] = []
            last: dict | None = None

            def close(until) -> Iterator[dict]:
                """Leave the intervals that end before ``until``; what is below applies again."""
                while stack and stack[-1]["end"] is not None and (until is None or stack[-1]["end"] <= until):
                    at = stack.pop()["end"]
                    while stack and stack[-1]["end"] is not None and stack[-1]["end"] <= at:
                        stack.pop()
                    yield (stack[-1] if stack else dict.fromkeys(keys)) | {"at": at, "state": stack[-1]["state"] if stack else None}

            for span in spans:
                key = {k: span[k] for k in keys}
                for edge in (*close(span["start"]), span | {"at": span["start"]}):
                    if last and last["at"] != edge["at"]:
                        yield last
                    last = edge | key
                stack.append(span)
            for edge in close(None):
                if last["at"] != edge["at"]:
                    yield last
                last = edge | key
            yield last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = resolved(row for batch in batches for row in batch.to_pylist())
        while part := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_pylist([{c: r[c] for c in schema.names} for r in part], to_arrow_schema(schema))

    return run


@dataclass(frozen=True)
class Lookup:
    """One state table for :func:`asof_lookup`.

    ``keys`` name the state's key columns in the order of the probe keys
    (default: the same names). ``payload`` columns are returned, renamed with
    ``prefix``. ``valid_until`` names an end column (NULL = open) after which the
    state no longer applies. ``tie_break`` orders state rows of equal time (the
    last wins).
    """

    right: DataFrame
    time: str
    payload: Sequence[str]
    keys: Sequence[str] | None = None
    valid_until: str | None = None
    tie_break: Sequence[Column] = ()
    prefix: str = ""
    where: Column | None = None


def asof_lookup(
    left: DataFrame,
    keys: Sequence[str],
    left_time: str,
    lookups: Sequence[Lookup],
    *,
    strict: bool = False,
) -> DataFrame:
    """Attach to every left row the latest state at or before its time, per lookup.

    All lookups share the probe keys, so the probe rows and every state table
    are unioned and sorted once per key; each state's last *struct* seen so far
    is carried forward with ``last(..., ignorenulls)`` over a running frame.
    Carrying whole structs keeps a real NULL inside a payload from reviving an
    older value. State rows sort before probe rows of the same time (a change
    on the probe's own day is visible) unless ``strict``. Left rows with a NULL
    key or time find nothing, as with an equality join.
    """
    key_names = [f"__k{i}" for i in range(len(keys))]
    n = len(lookups)
    parts = []
    state_types = []
    for i, lk in enumerate(lookups):
        rkeys = list(lk.keys) if lk.keys is not None else list(keys)
        fields = list(lk.payload) + (
            [lk.valid_until] if lk.valid_until and lk.valid_until not in lk.payload else []
        )
        cond = F.col(lk.time).isNotNull() & _all_not_null(rkeys)
        if lk.where is not None:
            cond = cond & lk.where
        tb = F.struct(*lk.tie_break) if lk.tie_break else F.lit(None).cast("int")
        part = lk.right.where(cond).select(
            *[F.col(r).alias(k) for r, k in zip(rkeys, key_names)],
            F.col(lk.time).alias("__t"),
            F.lit(0).alias("__side"),
            tb.alias(f"__tb{i}"),
            F.struct(*[F.col(c) for c in fields]).alias(f"__s{i}"),
        )
        state_types.append(part.schema[f"__s{i}"].dataType)
        parts.append(part)
    probe = left.select(
        *[F.col(c) for c in left.columns],
        *[F.col(k).alias(n_) for k, n_ in zip(keys, key_names)],
        F.col(left_time).alias("__t"),
        F.lit(-1 if strict else 1).alias("__side"),
        *[F.lit(None).cast(t).alias(f"__s{i}") for i, t in enumerate(state_types)],
    )
    union = probe
    for part in parts:
        union = union.unionByName(part, allowMissingColumns=True)
    order = [F.col("__t").asc(), F.col("__side").asc()]
    order += [F.col(f"__tb{i}").asc_nulls_first() for i in range(n)]
    w = (
        Window.partitionBy(*key_names)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = union.select(
        *[F.col(c) for c in left.columns],
        F.col("__t"),
        F.col("__side"),
        *[F.last(f"__s{i}", ignorenulls=True).over(w).alias(f"__f{i}") for i in range(n)],
    ).where(F.col("__side") != 0)
    outs = []
    for i, lk in enumerate(lookups):
        found = F.col(f"__f{i}")
        if lk.valid_until:
            found = F.when(
                found[lk.valid_until].isNull() | (F.col("__t") < found[lk.valid_until]), found
            )
        outs += [found[c].alias(lk.prefix + c) for c in lk.payload]
    return carried.select(*[F.col(c) for c in left.columns], *outs)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def date_spine(df: DataFrame, start: Column, end: Column, out: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when start > end."""
    return (
        df.where(start.isNotNull() & end.isNotNull() & (start <= end))
        .withColumn(out, F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))))
    )



def date_spine_in_blocks(
    df: DataFrame, start: Column, end: Column, out: str = "day", block_days: int = 28, order: Sequence[str] = ()
) -> DataFrame:
    """:func:`date_spine` for results that are far larger than ``df`` and are written by day.

    Ranges are cut at every ``block_days`` days and dealt to tasks by these
    blocks, then sorted by ``order``, before they are expanded. Each task so
    makes the rows of few days, in order, and the rows themselves are neither
    shuffled nor sorted.
    """

    def block(day: str) -> Column:
        return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(block_days)))

    step = F.expr(f"INTERVAL {block_days} DAY")
    ranges = df.select("*", start.alias("__from"), end.alias("__until")).where(F.col("__from") <= F.col("__until"))
    cut = ranges.withColumn("__block", F.explode(F.sequence(block("__from"), block("__until"), step)))
    dealt = cut.hint("rebalance", "__block").sortWithinPartitions("__block", *order)
    first, last = F.greatest("__from", "__block"), F.least(F.col("__until"), F.date_add("__block", block_days - 1))
    return date_spine(dealt, first, last, out).drop("__from", "__until", "__block")
