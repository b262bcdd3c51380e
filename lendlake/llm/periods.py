"""Periodic runs of words: stretches of a text that repeat the same words over and over.

Periods are taken by octave, from a power of two to the next one. For each octave, the texts are cut
into overlapping tiles whose size follows the octave, and the tiles are solved apart from each other
on all machines. In a tile, every multiple of the octave is a boundary. From there, the Z-function
tells how far the words agree with those one period later. Every run holds several boundaries, so
none is missed. What the tiles find of one run, by document and period, is then stitched together.

Inside a run, each word stood at most one period before. Tiles are only cut where a long enough
stretch of words meets this condition, which leaves out nearly all ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.llm.tables import saved

# A run has its period this many times, and this many words, at least.
REPEATS, LEAST_WORDS = 4, 6
# Words that a tile spans between its first and its last boundary, at least.
_TILE_WORDS = 4096
_NEVER = 1 << 40
_RUNS = "array<struct<start:long,length:long,period:long>>"


def words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, which spaces, tabs and line ends separate."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _distances(listed: list[bytes]) -> np.ndarray:
    """How many words before each word the same word stood."""
    seen: dict[bytes, int] = {}
    back = []
    for i, word in enumerate(listed):
        back.append(i - seen.get(word, -_NEVER))
        seen[word] = i
    return np.array(back, np.int64)


def _stretches(back: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For each octave, the stretches of words that may belong to a run: the octave, first word and end.

    A run of period p has at least 3 p words after its first p, and each of them stood at most p before.
    """
    octave = 1
    while REPEATS * octave <= len(back):
        soon = np.zeros(len(back) + 2, bool)
        soon[1:-1] = back < 2 * octave
        first, end = np.flatnonzero(soon[1:] != soon[:-1]).reshape(-1, 2).T
        for i in np.flatnonzero(end - first >= (REPEATS - 1) * octave):
            yield octave, int(first[i]), int(end[i])
        octave *= 2


def may_repeat(text: Column) -> Column:
    """Whether a text has a stretch that may belong to a run; false for texts without any run only."""
    return F.pandas_udf(
        lambda texts: pd.Series([next(_stretches(_distances(words(t))), None) is not None for t in texts], dtype=bool), "boolean")(text)


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles around the stretches of each text, with a number for each distinct word."""
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
            listed = words(text)
            number = {word: i for i, word in enumerate(dict.fromkeys(listed))}
            codes = np.array([number[w] for w in listed], np.int32)
            found = []
            for octave, first, end in _stretches(_distances(listed)):
                low = -(-max(0, first - 2 * octave + 1) // octave) * octave
                high = (end - (REPEATS - 1) * octave) // octave * octave
                span = max(7 * octave, _TILE_WORDS // octave * octave)
                for boundary in range(low, high + 1, span + octave):
                    last = min(high, boundary + span)
                    start = max(0, boundary - octave)
                    found.append((row, octave, start, boundary, last, codes[start:last + 7 * octave].tobytes()))
            if found:
                yield pa.RecordBatch.from_pydict(dict(zip(("row", "octave", "start", "boundary", "last", "codes"), zip(*found, strict=True), strict=True)))


def _agreement(codes: list[int], upto: int) -> list[int]:
    """The Z-function: for each shift below ``upto``, how many words from the first on agree with the shifted ones."""
    size = len(codes)
    z = [size] + [0] * (min(upto, size) - 1)
    left = right = 0
    for i in range(1, len(z)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < size and codes[k] == codes[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _period_at(codes: list[int], octave: int) -> int:
    """The period in the octave that the first words have three times and more, 0 if none.

    Multiples of a smaller period don't count. At most one period can be left.
    """
    z = _agreement(codes, 2 * octave)
    for period in range(octave, len(z)):
        if z[period] >= 2 * period and not any(z[p] >= 2 * period - p for p in range(1, period)):
            return period
    return 0


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each tile holds of runs whose period is in its octave."""
    for batch in batches:
        found = []
        for tile in batch.to_pylist():
            codes, octave, start = np.frombuffer(tile["codes"], np.int32), tile["octave"], tile["start"]
            solved = 0
            for boundary in range(tile["boundary"] - start, tile["last"] - start + 1, octave):
                if boundary < solved:
                    continue
                period = _period_at(codes[boundary:boundary + 6 * octave].tolist(), octave)
                if period:
                    differ = np.flatnonzero(codes[period:] != codes[:-period])
                    at = np.searchsorted(differ, boundary)
                    low = int(differ[at - 1]) + 1 if at else 0
                    high = (int(differ[at]) if at < len(differ) else len(codes) - period) + period
                    found.append((tile["row"], period, start + low, start + high))
                    solved = high - 3 * period + 1  # boundaries before this one are in the same run
        if found:
            yield pa.RecordBatch.from_pydict(dict(zip(("row", "period", "low", "high"), zip(*found, strict=True), strict=True)))


def _stitched(parts: DataFrame) -> DataFrame:
    """Whole runs from parts that overlap by a period or more."""
    before = Window.partitionBy("row", "period").orderBy("low", "high")
    reach = F.max("high").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("low") + F.col("period") > reach, F.lit(True)).cast("int")
    runs = (
        parts.withColumn("begins", begins).withColumn("run", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "run").agg(F.min("low").alias("start"), (F.max("high") - F.min("low")).alias("length"))
    )
    return runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that a run repeats."""
    for batch in batches:
        left = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            listed = words(text)
            change = np.zeros(len(listed) + 1, np.int64)
            for run in runs or ():
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            repeated = change.cumsum() > 0
            left.append(b" ".join([w for w, gone in zip(listed, repeated.tolist(), strict=False) if not gone]).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every row's ``runs``, and its text with each run's first period only (``collapsed``).

    ``docs`` has doc_id and text; other columns are ignored. A run is a stretch of words that
    repeats its first ``period`` words at least ``REPEATS`` times in all, has ``LEAST_WORDS`` words
    or more, and can't be made longer. The period is the smallest one. Runs are in the order of
    start and period, and may overlap. Words are joined by one space. A null or empty text has no
    runs and collapses to an empty one. Repeated rows, and rows without an id, each have their own runs.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    some = saved(texts.where(may_repeat(F.col("text"))).withColumn("row", F.monotonically_increasing_id()))
    tiles = some.select("row", "text").mapInArrow(_tiles, "row long, octave long, start long, boundary long, last long, codes binary")
    parts = tiles.repartition("row", "octave", "start").mapInArrow(_solve, "row long, period long, low long, high long")
    runs = _stitched(parts).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    schema = T.StructType([docs.schema["doc_id"]]).add("runs", T.ArrayType(T.StructType([
        T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))).add("collapsed", T.StringType())
    found = some.join(runs, "row", "left").select(
        "doc_id", "text", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs")).mapInArrow(_collapse, schema)
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    others = texts.where(~may_repeat(F.col("text"))).select("doc_id", F.array().cast(_RUNS).alias("runs"), plain.alias("collapsed"))
    return found.union(others)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one that repeats its period most often, and digests.

    Of runs that repeat equally often the first one counts, then the one of smallest period.
    """
    found = periodic_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("most.length * 1000 div -most.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
