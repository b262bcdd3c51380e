"""Removal of passages that occur more than once, to the byte.

The suffixes of all texts are ordered through their first bytes only, by passes from the coarsest
digit to the finest; suffixes that stay equal to the last pass start a repeated window. Nearly all
are alone after a pass and go no further:

1. A window's first digit is the context at its anchor, the place of least hash near its start.
   Neighbouring windows share their anchor and pass as one run.
2. Runs that are equal from their first byte to their last are repeated as a whole.
3. Runs that share the context and yet differ, at the borders of passages, are split into blocks of
   neighbouring windows. The bytes that a block's windows have in common are its next digit.
4. Only blocks that share those bytes and yet differ go on window by window.

Each pass counts digits and joins them back, so nothing gathers the runs of one digit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.llm.shingles import SpanHashes
from lendlake.llm.tables import saved

LENGTH = 400
# An anchor is one of the first 256 places of a window, chosen by the hash of 16 bytes.
_REACH_BITS, _GRAM = 8, 16
_CONTEXT = LENGTH - (1 << _REACH_BITS)
_PLACE = np.uint64((1 << 24) - 1)
# Windows at a border are first compared in blocks of so many distances to the anchor.
_BLOCK = 32
_RUNS = "context long, whole long, key long, first long, count long"


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _anchor_runs(data: np.ndarray) -> tuple[SpanHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text; the first window, the number of windows and the anchor of each run."""
    hashes = SpanHashes(data)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return hashes, none, none, none
    place = np.arange(len(data) - _GRAM + 1)
    least = (hashes(place, place + _GRAM) & ~_PLACE) | (place.astype(np.uint64) & _PLACE)
    for bit in range(_REACH_BITS):
        least = np.minimum(least[:-(1 << bit)], least[1 << bit:])
    window = np.arange(len(data) - LENGTH + 1)
    anchor = window + (((least[:len(window)] & _PLACE).astype(np.int64) - window) & int(_PLACE))
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return hashes, first, np.diff(first, append=len(window)), anchor[first]


class _Parts(NamedTuple):
    """Runs of windows in one text, each with the span of bytes that all its windows share."""

    hashes: SpanHashes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    count: np.ndarray


def _by_anchor(data: np.ndarray, wanted: pa.Array | None) -> _Parts:
    hashes, first, count, anchor = _anchor_runs(data)
    return _Parts(hashes, anchor, anchor + _CONTEXT, first, count)


def _by_block(data: np.ndarray, wanted: pa.Array) -> _Parts:
    """The wanted runs, split by distance to the anchor."""
    hashes, first, count, anchor = _anchor_runs(data)
    at = np.searchsorted(first, wanted.field("first").to_numpy())
    first, end, anchor = first[at], first[at] + count[at], anchor[at]
    far, near = (anchor - first) // _BLOCK, (anchor - end + 1) // _BLOCK
    run, step = _each(far - near + 1)
    start = anchor[run] - (far[run] - step) * _BLOCK  # the block's last window, were the run that long
    low, high = np.maximum(first[run], start - _BLOCK + 1), np.minimum(end[run], start + 1)
    return _Parts(hashes, start, start - _BLOCK + 1 + LENGTH, low, high - low)


def _by_window(data: np.ndarray, wanted: pa.Array) -> _Parts:
    run, step = _each(wanted.field("count").to_numpy())
    window = wanted.field("first").to_numpy()[run] + step
    return _Parts(SpanHashes(data), window, window + LENGTH, window, np.ones_like(window))


def _each(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, the group of each member and its place there."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]


def _hashed(split: Callable[[np.ndarray, pa.Array | None], _Parts]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step from texts to the runs that ``split`` finds in them, hashed by shared bytes and as a whole."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, columns = batch.column("key").to_numpy(), [[] for _ in range(5)]
            wanted = batch.column("wanted") if "wanted" in batch.schema.names else None
            for i, text in enumerate(batch.column("text").to_pylist()):
                hashes, start, end, first, count = split(_bytes(text), wanted[i].values if wanted else None)
                if len(first):
                    found = (hashes(start, end).view(np.int64), hashes(first, first + count - 1 + LENGTH).view(np.int64),
                             np.full(len(first), keys[i]), first, count)
                    for column, values in zip(columns, found, strict=True):
                        column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), pa.int64()) for c in columns], ["context", "whole", "key", "first", "count"])

    return step


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated stretches, and what was removed."""
    for batch in batches:
        size, removed, spans, digests, kept = [], [], [], [], []
        for text, stretches in zip(batch.column("text").to_pylist(), batch.column("stretches"), strict=True):
            data = _bytes(text)
            change = np.zeros(len(data) + 1, np.int64)
            if stretches.is_valid:
                first, count = (stretches.values.field(c).to_numpy() for c in ("first", "count"))
                np.add.at(change, first, 1)
                np.add.at(change, first + count - 1 + LENGTH, -1)
            gone = change[:-1].cumsum() > 0
            left = data[~gone].tobytes()
            size.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            digests.append(hashlib.sha256(left).hexdigest())
            kept.append(left)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (size, removed, spans)), pa.array(digests, pa.string()),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _met(found: DataFrame) -> DataFrame:
    """The runs whose context another run has too; ``mixed`` if the runs of that context are not all equal."""
    shared = found.groupBy("context").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most")).where("n > 1")
    shared = saved(shared.drop("n"))  # so that a very common context is joined by many tasks
    return saved(found.join(shared, "context").select("context", "whole", "key", "first", "count", (F.col("least") != F.col("most")).alias("mixed")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document's UTF-8 bytes without every window of ``LENGTH`` bytes that starts anywhere else too.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, n_bytes, n_removed,
    n_spans, kept_sha256 and the kept bytes, which may begin or end within a character. All
    occurrences go, those in one document included. A null text counts as empty. Rows that repeat
    an id and a text are repeats of each other.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.col("text").cast("string").alias("text"))
    met = _met(texts.select("key", "text").mapInArrow(_hashed(_by_anchor), _RUNS))
    repeated, part = met.where("not mixed").select("key", "first", "count"), texts.select("key", "text")
    for split in (_by_block, _by_window):
        # Saved, so that runs of a very common passage are joined by many tasks.
        borders = saved(met.where("mixed").groupBy("context", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct("key", "first", "count")).alias("run")))
        copied = met.where("mixed").join(borders.where("n > 1").select("context", "whole"), ["context", "whole"])
        wanted = borders.select("run.*").groupBy("key").agg(F.collect_list(F.struct("first", "count")).alias("wanted"))
        part = saved(part.select("key", "text").join(wanted, "key"))
        met = _met(part.mapInArrow(_hashed(split), _RUNS))
        repeated = repeated.union(copied.select("key", "first", "count")).union(met.where("not mixed").select("key", "first", "count"))
    stretches = repeated.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "count")).alias("stretches"))
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(name, T.LongType())
    return texts.join(stretches, "key", "left").select("doc_id", "text", "stretches").mapInArrow(
        _cut, schema.add("kept_sha256", T.StringType()).add("kept", T.BinaryType()))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is removed from every document, and a digest of what is left."""
    return without_repeats(spark.read.parquet(f"{source}/documents.parquet")).drop("kept")
