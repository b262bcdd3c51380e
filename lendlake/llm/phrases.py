"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by coin tossing: every symbol gets a small label from the lowest bit in
which it differs from the symbol before it, and a phrase starts at each label that is larger than
its neighbours. Phrases are named by their content and cut in the same way again, up to one phrase
for the whole text. A cut depends on a few symbols around it only, so texts that share a passage
share the names inside it, wherever the passage stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOTS = 128
# Shorter phrases are common to unrelated texts.
PHRASE_CHARS = 4
# Rows that share a slice, and the most slices whose bounds the driver holds.
SLICE_ROWS, MAX_SLICES = 500, 100_000

_CHUNK_CHARS = 1 << 19
_ODD = np.random.default_rng(7).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _toss(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit that differs from the value before, plus that bit."""
    before = np.roll(values, 1)
    before[first] = ~values[first]
    differ = values ^ before
    place = np.bitwise_count(~differ & (differ - values.dtype.type(1)))
    return (place << 1) | ((values >> place) & values.dtype.type(1)).astype(np.uint8)


def _group(names: np.ndarray, text: np.ndarray, size: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the symbols from each start to the next into one name."""
    length = np.diff(starts, append=len(names))
    offset = np.arange(len(names)) - np.repeat(starts, length)
    joined = np.add.reduceat(_mix(names * _ODD[offset % 64] + offset.astype(np.uint64)), starts)
    return _mix(joined + length.astype(np.uint64)), text[starts], np.add.reduceat(size, starts)


def _levels(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level of phrases: their names, the text each is in, and its length in characters.

    A text takes part up to the level where it is one phrase, whose length is given as 0.
    """
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    names, size = _mix(chars.astype(np.uint64) + np.uint64(1)), np.ones(len(chars), np.int64)
    while len(names):
        # Equal neighbours become one symbol, so that neighbours always differ.
        first = np.diff(text, prepend=-1) > 0
        begins = np.flatnonzero(first | (names != np.roll(names, 1)))
        run = np.diff(begins, append=len(names)).astype(np.uint64)
        names, text, size = _mix(names[begins] + run * _ODD[0]), text[begins], np.add.reduceat(size, begins)
        first = np.diff(text, prepend=-1) > 0
        labels = names
        for _ in range(4):
            labels = _toss(labels, first)
        last = np.roll(first, -1)
        peak = (labels > np.roll(labels, 1)) & ((labels > np.roll(labels, -1)) | last)
        names, text, size = _group(names, text, size, np.flatnonzero(first | peak))
        whole = np.bincount(text)[text] == 1
        yield names, text, np.where(whole, 0, size)
        names, text, size = names[~whole], text[~whole], size[~whole]


def _sketches(texts: list[str]) -> np.ndarray:
    """For each text, the least phrase name in each slot, as 16 bits from 1; 0 where there is none."""
    least = np.full(len(texts) * SLOTS, 2**64 - 1, np.uint64)
    for names, text, size in _levels(texts):
        use = (size >= PHRASE_CHARS) | (size == 0)
        order = _mix(names[use])
        np.minimum.at(least, text[use] * SLOTS + (order % np.uint64(SLOTS)).astype(np.int64), order)
    values = (least >> np.uint64(20)) % np.uint64(65535) + np.uint64(1)
    values[least == 2**64 - 1] = 0
    return values.astype(np.uint16).reshape(-1, SLOTS)


def _chunked(texts: list[str]) -> np.ndarray:
    """Sketches of all texts, some at a time; the other texts never change a text's sketch."""
    done, start, size = [np.zeros((0, SLOTS), np.uint16)], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _CHUNK_CHARS or i + 1 == len(texts):
            done.append(_sketches(texts[start:i + 1]))
            start, size = i + 1, 0
    return np.concatenate(done)


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the two texts' phrases that are common to both; 1 for two empty texts."""
    filled, common = ((a > 0) | (b > 0)).sum(1), ((a == b) & (a > 0)).sum(1)
    return np.where(filled > 0, 2 * common / np.maximum(filled + common, 1), 1.0)


def _written(text: str, sketch: np.ndarray) -> str:
    """The digest of the whole text, then its sketch."""
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest() + sketch.astype(">u2").tobytes().hex()


def fingerprints(texts: list[str | None]) -> list[str]:
    """A fingerprint of each text; a null text counts as empty."""
    known = [t or "" for t in texts]
    return [_written(t, s) for t, s in zip(known, _chunked(known), strict=True)]


def likeness(a: str, b: str) -> float:
    """How much two fingerprinted texts share, from 0 to 1; 1 for equal texts."""
    left, right = (np.frombuffer(bytes.fromhex(x[16:]), ">u2").reshape(1, -1) for x in (a, b))
    return float(_likeness(left, right)[0])


def _with_successors(docs: DataFrame) -> DataFrame:
    """Deal the documents into slices of neighbouring ids, in order; each slice ends with a guest.

    The guest is the first row of the next slice, after the last slice the first row of all, so
    that every row's successor is in its slice. Rows without an id come first in the first slice.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    rows = docs.agg(F.count("doc_id")).first()[0]
    slices = max(1, min(MAX_SLICES, -(-rows // SLICE_ROWS)))
    cuts = F.percentile_approx("doc_id", [i / slices for i in range(slices)], 10 * slices)
    found = docs.agg(F.min("doc_id").alias("least"), cuts.alias("cuts")).first()
    bounds = sorted({found["least"], *(found["cuts"] or [])} - {None}) or [0]
    table = F.lit(bounds)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])

    def climb(at, step):
        """Add the step if the bound there is not beyond the id."""
        return F.when((at + step < len(bounds)) & (F.get(table, at + step) <= F.col("doc_id")), at + step).otherwise(at)

    placed = docs.withColumn("slice", F.aggregate(steps, F.lit(0), climb))
    own = F.struct(F.col("slice").alias("slice"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("slice") + len(bounds) - 1) % len(bounds)).alias("slice"), F.lit(True).alias("guest"))
    places = F.when(F.get(table, F.col("slice")) == F.col("doc_id"), F.array(own, guest)).otherwise(F.array(own))
    return (
        placed.select("doc_id", "text", F.explode(places).alias("place"))
        .select("place.slice", "place.guest", "doc_id", "text")
        .repartition("slice").sortWithinPartitions("slice", "guest", "doc_id", "text")
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row and its edited text; the last row of a batch waits for the next batch."""
    waiting: list[tuple] = []
    waiting_sketch = np.zeros((0, SLOTS), np.uint16)
    for batch in batches:
        rows = waiting + list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
        texts = [r[3] or "" for r in rows]
        sketches = np.concatenate([waiting_sketch, _chunked(texts[len(waiting):])])
        pairs = [i for i, (a, b) in enumerate(zip(rows, rows[1:])) if not a[1] and a[0] == b[0]]
        after = ["" if rows[i][2] is None else texts[i + 1] for i in pairs]
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + b[:len(texts[i]) // 2] for i, b in zip(pairs, after, strict=True)]
        edited_sketches = _chunked(edited)
        following = sketches[np.array(pairs, int) + 1]
        following[[rows[i][2] is None for i in pairs]] = 0
        own = sketches[pairs]
        if pairs:
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([rows[i][2] for i in pairs], batch.schema.field("doc_id").type),
                "n_chars": pa.array([len(texts[i]) for i in pairs], pa.int64()),
                "edited_sha256": [hashlib.sha256(e.encode("utf-8", "replace")).hexdigest() for e in edited],
                "fingerprint": [_written(texts[i], s) for i, s in zip(pairs, own, strict=True)],
                "edited_fingerprint": [_written(e, s) for e, s in zip(edited, edited_sketches, strict=True)],
                "near_edited": _likeness(own, edited_sketches), "near_next": _likeness(own, following),
            })
        waiting, waiting_sketch = rows[-1:], sketches[-1:]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, and how near each text is to both neighbours.

    The edited text has its last half replaced by the start of the next document by id, after the
    last document by that of the first. Repeated ids are ordered by text. A null text counts as
    empty, and a row without an id has an empty successor.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_chars", T.LongType())])
    for name in ("edited_sha256", "fingerprint", "edited_fingerprint"):
        schema.add(name, T.StringType())
    return _with_successors(docs).mapInArrow(_compare, schema.add("near_edited", "double").add("near_next", "double"))


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of every document, and their likeness to an edited text and to the next document."""
    return compare_with_edits(spark.read.parquet(f"{source}/documents.parquet"))
