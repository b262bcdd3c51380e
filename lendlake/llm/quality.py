"""Text quality from compression: a text is like the labelled texts that help to compress it.

One dictionary holds good texts, one holds bad ones. Each text is compressed with both, and the
difference of the sizes, relative to their sum, becomes a probability. How well the text compresses
at all has a smaller say in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled rows that the classifier is fitted on, at most.
FIT_ROWS = 8000
DICTIONARY_BYTES = 1 << 16
# Texts are compressed in pieces, so that a long one cannot serve as its own dictionary.
PIECE_BYTES = 256
LEVEL = 3
THRESHOLD = 0.3


class Classifier(NamedTuple):
    """Dictionaries of good and bad text, and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)] or [b""]


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on all pieces of the texts; of few texts, the texts themselves."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(dict.fromkeys(pieces)).ljust(8, b"\n")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(content)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_dict_id=False, write_checksum=False, write_content_size=False)


def _features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """For each text, the difference of its two sizes relative to their sum, and that sum per byte."""
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    rows = []
    for text in texts:
        pieces = _pieces(text)
        a, b = sum(len(with_good(p)) for p in pieces), sum(len(with_bad(p)) for p in pieces)
        rows.append((10 * (b - a) / (a + b), np.log((a + b) / (len(text) + 16)), 1.0))
    return np.array(rows).reshape(-1, 3)


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of the likeliest logistic curve, by Newton steps with a little ridge."""
    w = np.zeros(features.shape[1])
    for _ in range(50):
        p = _curve(features, w)
        slope = features.T @ (p - labels) + 1e-2 * w
        bend = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return tuple(float(x) for x in w)


def _curve(features: np.ndarray, weights: np.ndarray | tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ np.asarray(weights), -30, 30)))


def fit(texts: list[str], labels: list[int]) -> Classifier:
    """Fill the dictionaries from one half of the rows and fit the curve on the other half."""
    rows = [(t.encode("utf-8", "replace"), y) for t, y in zip(texts, labels, strict=True)]
    shown, kept = rows[::2], rows[1::2] or rows
    good, bad = (_dictionary([t for t, y in shown if y == label]) for label in (1, 0))
    if not rows:
        return Classifier(good, bad, (0.0, 0.0, 0.0))
    weights = _logistic(_features([t for t, _ in kept], good, bad), np.array([y for _, y in kept], float))
    return Classifier(good, bad, weights)


def score(text: Column, model: Classifier) -> Column:
    """Probability that a text is good. A null text counts as an empty one."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch]
            yield pd.Series(_curve(_features(texts, model.good, model.bad), model.weights), dtype="float64")

    return run(text)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> list[tuple[str, int]]:
    """Text and label of up to ``rows`` labelled documents, the same ones on every run."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & ~_held_out(F.col("doc_id")))
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull())
    found = found.orderBy(F.xxhash64("doc_id"), "doc_id", "text", "quality").limit(rows)  # an id may be repeated
    return [(r["text"], r["quality"]) for r in sorted(found.collect(), key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["text"]))]


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document; a fifth of the labelled ones is never learned from.

    Repeated rows are each scored, equal texts alike. Null and empty texts get the same score, and
    without any labels all scores are 0.5. Other columns of the tables play no part.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    sample = labelled_sample(docs, spark.read.parquet(f"{source}/labels.parquet"))
    model = fit([t for t, _ in sample], [y for _, y in sample])
    scored = docs.select("doc_id", _held_out(docs["doc_id"]).alias("held_out"), score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
