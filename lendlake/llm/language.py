"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product of its letters'
vectors, each rotated by its place, and a text is the sum of its trigrams. Texts of one language
point the same way, so a text gets the language whose sum over all learned texts is closest.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 11
UNKNOWN = "und"

# A text is in none of the languages if its cosine is below this share of what nearly all texts of
# its closest language and its length reach.
LOW_QUANTILE, MARGIN = 0.01, 0.5

_BATCH_TEXTS, _BATCH_CHARS, _BATCH_GRAMS = 256, 1 << 20, 4096


class Profiles(NamedTuple):
    """One unit vector for each learned language."""

    languages: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=50_000)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng([SEED, code]).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def _trigrams(texts: list[str], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct trigrams as rows of three characters; the owner and trigram of each occurrence.

    Anything between letters counts as one space, and so do both ends of a text.
    """
    padded = [f" {t.lower()} " for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    seen = np.flatnonzero(np.bincount(chars))
    letters = np.array([32, *(c for c in seen if chr(c).isalpha())])
    symbol_of = np.zeros(seen[-1] + 1, np.int64)
    symbol_of[letters[1:]] = np.arange(1, len(letters))
    symbols = symbol_of[chars]
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    keep |= np.diff(text, prepend=-1) > 0
    symbols, text = symbols[keep], text[keep]
    inside = text[2:] == text[:-2]
    codes = ((symbols[:-2] * len(letters) + symbols[1:-1]) * len(letters) + symbols[2:])[inside]
    if len(letters) ** 3 <= 1 << 24:
        there = np.bincount(codes, minlength=1)
        distinct = np.flatnonzero(there)
        place = np.zeros(len(there), np.int64)
        place[distinct] = np.arange(len(distinct))
        which = place[codes]
    else:
        distinct, which = np.unique(codes, return_inverse=True)
    parts = np.stack([distinct // len(letters) ** 2, distinct // len(letters) % len(letters), distinct % len(letters)], 1)
    return letters[parts], owners[text[:-2][inside]], which


def _bundle(texts: list[str], owners: np.ndarray, n_owners: int) -> np.ndarray:
    """The sum of trigram vectors over each owner's texts."""
    grams, owner, which = _trigrams(texts, owners)
    total = np.zeros((n_owners, DIMENSIONS), np.float32)
    for low in range(0, len(grams), _BATCH_GRAMS):
        part = grams[low:low + _BATCH_GRAMS]
        chars, at = np.unique(part, return_inverse=True)
        table, at = np.stack([_letter(int(c)) for c in chars]), at.reshape(part.shape)
        vectors = np.roll(table, 2, 1)[at[:, 0]] * np.roll(table, 1, 1)[at[:, 1]] * table[at[:, 2]]
        here = (which >= low) & (which < low + len(part))
        counts = np.bincount(owner[here] * len(part) + which[here] - low, minlength=n_owners * len(part))
        total += counts.reshape(n_owners, -1).astype(np.float32) @ vectors.astype(np.float32)
    return total


def _chunks(texts: list[str | None]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if i + 1 - start == _BATCH_TEXTS or size >= _BATCH_CHARS or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, size = i + 1, 0


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages, texts = (batch.column(k).to_pylist() for k in ("lang", "text"))
        for part in _chunks(texts):
            names = sorted(set(languages[part]))
            owners = np.array([names.index(x) for x in languages[part]])
            for name, row in zip(names, _bundle(texts[part], owners, len(names)).astype(np.float64), strict=True):
                sums[name] = sums.get(name, 0) + row
    for name, row in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "dim": np.arange(DIMENSIONS, dtype=np.int32), "total": row})


def fit(labelled: DataFrame) -> Profiles:
    """Learn a profile for each value of ``lang`` from all rows of ``labelled`` (lang, text).

    Rows without a language or text are left out. The driver receives one vector per language.
    """
    rows = (
        labelled.select("lang", "text").dropna()
        .mapInArrow(_sum_by_language, "lang string, dim int, total double")
        .groupBy("lang", "dim").agg(F.sum("total").alias("total")).toPandas()
    )
    table = rows.pivot(index="lang", columns="dim", values="total").sort_index()
    vectors = table.to_numpy(np.float64).reshape(-1, DIMENSIONS)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles(list(table.index), vectors / np.maximum(lengths, 1e-12))


def predict(text: Column, profiles: Profiles) -> Column:
    """``struct<lang, score>``: the closest language and its cosine, 0 at least.

    A text that is null or has no letter, or any text if nothing was learned, is ``und`` with
    score 0. Equal cosines go to the first language in alphabetical order.
    """
    def best(texts: list[str | None]) -> pd.DataFrame:
        found = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if known and profiles.languages:
            bundles = _bundle([texts[i] for i in known], np.arange(len(known)), len(known)).astype(np.float64)
            cosines = bundles @ profiles.vectors.T / np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-12)
            for i, k in zip(known, cosines.argmax(1), strict=True):
                found[0][i] = profiles.languages[k]
            found[1][known] = cosines.max(1).clip(0, 1)
        return pd.DataFrame({"lang": found[0], "score": found[1]})

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.concat([best(texts[part]) for part in _chunks(texts)] or [best([])], ignore_index=True)

    return run(text)


def _size(text: Column) -> Column:
    """The number of binary digits of the text's number of letters."""
    return F.length(F.bin(F.length(F.regexp_replace(text, r"\P{L}+", ""))))


def _least_scores(docs: DataFrame, profiles: Profiles) -> Column:
    """For each language, the least score of a text in it, by ``_size``.

    Sizes without labelled texts take the score of the next smaller size, as scores grow with length.
    """
    found = docs.select("lang", _size(docs["text"]).alias("size"), predict(docs["text"], profiles).alias("found"))
    # The condition is in the aggregate, as a filter would have Spark predict once more.
    right = F.when(F.col("lang") == F.col("found.lang"), F.col("found.score"))
    rows = found.groupBy("lang", "size").agg(F.percentile_approx(right, LOW_QUANTILE, 10_000).alias("low")).collect()
    least = {name: [0.0] * 33 for name in profiles.languages}
    for row in sorted((r for r in rows if r["low"] is not None), key=lambda r: r["size"]):
        least[row["lang"]][row["size"]:] = [MARGIN * row["low"]] * (33 - row["size"])
    return F.from_json(F.lit(json.dumps(least)), "map<string,array<double>>")


def recognised(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages.

    Rejected are texts without letters, and texts that are much further from every language than
    the rows of ``docs`` that are labelled with it (``lang``) and about as long.
    """
    least = _least_scores(docs, profiles)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    found = docs.select(row, predict(docs["text"], profiles).alias("found"))
    enough = F.col("found.score") >= least[F.col("found.lang")][_size(F.col("row.text"))]
    return found.where((F.col("found.lang") != UNKNOWN) & enough).select("row.*")


def _fold(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = _fold(docs["doc_id"]) == 2
    profiles = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(docs["text"], profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
