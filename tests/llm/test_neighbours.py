"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from lendlake.llm import neighbours


def brute(rows, query):
    vectors = {i: np.array(v, float) for i, v in rows}
    distance = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return [i for _, i in distance[:10]]


def search(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in sorted(neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    return found


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 40] + 0.3 * rng.normal(size=16)]) for i in range(6000)]
    found = search(spark, rows)
    assert len(found) == 60 and all(len(x) == 10 for x in found.values())
    assert np.mean([len(set(found[q]) & set(brute(rows, q))) / 10 for q in found]) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    good = [(i, [1.0, 0.0, 0.0]) for i in range(0, 500)] + [(1000 + i, [0.0, float(i + 1), 0.0]) for i in range(5)]
    bad = [(2000, None), (2100, [0.0, 0.0, 0.0]), (2200, [1.0, None, 0.0]), (2300, [float("nan"), 1.0, 1.0]), (2400, [1.0]), (2500, [])]
    found = search(spark, good + bad)
    assert set(found) == {0, 100, 200, 300, 400, 1000}
    assert found[0] == list(range(1, 11)) and found[400] == list(range(10))
    assert found[1000] == brute(good, 1000)
    assert search(spark, bad[:2]) == {} and search(spark, [(100, [1.0]), (3, [2.0])]) == {100: [3]}


def test_repeated_rows_and_many_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    rows = [(100 * i, [float(i), 1.0, 0.0, float(i % 3)]) for i in range(40)]
    table = spark.createDataFrame([(i, v, 5, "x") for i, v in rows * 3], "vec_id long, embedding array<float>, rank int, vector string")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {i: brute(rows, i) for i, _ in rows}
