"""Near-duplicate components against a comparison of all pairs, on made-up documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import jaccard, tables


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = {i: plain_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up():
    rng = random.Random(8)
    words = [f"wörd{i}" for i in range(400)]
    shared = rng.choices(words, k=60)
    for _ in range(60):
        text = rng.choices(words, k=rng.choice([1, 3, 5, 8, 30, 120, 400]))
        if rng.random() < 0.4:
            text += shared
        yield " ".join(text)
        for _ in range(rng.choice([0, 0, 1, 6])):
            text = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
            yield " ".join(text).replace(" wörd1", "\t\n WÖRD1" if rng.random() < 0.3 else " wörd1")


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TREE_ROWS", 5)
    texts = [None, "", " \n ", "one", "ONE", "a b c d e", *made_up()]
    order = random.Random(1).sample(range(1000), len(texts))
    rows = list(zip(order, texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert got == plain_components(rows)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "a b", 1), (7, "a b", 1), (3, "A  b", 2), (None, "a b", 3)], "doc_id long, text string, node int")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in jaccard.near_duplicates(docs).collect())
    assert got == [(0, 0), (3, 3), (7, 3), (7, 3)]
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 15, 300])
def test_tree_loses_no_pair(size):
    rng = np.random.default_rng(size)
    points = rng.poisson(3, (size, jaccard.GROUPS)).astype(np.int32)
    points[size // 2:] = points[:size - size // 2] + rng.integers(0, 2, (size - size // 2, jaccard.GROUPS)) * rng.integers(0, 2)
    sizes = points.sum(1)
    found = {tuple(sorted(p)) for p in zip(*(x.tolist() for x in jaccard.search_tree(points, sizes)))}
    for a in range(size):
        for b in range(a):
            shared = np.minimum(points[a], points[b]).sum()
            if 100 * shared >= 80 * (sizes[a] + sizes[b] - shared):
                assert (b, a) in found


@pytest.mark.parametrize("trees", [[1], [40, 1, 2, 300, 16, 17, 33]])
def test_first_partner_of_each_row(trees):
    rng = np.random.default_rng(len(trees))
    kinds = rng.poisson(3, (30, jaccard.GROUPS))
    points = (kinds[rng.integers(0, 30, sum(trees))] + (rng.random((sum(trees), jaccard.GROUPS)) < 0.2)).astype(np.int32)
    sizes = points.sum(1)
    starts = np.cumsum([0, *trees[:-1]])
    expected = {}
    for start, length in zip(starts, trees, strict=True):
        for b in range(start, start + length):
            shared = np.minimum(points[start:b], points[b]).sum(1)
            partners = np.flatnonzero(100 * shared >= 80 * (sizes[start:b] + sizes[b] - shared))
            if len(partners):
                expected[b] = start + partners[0]
    rows, partners = jaccard.first_partners(points, sizes, starts)
    assert dict(zip(rows.tolist(), partners.tolist(), strict=True)) == expected
    assert len(expected) > 200 or trees == [1]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50])
def test_keys_stay_whole(size):
    keys = [1, 1, 1, 2, 3, 3, 3, 3, 3, 3, 3, 3, 4, 5, 5]
    rows = pa.RecordBatch.from_pydict({"key": keys, "row": range(len(keys))})
    found = list(tables.whole_runs((rows.slice(i, size) for i in range(0, len(keys), size)), ["key"]))
    assert [r for t in found for r in t["row"].to_pylist()] == list(range(len(keys)))
    seen = [k for t in found for k in set(t["key"].to_pylist())]
    assert sorted(seen) == [1, 2, 3, 4, 5]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in tables.components(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {3: 3, 5: 3}
