"""Repeated windows against a plain search, on made-up texts."""

import hashlib
import random
import re
from collections import Counter

from lendlake.llm import repeats


def plain(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[p:p + 400] for d in data for p in range(len(d) - 399))
    for d in data:
        gone = [False] * len(d)
        for p in range(len(d) - 399):
            if count[d[p:p + 400]] > 1:
                gone[p:p + 400] = [True] * 400
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def made_up():
    rng = random.Random(6)

    def words(n):
        return "".join(rng.choice("abcdefé ") for _ in range(n))

    shared = [words(n) for n in (380, 395, 401, 450, 700, 1500)]
    for _ in range(50):
        yield words(rng.randint(0, 900)) + rng.choice(shared)[rng.randint(0, 30):] + words(rng.randint(0, 300)) + rng.choice(shared)
    whole = words(1200)
    yield from (whole, whole, whole[:600] + "!" + whole[600:], whole[5:1000])
    yield from ("ab " * 300, "x" * 399, "x" * 400, "y" * 401, "z" * 9000, None, "", "short")


def test_removed_bytes_equal_plain_search(spark):
    texts = list(made_up())
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key long").repartition(4)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeats.without_repeats(docs).collect()}
    for i, expected in enumerate(plain(texts)):
        assert got[i] == expected, i


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in repeats.without_repeats(docs).collect()) == [0, 500, 500]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_one_passage_after_many_different_texts(spark):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=700))
    texts = ["".join(rng.choices("abcdefgh ", k=rng.randint(100, 400))) + passage for _ in range(300)]
    found = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == list(plain(texts))
    # No Python task may be handed all runs of one context, as their number has no bound.
    plan = found._jdf.queryExecution().toString()
    assert not re.search(r"MapInArrow[^\n]*\n[\s:+-]*(?:\*\(\d+\) )?Sort \[context", plan)
