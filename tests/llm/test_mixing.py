"""Budgets by hand, and the planned epochs against a plain version."""

import random

from pyspark.sql import functions as F

from lendlake.llm import mixing


def test_shortage_goes_to_siblings_first():
    rooms = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "z"): 1000.0}
    even = {(k,): 1.0 for k in "ab"} | {p: 1.0 for p in rooms}
    assert mixing.budgets(rooms, even, 200) == {("a", "x"): 10.0, ("a", "y"): 90.0, ("b", "z"): 100.0}
    rooms[("a", "y")] = 20.0
    assert mixing.budgets(rooms, even, 200) == {("a", "x"): 10.0, ("a", "y"): 20.0, ("b", "z"): 170.0}
    assert mixing.budgets(rooms, even, 10**6) == rooms and mixing.budgets({}, even, 5) == {}


def test_epochs_fill_budgets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["en", None]), rng.choice("ppppqr"), i) for i in range(3000)]
    rows += [(5000, None, "en", "empty", 0), (5001, "long " * 100000, "en", "long", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies long")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    total = 150_000
    found = mixing.epochs(docs, mixing.words(F.col("text")), levels, {}, total)
    got = [(tuple(r["path"]), r["tokens"], r["copies"]) for r in found.collect()]
    size = {}
    for path, n, _ in got:
        size[path] = size.get(path, 0) + n
    budget = mixing.budgets({p: n * mixing.MAX_EPOCHS for p, n in size.items() if n}, {}, total)
    assert ("en", "empty") not in size and (None, "p") in size
    for path, most in budget.items():
        copies = [c for p, _, c in got if p == path]
        read = sum(n * c for p, n, c in got if p == path)
        longest = max(n for p, n, _ in got if p == path)
        assert most - longest <= read <= most + 1 and max(copies) - min(copies) <= 1 and max(copies) <= mixing.MAX_EPOCHS


def test_mix_keeps_columns_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s", 3), (2, None, None, None, 4)], "doc_id long, text string, lang string, source string, path int")
    assert mixing.mix(docs).columns == docs.columns
    assert [r["doc_id"] for r in mixing.mix(docs).collect()] == [1]
    assert mixing.mix(docs.limit(0)).count() == 0
