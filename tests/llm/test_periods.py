"""Runs of repeated words against a plain search that tries every start and period."""

import random

import pyarrow as pa

from lendlake.llm import periods


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // periods.REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(periods.LEAST_WORDS, periods.REPEATS * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Few different words, so that runs meet and overlap, with longer periods put in here and there."""
    draw = random.Random(8)
    texts = []
    for _ in range(400):
        words = draw.choices("abc"[:draw.randint(1, 3)], k=draw.randint(0, 60))
        for _ in range(draw.randint(0, 3)):
            part = draw.choices("abcdefgh", k=draw.randint(1, 40))
            words += (part * draw.randint(2, 7))[:draw.randint(1, 200)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    part = [f"w{i}" for i in range(1500)]
    return [*texts, None, "", " \n", "é " * 9000, " ".join(["x", *part * 5, "y"]), texts[0], texts[0]]


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, runs int").repartition(4)
    found = {r["doc_id"]: r for r in periods.periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, 9000, 1)] if words[0] == "é" else [(1, 7500, 1500)]
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert found[i]["collapsed"] == collapsed(words, runs)


def test_small_tiles_find_every_run_in_overlapping_parts(monkeypatch):
    monkeypatch.setattr(periods, "_TILE_WORDS", 1)
    for text in made_up_texts()[:-4]:
        batch = pa.RecordBatch.from_pydict({"row": [0], "text": [text]})
        parts = sorted((r["period"], r["low"], r["high"]) for b in periods._solve(periods._tiles(iter([batch]))) for r in b.to_pylist())
        joined = []
        for period, low, high in parts:
            if joined and joined[-1][0] == period and low + period <= joined[-1][2]:
                joined[-1][2] = max(high, joined[-1][2])
            else:
                joined.append([period, low, high])
        runs = [(low, high - low, p) for p, low, high in joined if high - low >= max(periods.LEAST_WORDS, periods.REPEATS * p)]
        assert sorted(runs) == plain_runs((text or "").split())


def test_report_and_empty_table(spark):
    # Four times "a b", then "c" six times and "d e" six times: the run of "c" repeats as often as the last one.
    text = "a b " * 4 + "c " * 6 + "d e " * 6
    rows = spark.createDataFrame([(None, text), (2, None)], "doc_id long, text string")
    one, none = sorted(periods.run_report(rows).collect(), key=lambda r: r["n_runs"], reverse=True)
    assert tuple(one)[:6] == (None, 3, 8, 6, 1, 6000)
    assert tuple(none)[:6] == (2, 0, None, None, None, None) and none["runs_sha256"] == none["collapsed_sha256"]
    assert periods.run_report(rows.limit(0)).count() == 0
