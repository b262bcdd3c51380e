"""Phrase fingerprints: likeness of shifted text, and successors against a plain version."""

import hashlib
import random

from lendlake.llm import phrases


def made_up(seed, n):
    return " ".join("".join(random.Random(f"{seed}/{i}").choices("abcdeéfghiß", k=6)) for i in range(n))


def test_likeness_follows_shared_text():
    base, other = made_up(1, 300), made_up(2, 300)
    a, shifted, half, far, same = phrases.fingerprints(
        [base, "xyz " + base, base[:len(base) // 2] + other[:len(base) // 2], other, base]
    )
    assert a == same and phrases.likeness(a, a) == 1
    assert phrases.likeness(a, shifted) > 0.9
    assert 0.35 < phrases.likeness(a, half) < 0.65
    assert phrases.likeness(a, far) < 0.05
    assert phrases.fingerprints([base])[0] == a
    empty, null, run = phrases.fingerprints(["", None, "a" * 200000])
    assert empty == null and phrases.likeness(empty, null) == 1 and phrases.likeness(empty, run) == 0


def test_edited_text_takes_the_next_document(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_ROWS", 7)
    rng = random.Random(4)
    ids = rng.sample(range(-50, 10**12), 90) + [5, 5]
    rows = [(i, rng.choice([None, "", made_up(i, rng.randint(1, 30))]), "x") for i in ids]
    docs = spark.createDataFrame(rows + [(None, "no id", "y")], "doc_id long, text string, slice string").repartition(5)
    got = sorted((r["doc_id"], r["edited_sha256"], r["n_chars"]) for r in phrases.compare_with_edits(docs).collect() if r["doc_id"] is not None)
    ordered = sorted((i, t is not None, t or "") for i, t, _ in rows)
    expected = []
    for (i, _, t), (_, _, b) in zip(ordered, ordered[1:] + ordered[:1]):
        h = len(t) // 2
        expected.append((i, hashlib.sha256((t[:len(t) - h] + b[:h]).encode()).hexdigest(), len(t)))
    assert got == sorted(expected)
    assert phrases.compare_with_edits(docs).count() == 93
    assert phrases.compare_with_edits(docs.limit(0)).count() == 0
