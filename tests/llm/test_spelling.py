"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from lendlake.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts, least_letters, least_count):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in found.items() if len(w) >= least_letters and n >= least_count}
    rows, forms = {}, {}
    for word, n in counts.items():
        around = [w for w in counts if near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        rows[word] = [forms[word], word, n, len(around), counts[best] if forms[word] else None]
    for word in counts:
        while forms[rows[word][1]]:
            rows[word][1] = forms[rows[word][1]]
    return {w: tuple(r) for w, r in rows.items()}


def test_variants_equal_all_comparisons(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abÉ", k=draw.randint(2, 7))) for _ in range(500)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "Colour", "color", "colours"]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=300)) for _ in range(60)]
    texts += ["aaaaa aaaaaa-aaaaaa,aaaaaaa " * 9, "Colour color colour " * 20, None, "", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in spelling.variants(docs, 4, 2).collect()}
    expected = plain_variants(texts, 4, 2)
    assert any(r[0] and r[0] != r[1] for r in expected.values())
    assert found == expected


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 ab",)], "text string")
    assert spelling.variants(docs).count() == 0 and spelling.variants(docs.limit(0)).count() == 0
