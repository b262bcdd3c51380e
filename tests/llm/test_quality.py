"""Quality scores on made-up labelled texts."""

import random
import zlib

from lendlake.llm import quality

WORDS = [a + b for a in ("har", "lo", "min", "tes", "vel") for b in ("ter", "ing", "dom", "ra", "sel", "ok")]


def made_up(i):
    rng = random.Random(i)
    words = rng.choices(WORDS, k=rng.randint(20, 200))
    return (i, " ".join(words) + ".", 1) if i % 3 else (i, " ".join(f"{w.upper()}!!$" for w in words), 0)


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    rows = [made_up(i) for i in range(900)]
    docs = [(i, t) for i, t, _ in rows] + [(2000, None), (2001, ""), (2002, "long " * 100000)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, q, 0) for i, _, q in rows] + [(2000, 1, 0), (2001, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["doc_id"]: r for r in quality.document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got.values())
    held = [(got[i]["predicted"], q) for i, _, q in rows if got[i]["held_out"]]
    assert {i for i, r in got.items() if r["held_out"]} == {i for i in got if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(p == q for p, q in held) >= 0.95 * len(held)
    assert got[2000]["score"] == got[2001]["score"]


def test_no_labels(spark, tmp_path):
    spark.createDataFrame([(1, "text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert quality.document_quality(spark, str(tmp_path)).first()["score"] == 0.5


def test_repeated_rows_clashing_columns_and_no_documents(spark, tmp_path):
    labels = spark.createDataFrame([(i, i % 2, 0, "x") for i in range(40)] * 2, "doc_id long, quality int, toxic int, text string")
    docs = spark.createDataFrame([(i, made_up(i)[1], 0, 0.0) for i in range(40)] * 3, "doc_id long, text string, quality int, score double")
    assert len(quality.labelled_sample(docs, labels, rows=10)) == 10
    for name, rows in (("full", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    got = quality.document_quality(spark, f"{tmp_path}/full").collect()
    assert len(got) == 120 and len({(r["doc_id"], r["score"]) for r in got}) == 40
    assert quality.document_quality(spark, f"{tmp_path}/none").count() == 0
