"""The corpus pipeline on made-up documents, with odd rows and invented addresses."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        text = " ".join(rng.choices("the house and water of this long road with some trees".split(), k=rng.randint(20, 60)))
        rows.append((i, text + " mail a.b@example.com now", "en", f"src{i % 3}", len(text)))
    rows += [(500 + i, rows[5][1].upper(), "en", "src1", None) for i in range(40)]
    rows += [(900, "12 34 !!", "en", "src1", 1), (901, None, None, None, None), (902, "", "en", "src0", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = first = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == first.schema.names
        results[name] = docs.collect()
    assert {r["doc_id"] for r in results["language"]} == {r[0] for r in rows} - {900, 901, 902}
    assert {r["doc_id"] for r in results["near_duplicates"]} == set(range(120))
    assert all("[EMAIL]" in r["text"] and "@" not in r["text"] for r in results["personal_data"])
    assert {r["doc_id"] for r in results["mixing"]} <= set(range(120))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == len(results["mixing"])
    assert all(r["decodes"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in tokens.collect())


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
