"""Language identification on short made-up texts in two languages."""

import random
import zlib

from pyspark.sql import functions as F

from lendlake.llm import language

WORDS = {"en": "the and with that this from house water think where".split(),
         "de": "der und mit dass nicht schön größe wasser über straße".split()}


def made_up(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(WORDS))
        yield i, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 40))), lang


def test_held_out_documents_are_recognised(spark, tmp_path):
    rows = [*made_up(400, 1), (1000, None, "en"), (1001, "12 34 !", "de"), (1002, "", None), (1003, "Wasser " * 50000, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, _, lang in rows[:400]:
        assert got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert got[i]["lang_pred"] == lang and 0 < got[i]["score"] <= 1
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]


def test_score_of_a_text_does_not_depend_on_its_batch(spark):
    rows = list(made_up(60, 2))
    profiles = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    alone, together = (
        spark.createDataFrame(part, "doc_id long, text string, lang string")
        .select(language.predict(F.col("text"), profiles).alias("p")).first()["p"]
        for part in (rows[:1], rows)
    )
    assert alone["lang"] == together["lang"] and abs(alone["score"] - together["score"]) < 1e-6


def test_texts_in_other_languages_are_left_out(spark):
    rows = [r for r in made_up(400, 3)]
    others = ["Tämä talo on vanha ja sen katto vuotaa, mutta me asumme täällä mielellämme, koska metsä ja tie ovat lähellä. " * 3,
              "Wszystkie drogi prowadzą do miasta, gdzie mieszka teraz moja siostra i jej mąż oraz ich dzieci. " * 3]
    rows += [(1000 + i, text, None) for i, text in enumerate([*others, "Hyvä on", "the house and water " * 9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.fit(docs)
    scores = docs.where("doc_id in (1000, 1001)").select(language.predict(F.col("text"), profiles)["score"]).collect()
    assert all(r[0] > language.DIMENSIONS**-0.5 for r in scores)  # closer than chance, and yet foreign
    assert {r["doc_id"] for r in language.recognised(docs, profiles).collect()} == {r[0] for r in rows} - {1000, 1001}


def test_nothing_learned(spark, tmp_path):
    spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert language.document_languages(spark, str(tmp_path)).first()["lang_pred"] == "und"
