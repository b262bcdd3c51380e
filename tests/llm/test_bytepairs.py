"""Byte-level tokens against the tokeniser library, which splits texts by a pattern."""

import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from lendlake.llm import bytepairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "s", "t", "re", "ve", "ll", "m", "d", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "1", "½", "é", "Ω", "漢", "!", ".", "😀", "the"]


def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bytepairs.RANKS_FILE), "rb") as file:
        ranks = bytepairs._ranks(file.read())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(SIGNS, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "a" * 50_000, " " * 9000 + "x", "it's'll " * 5000, "<|endoftext|>", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit(7))
    tokens = bytepairs.encode(docs.repartition(3))
    text = bytepairs.decode(F.col("token_ids"), F.col("token_ends"), spark)
    found = {r["doc_id"]: r for r in tokens.withColumn("decoded", text).collect()}
    plain = library()
    for i, text in enumerate(texts):
        ids, ends = (np.frombuffer(found[i][c], "<u4") for c in ("token_ids", "token_ends"))
        assert ids.tolist() == plain.encode_ordinary(text or ""), text
        assert found[i]["decoded"] == (text or "").encode()
        assert ends.tolist() == np.cumsum([len(plain.decode_single_token_bytes(t)) for t in ids.tolist()]).astype(int).tolist()


def test_no_documents(spark):
    assert bytepairs.encode(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_encoding_and_decoding_share_a_python_worker(spark, tmp_path):
    texts = ["the whole text", "漢字 it's", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["decoded"]) for r in bytepairs.encode(docs, decoded=True).collect()}
    assert found == {i: (t or "").encode() for i, t in enumerate(texts)}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plan = bytepairs.document_byte_tokens(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
