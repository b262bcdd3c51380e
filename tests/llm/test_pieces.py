"""Token ids against the tokenizer library's own encoder, and round trips."""

import os
import random

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from lendlake.llm import pieces

ODD = [None, "", " ", "a", "  two  spaces ", "\n\n x\ty", "日本語 と 😀", "a" * 70, "=" * 77 + " ", " " * 40 + "x",
       "<s> <0x0A> </s>", "\x00", "word " * 50000]


def test_ids_equal_library_and_decode(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("abth in er.-,\n é", k=60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    )
    got = {r["doc_id"]: r for r in pieces.encode_documents(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i]["token_ids"] == library.encode(text or ""), text
        assert got[i]["n_tokens"] == len(got[i]["token_ids"]) and got[i]["decodes"]
    assert pieces.encode_documents(docs.limit(0)).count() == 0


def test_unigram_model_equals_library():
    proto = sentencepiece_model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3, 1), ("a", -2, 1), ("b", -2.5, 1),
                               ("ab", -3.1, 1), ("▁a", -4, 1), ("ba", -3.9, 1), ("bab", -5.5, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    model = proto.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTransducer(model)
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices("ab ", k=rng.randint(1, 20)))
        assert own.encode(text).tolist() == library.encode(text), text
