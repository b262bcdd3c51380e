"""SentencePiece encoding as a shortest path through a weighted transducer.

The transducer is compiled from a model file: a normaliser writes spaces as visible marks, a
prefix tree of pieces turns characters into ids, and characters that no piece holds fall back to
their bytes. A text is composed with it to a lattice of arcs, and the path of least total weight
gives the ids. Unigram models weigh an arc by its piece's log probability. Models of merged pairs
have no such weights; there, an arc may follow another one only if merging their characters in
the model's order would leave exactly these two pieces, and just one path passes that filter.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words whose ids a worker remembers; when full, it starts anew.
REMEMBERED = 400_000

_UNIGRAM, _MERGED = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6


class PieceTransducer:
    """Encodes and decodes text with the pieces of one model file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and spaces as they are can be compiled")
        if proto.trainer_spec.model_type not in (_UNIGRAM, _MERGED):
            raise ValueError("only unigram models and models of merged pairs can be compiled")
        self.merged = proto.trainer_spec.model_type == _MERGED
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER)}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (_NORMAL, _USER)}
        # The tree of pieces: nodes by the next character, and a piece under "" where one ends.
        self.tree: dict = {}
        self.longest = max(map(len, self.ids), default=1)
        for piece in self.ids:
            node = self.tree
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = piece
        self.fallback_weight = 10 - min(self.scores.values(), default=0)
        self.output = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE
            else b"" if p.type == _CONTROL
            else " ⁇ ".encode() if p.type == _UNKNOWN
            else p.piece.replace(MARK, " ").encode()
            for p in proto.pieces
        ]
        self.known: dict[str, bytes] = {}
        self.merges = lru_cache(maxsize=100_000)(self._merges)
        self.stay_apart = lru_cache(maxsize=500_000)(self._stay_apart)

    @cached_property
    def words(self) -> re.Pattern[str]:
        """Parts of a text that no piece crosses, so that each can be encoded by itself."""
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            return re.compile("(?s).+")
        ends = "" if any("\n" in p for p in self.ids) else "\n"
        return re.compile(f"{MARK}*[^{MARK}{ends}]+|{MARK}+|\n+")

    def _merges(self, text: str) -> tuple[bool, list[tuple[float, str, str]]]:
        """Merge the best-scored neighbours, leftmost first, until no two make up a piece.

        Returns whether one piece is left, and for each merge its score and the first and last
        part after it.
        """
        parts, steps = list(text), []
        while pairs := [(-self.scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]:
            score, at = min(pairs)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            steps.append((-score, parts[0], parts[-1]))
        return len(parts) == 1, steps

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both gives these two pieces; ``left`` may be empty.

        Both pieces grow on their own, better scores first, until the parts at the border score
        better together than what comes next on either side.
        """
        whole, after = self.merges(right)
        if not whole or not left:
            return whole
        before = self.merges(left)[1]
        i = j = 0
        while True:
            next_before = before[i][0] if i < len(before) else -inf
            next_after = after[j][0] if j < len(after) else -inf
            joined = self.scores.get((before[i - 1][2] if i else left[-1]) + (after[j - 1][1] if j else right[0]), -inf)
            if joined > next_before and joined >= next_after:
                return False
            if next_before == next_after == -inf:
                return True
            if next_before >= next_after:
                i += 1
            else:
                j += 1

    def _arcs_from(self, word: str, start: int) -> list[str]:
        """The pieces of ``word`` that begin at ``start``, shortest first; else its character alone."""
        found, node = [], self.tree
        for letter in word[start:start + self.longest]:
            node = node.get(letter)
            if node is None:
                break
            if "" in node:
                found.append(node[""])
        if not found or len(found[0]) > 1:
            found.insert(0, word[start])
        return found

    def _only_path(self, word: str) -> list[str]:
        """The one path whose neighbours all stay apart, found by trying long pieces first.

        The pieces that lead to a place are the same on every way there, so no place that led
        nowhere is tried again.
        """
        arcs_from, stay_apart, size = self._arcs_from, self.stay_apart, len(word)
        path, left, tried, at = [""], [arcs_from(word, 0)], {0}, 0
        while at < size:
            if not left[-1]:
                left.pop()
                at -= len(path.pop())
                continue
            piece = left[-1].pop()
            end = at + len(piece)
            if end not in tried and stay_apart(path[-1], piece):
                at = end
                tried.add(at)
                path.append(piece)
                if at < size:
                    left.append(arcs_from(word, at))
        return path[1:]

    def _lightest_path(self, word: str) -> list[str]:
        """The path of least total weight through the lattice of ``word``."""
        weight, last = [0.0] + [inf] * len(word), [""] * (len(word) + 1)
        for start in range(len(word)):
            for piece in self._arcs_from(word, start):
                total = weight[start] - self.scores.get(piece, -self.fallback_weight)
                if total < weight[start + len(piece)]:
                    weight[start + len(piece)], last[start + len(piece)] = total, piece
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _path(self, word: str) -> list[int]:
        """Ids on the best path; a character that is no piece gives its bytes."""
        ids = []
        for piece in self._only_path(word) if self.merged else self._lightest_path(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            else:
                ids.append(self.unknown)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as 32-bit integers; none for an empty text."""
        if not text:
            return np.zeros(0, np.int32)
        words = self.words.findall(self.prefix + text.replace(" ", MARK))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = array("i", self._path(word)).tobytes()
        return np.frombuffer(b"".join([known[w] for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _compiled(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per document: its token ids, their number, and whether they decode to its text.

    ``model_path`` is a SentencePiece model file that the driver can read; without it, the
    32,000-piece model in the folder that ``TOKENIZER_DIR`` names. A null text has no tokens,
    like an empty one. The visible space mark itself decodes to a space.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [transducer.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([*ids, np.zeros(0, np.int32)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.diff(ends).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    pa.array([transducer.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_()),
                ],
                ["doc_id", "n_tokens", "token_ids", "decodes"],
            )

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decodes", T.BooleanType()),
    ])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(spark.read.parquet(f"{source}/documents.parquet"))
