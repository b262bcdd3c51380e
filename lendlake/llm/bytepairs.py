"""Byte-level BPE, with boundaries between words found by array operations.

Every character has a class: letter, number, space and so on. A small automaton reads the classes
and tells where a piece of text ends. A class stands for a function from state to state, and
functions can be composed in any grouping, so all states of many texts come from one scan that
works on whole arrays. The pieces are then merged to tokens by rank, and each worker remembers
frequent ones. Each token keeps the place where it ends in the text, which decoding uses.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Classes of characters. An apostrophe that begins 's, 't, 'm, 'd, 're, 've or 'll may be a short
# ending. The last space before other text belongs to what follows if it is a plain one.
_OTHER, _LETTER, _NUMBER, _SPACE, _LAST_BLANK, _LAST_SPACE, _ENDING_2, _ENDING_3, _NEW_TEXT = range(9)
# States: what the piece that is open before a character consists of.
_FREE, _LETTERS, _NUMBERS, _OTHERS, _SPACES, _BLANK, _ONE_TO_GO, _TWO_TO_GO = range(8)
# For each class: the states whose piece goes on with the state after it, and the state after a new piece begins.
_MOVES = {
    _OTHER: ({_OTHERS: _OTHERS, _BLANK: _OTHERS}, _OTHERS),
    _LETTER: ({_LETTERS: _LETTERS, _BLANK: _LETTERS, _TWO_TO_GO: _ONE_TO_GO, _ONE_TO_GO: _FREE}, _LETTERS),
    _NUMBER: ({_NUMBERS: _NUMBERS, _BLANK: _NUMBERS}, _NUMBERS),
    _SPACE: ({_SPACES: _SPACES}, _SPACES),
    _LAST_BLANK: ({}, _BLANK),
    _LAST_SPACE: ({}, _FREE),
    _ENDING_2: ({_OTHERS: _OTHERS, _BLANK: _OTHERS}, _ONE_TO_GO),
    _ENDING_3: ({_OTHERS: _OTHERS, _BLANK: _OTHERS}, _TWO_TO_GO),
    _NEW_TEXT: ({}, _FREE),
}
_GOES_ON = np.array([[state in _MOVES[c][0] for state in range(8)] for c in range(9)])

_CHUNK_CHARS = 1 << 18
# Pieces whose tokens a worker remembers, and their longest length; when full, it starts anew.
_REMEMBERED, _LONGEST = 150_000, 48


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of classes amount to, and which one follows from any two.

    The first nine are those of the single classes, the next one changes nothing.
    """
    known = [tuple(_MOVES[c][0].get(state, _MOVES[c][1]) for state in range(8)) for c in range(9)] + [tuple(range(8))]
    place = {}
    for function in known:
        place.setdefault(function, len(place))
    listed = list(place)
    at = 0
    while at < len(listed):
        for step in listed[:10]:
            function = tuple(step[state] for state in listed[at])
            if function not in place:
                place[function] = len(listed)
                listed.append(function)
        at += 1
    composed = np.array([[place[tuple(b[state] for state in a)] for b in listed] for a in listed], np.uint16)
    return np.array(listed, np.uint8), composed


_AFTER, _COMPOSED = _functions()
_STEP = np.array([next(i for i, f in enumerate(_AFTER.tolist()) if f == [_MOVES[c][0].get(s, _MOVES[c][1]) for s in range(8)])
                  for c in range(9)], np.uint16)
_STAY = next(i for i, f in enumerate(_AFTER.tolist()) if f == list(range(8)))


def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables of the tokeniser library."""
    import tiktoken

    classes = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        members = found.decode_bytes(found.encode_ordinary(characters)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes


def _classified(chars: np.ndarray, new_text: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The class of each character, where it also depends on the next two."""
    found = classes[chars]
    found[new_text] = _NEW_TEXT
    after = np.concatenate([chars[1:], np.zeros(2, np.uint32)])
    space = np.flatnonzero(found == _SPACE)
    space = space[space + 1 < len(found)]
    following = found[space + 1]
    last = space[(following != _SPACE) & (following != _NEW_TEXT)]
    mark = np.flatnonzero(chars == ord("'"))
    found[last] = np.where(chars[last] == 32, _LAST_BLANK, _LAST_SPACE)
    one, two = after[mark], after[mark + 1]
    found[mark[np.isin(one, list(map(ord, "stmd")))]] = _ENDING_2
    pairs = ((one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll"))
    found[mark[np.logical_or.reduce(list(pairs))]] = _ENDING_3
    return found


def _states_before(found: np.ndarray) -> np.ndarray:
    """The state before each character: functions are composed within blocks, then across them."""
    width = int(len(found) ** 0.5) + 1
    blocks = -(-len(found) // width)
    steps = np.full(blocks * width, _STAY, np.uint16)
    steps[:len(found)] = _STEP[found]
    steps = np.ascontiguousarray(steps.reshape(blocks, width).T)
    for i in range(1, width):
        steps[i] = _COMPOSED[steps[i - 1], steps[i]]
    first, state = [], _FREE
    for function in steps[-1].tolist():
        first.append(state)
        state = int(_AFTER[function, state])
    after = _AFTER[steps, np.array(first, np.uint8)].T.ravel()
    return np.concatenate([np.array([_FREE], np.uint8), after[:len(found) - 1]])


def slices(texts: list[str], classes: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """The texts in UTF-8, each after a line feed; where each piece begins, and which pieces are those line feeds.

    The last number of either list stands for the end.
    """
    joined = "".join(["\n" + t for t in texts])
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    new_text = np.cumsum([0, *[len(t) + 1 for t in texts]])
    found = _classified(chars, new_text[:-1], classes)
    starts = np.flatnonzero(~_GOES_ON[found, _states_before(found)])
    lines = np.append(np.searchsorted(starts, new_text[:-1]), len(starts))
    data = joined.encode("utf-8", "surrogatepass")
    if len(data) > len(chars):
        size = np.ones(len(chars), np.int64)
        for least in (0x80, 0x800, 0x10000):
            size += chars >= least
        starts = (np.cumsum(size) - size)[starts]
    return data, [*starts.tolist(), len(data)], lines.tolist()


class PairMerger(dict):
    """Token ids of pieces, as packed 32-bit integers; found by merging and then remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(self._merged(piece), "<u4").tobytes()
        if len(piece) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def _merged(self, piece: bytes) -> list[int]:
        """Merge the neighbours of least rank, leftmost first, until no two make up a token."""
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        end, before = list(range(1, size + 1)), list(range(-1, size))
        waiting = [(ranks[piece[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, left, right, stop = heappop(waiting)
            if end[left] != right or end[right] != stop:
                continue
            end[left], end[right] = stop, -1
            if stop < size:
                before[stop] = left
                if (rank := ranks.get(piece[left:end[stop]])) is not None:
                    heappush(waiting, (rank, left, stop, end[stop]))
            if left and (rank := ranks.get(piece[before[left]:stop])) is not None:
                heappush(waiting, (rank, before[left], left, stop))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:end[at]]])
            at = end[at]
        return ids


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _merger(content: bytes) -> PairMerger:
    return PairMerger(_ranks(content))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row; where each token begins there, and its length."""
    by_rank = {rank: token for token, rank in _ranks(content).items()}
    tokens = [by_rank.get(i, b"") for i in range(max(by_rank, default=-1) + 1)]
    size = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size


def _chunks(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _CHUNK_CHARS or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, size = i + 1, 0


def _model(ranks_path: str | None) -> bytes:
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_path: str | None = None, decoded: bool = False) -> DataFrame:
    """The tokens of each row's ``text``: doc_id, ``token_ids`` and ``token_ends``.

    Both are packed little-endian unsigned 32-bit integers, as training files hold them: an id, and
    the byte of the UTF-8 text at which its token ends. ``ranks_path`` is a file of ranks that the
    driver can read; without it, one in the folder that ``TOKENIZER_DIR`` names. A null text has no
    tokens, like an empty one. Repeated rows give repeated rows; other columns are ignored.

    With ``decoded``, a column of that name has the bytes that the tokens decode to, as ``decode``
    finds them. Both then share one Python worker per task, and so the memory that it takes.
    """
    shared = docs.sparkSession.sparkContext.broadcast((_model(ranks_path), character_classes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, classes = shared.value
        merger, tokens = _merger(content), _tokens(content)
        sizes = tokens[2]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in _chunks(texts):
                data, starts, lines = slices(texts[part], classes)
                pieces = [data[a:b] for a, b in pairwise(starts)]
                ids = [b"".join(map(merger.__getitem__, pieces[a + 1:b])) for a, b in pairwise(lines)]
                ends = [np.cumsum(sizes[np.frombuffer(i, "<u4")]).astype("<u4").tobytes() for i in ids]
                columns = [ids, ends]
                if decoded:
                    columns.append([_decoded(i, e, tokens) for i, e in zip(ids, ends, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], *(pa.array(c, pa.binary()) for c in columns)], schema.names)

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("token_ids", T.BinaryType()),
        T.StructField("token_ends", T.BinaryType())])
    if decoded:
        schema.add("decoded", T.BinaryType())
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def _decoded(ids: bytes, ends: bytes, tokens: tuple[np.ndarray, np.ndarray, np.ndarray]) -> bytes:
    """The bytes of packed tokens, from the table of all tokens."""
    data, start, size = tokens
    which, until = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
    if not len(which):
        return b""
    length = size[which]
    return data[np.arange(until[-1]) + np.repeat(start[which] - until + length, length)].tobytes()


def decode(token_ids: Column, token_ends: Column, spark: SparkSession, ranks_path: str | None = None) -> Column:
    """The bytes of the text that ``encode`` made the tokens from."""
    shared = spark.sparkContext.broadcast(_model(ranks_path))

    @F.pandas_udf("binary")
    def run(ids: pd.Series, ends: pd.Series) -> pd.Series:
        tokens = _tokens(shared.value)
        return pd.Series([_decoded(i, e, tokens) for i, e in zip(ids, ends, strict=True)], dtype=object)

    return run(token_ids, token_ends)


def document_byte_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of what they decode to."""
    tokens = encode(spark.read.parquet(f"{source}/documents.parquet"), decoded=True)
    return tokens.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
