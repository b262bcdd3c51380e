"""Hashes of byte spans, and sets of word shingles as sorted 64-bit hashes."""


from __future__ import annotations

import numpy as np

WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(size: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse, for texts of up to ``size`` bytes."""
    if len(_powers[0]) < size:
        size = 1 << size.bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers


class SpanHashes:
    """64-bit hashes of any spans of ``data``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * power[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text's words, which white space separates; case of A-Z is ignored.

    A text of fewer words is one shingle; a text without words, or none, has the empty set.
    """
    joined = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not joined:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(joined, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    if len(starts) > words:
        starts, ends = starts[:len(starts) - words + 1], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(SpanHashes(data)(starts, ends))
