"""Words and lines of a batch of texts as NumPy arrays, without a Python
object per word.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Words,
lines and windows are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_random = np.random.default_rng(20260302)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def combine(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A hash of the pair ``(a, b)``, in this order."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + np.asarray(b).astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and
    the last ends; a null text is empty."""
    texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class SpanHasher:
    """Hashes of any spans of ``data`` from one running sum."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.up, self.down = _power_tables(len(data) + 1)
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * self.up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return combine((self.sums[ends] - self.sums[starts]) * self.down[starts], ends - starts)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word; words never cross texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~SPACES[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    first[borders] = inside[borders]
    borders = offsets[1:][offsets[1:] > 0] - 1
    last[borders] = inside[borders]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def window_hashes(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``size`` words within
    one text."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(text[:len(text) - size + 1] == text[size - 1:])
    h = words[at]
    for k in range(1, size):
        h = combine(h, words[at + k])
    return at, h
