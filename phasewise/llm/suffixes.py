"""Suffix arrays by induced sorting, a bucket of first bytes at a time.

A suffix is *smaller* or *larger* than the one after it. The leftmost of each
run of smaller ones are sorted first; all others follow from them in two scans.
Each scan step handles a whole bucket, so the work stays in NumPy.
"""

from __future__ import annotations

import numpy as np

from phasewise.llm.words import SpanHasher


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; an end is smallest."""
    n = len(text)
    change = np.flatnonzero(text[:-1] != text[1:])
    following = np.append(change, n - 1)[np.searchsorted(change, np.arange(n))]
    rises = np.append(text[:-1] < text[1:], False)
    return rises[following]


class _Buckets:
    """Positions appended to the bucket of their first byte, in order."""

    def __init__(self, text: np.ndarray):
        self.text, self.parts = text, [[] for _ in range(256)]

    def add(self, positions: np.ndarray) -> None:
        first = self.text[positions]
        order = np.argsort(first, kind="stable")
        positions, first = positions[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(positions, cuts) if len(positions) else ():
            self.parts[self.text[part[0]]].append(part)

    def take(self, byte: int) -> np.ndarray:
        parts, self.parts[byte] = self.parts[byte], []
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of ``seeds``."""
    larger_part, smaller_part = {}, {}

    def scan(buckets: _Buckets, byte: int, kind: bool) -> np.ndarray:
        """Take a bucket and pass on what precedes it; some of that joins it."""
        found, wave = [], buckets.take(byte)
        while len(wave):
            found.append(wave)
            before = wave[wave > 0] - 1
            buckets.add(before[smaller[before] == kind])
            wave = buckets.take(byte)
        return np.concatenate(found) if found else wave

    starts = _Buckets(text)
    starts.add(seeds)
    buckets = _Buckets(text)
    buckets.add(np.array([len(text) - 1]))
    for byte in range(256):
        larger_part[byte] = scan(buckets, byte, False)
        own = starts.take(byte)
        buckets.add(own[own > 0] - 1)
    buckets = _Buckets(text)
    for byte in range(255, -1, -1):
        smaller_part[byte] = scan(buckets, byte, True)
        before = larger_part[byte][::-1]
        before = before[before > 0] - 1
        buckets.add(before[smaller[before]])
    return np.concatenate([p for b in range(256) for p in (larger_part[b], smaller_part[b][::-1])])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (bytes), ordered by their
    first ``depth`` bytes at least."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        # Induced from any order, the substrings between seeds come out sorted.
        order = _induce(text, smaller, seeds)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        ends = np.minimum(np.append(seeds[1:], len(text) - 1) + 1, len(text))
        end_of = np.zeros(len(text), np.int64)
        end_of[seeds] = ends
        names = SpanHasher(text)(order, end_of[order])
        rank = np.zeros(len(text), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(names[1:] != names[:-1])]) + 1
        ranks, known = rank[seeds], 1
        # Sort the text of names the same way: by pairs of ranks, twice as far each time.
        while 2 * known < depth and ranks.max() < len(ranks):
            pair = ranks * (len(ranks) + 2)
            pair[:-known] += ranks[known:]
            ranks, known = np.unique(pair, return_inverse=True)[1] + 1, 2 * known
        seeds = seeds[np.argsort(ranks, kind="stable")]
    return _induce(text, smaller, seeds)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each position of ``text``, how many bytes its suffix has in common
    with the one before it in ``order``, counted up to ``depth``."""
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    common = np.zeros(len(text), np.int64)
    here, before = order[1:], order[:-1]
    for k in range(depth):
        same = (padded[here + k] == padded[before + k]) & (np.maximum(here, before) + k < len(text))
        here, before = here[same], before[same]
        common[here] += 1
    return common
