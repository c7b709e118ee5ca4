"""Interval merging, gaps and period cuts against brute force, with chunk
sizes small enough that merged ranges cross many chunks."""

from __future__ import annotations

import random

import pytest

from phasewise.operators.intervals import cut_by_period, gaps_between, merge_ranges


def brute_merge(intervals):
    out = {}
    for key in {k for k, _, _ in intervals}:
        spans = sorted((s, e) for k, s, e in intervals if k == key)
        merged = []
        for s, e in spans:
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
                merged[-1][2] += 1
            else:
                merged.append([s, e, 1])
        out[key] = [tuple(m) for m in merged]
    return out


def _intervals(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        k = rnd.choice(["a", "b", "c"])
        s = rnd.randrange(0, 2000)
        length = rnd.choice([0, 0, 1, 3, 10, 50, 400])
        rows.append((k, s, s + length))
    rows.append(("a", 100, 110))
    rows.append(("a", 110, 120))  # touching ranges merge
    return rows


@pytest.mark.parametrize("seed", [3, 4, 5])
@pytest.mark.parametrize("chunk", [7, 64, 10_000])
def test_merge_ranges(spark, seed, chunk):
    rows = _intervals(seed)
    df = spark.createDataFrame(rows, "k string, s long, e long").repartition(4)
    got = {}
    for r in merge_ranges(df, "k", "s", "e", chunk_ms=chunk).collect():
        got.setdefault(r.k, []).append((r.range_start, r.range_end, r.members))
    assert {k: sorted(v) for k, v in got.items()} == brute_merge(rows)


@pytest.mark.parametrize("chunk", [5, 1000])
def test_gaps(spark, chunk):
    rows = _intervals(9, 120)
    df = spark.createDataFrame(rows, "k string, s long, e long")
    merged = merge_ranges(df, "k", "s", "e", chunk_ms=chunk)
    got = sorted((r.k, r.gap_start, r.gap_end, r.gap_ms) for r in gaps_between(merged, "k", chunk_ms=chunk).collect())
    want = []
    for k, spans in brute_merge(rows).items():
        for (s1, e1, _), (s2, _, _) in zip(spans, spans[1:]):
            want.append((k, e1, s2, s2 - e1))
    assert got == sorted(want)


def test_cut_by_period(spark):
    df = spark.createDataFrame([(5, 25), (10, 10), (20, 21), (-7, 3)], "s long, e long")
    got = sorted((r.period, r.overlap) for r in cut_by_period(df, "s", "e", 10).collect())
    assert got == [(-1, 7), (0, 3), (0, 5), (1, 10), (2, 1), (2, 5)]
