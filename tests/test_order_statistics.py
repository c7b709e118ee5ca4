"""Exact order statistics and histograms against brute-force Python."""

from __future__ import annotations

import math
import random
import re

import pytest

from phasewise.operators import ranking
from phasewise.operators.distribution import distribution, histogram
from phasewise.operators.ranking import _with_ranges, exact_quantiles, ordinal_rank, value_at_rank, value_counts
from tests.conftest import assert_same_rows


def _values(seed, n, keys=3):
    rnd = random.Random(seed)
    pool = [rnd.choice([0.0, -3.5, 7.0, 1e6]) for _ in range(5)]
    rows = []
    for _ in range(n):
        k = f"k{rnd.randrange(keys)}"
        v = rnd.choice([rnd.uniform(-1e3, 1e7), float(rnd.randrange(100)), rnd.choice(pool), None])
        rows.append((k, v))
    rows.append(("solo", 42.0))  # a one-row group
    rows.append(("nulls", None))  # a group without values
    return rows


@pytest.fixture(scope="module", params=[1, 2])
def data(spark, request):
    rows = _values(request.param, 400)
    return rows, spark.createDataFrame(rows, "k string, v double").repartition(5)


PROBS = (0.0, 0.01, 0.25, 0.5, 0.7, 0.75, 0.99, 1.0)


def _groups(rows):
    out = {}
    for k, v in rows:
        if v is not None:
            out.setdefault(k, []).append(v)
    return {k: sorted(v) for k, v in out.items()}


def test_exact_quantiles_by_key(data):
    rows, df = data
    got = {(r.k, r.p): r.value for r in exact_quantiles(df, "v", PROBS, by="k").collect()}
    want = {}
    for k, vs in _groups(rows).items():
        n = len(vs)
        for p in PROBS:
            want[(k, p)] = vs[min(int(math.floor(n * p)), n - 1)]
    assert got == want


def test_value_at_rank(data):
    rows, df = data
    vs = sorted(v for _, v in rows if v is not None)
    ranks = [0, 1, 5, len(vs) - 1, len(vs), len(vs) + 10]
    got = {r.rank: r.value for r in value_at_rank(df, "v", ranks).collect()}
    assert got == {r: vs[r] for r in ranks if r < len(vs)}


def test_ordinal_rank(data):
    rows, df = data
    vs = sorted(v for _, v in rows if v is not None)
    got = sorted((r.rank, r.v) for r in ordinal_rank(df, "v").collect())
    assert got == list(enumerate(vs))


def _bucket(v, lo, hi, bins):
    return 0 if hi == lo else min(int(math.floor((v - lo) / (hi - lo) * bins)), bins - 1)


@pytest.mark.parametrize("bins", [1, 5, 22])
def test_histogram_by_key(data, bins):
    rows, df = data
    got = {(r.k, r.bucket): (r.lower, r.upper, r.n) for r in histogram(df, "v", bins, by="k").collect()}
    want = {}
    for k, vs in _groups(rows).items():
        lo, hi = vs[0], vs[-1]
        nb = 1 if hi == lo else bins
        counts = [0] * nb
        for v in vs:
            counts[_bucket(v, lo, hi, bins)] += 1
        for b in range(nb):
            lower = lo + b * (hi - lo) / bins
            upper = hi if (hi == lo or b == bins - 1) else lo + (b + 1) * (hi - lo) / bins
            want[(k, b)] = (lower, upper, counts[b])
    assert got == want
    for k, vs in _groups(rows).items():
        assert sum(n for (kk, _), (_, _, n) in got.items() if kk == k) == len(vs)


def test_distribution_invariants(data):
    rows, df = data
    for r in distribution(df, "v", 5, by="k").collect():
        assert r.min <= r.q1 <= r.median <= r.q3 <= r.max
        assert r.lower <= r.upper


def test_repartitioning_changes_nothing(spark, data):
    rows, df = data
    # Means of non-whole values depend on summation order in the last bits.
    def key(r):
        d = r.asDict()
        d["mean"] = float(f"{d['mean']:.12g}")
        return tuple(d.values())
    a = sorted(map(key, distribution(df, "v", 5, by="k").collect()))
    b = sorted(map(key, distribution(df.repartition(1), "v", 5, by="k").collect()))
    assert a == b


def test_edge_buckets(spark):
    df = spark.createDataFrame([(0.0,), (15.0,), (22.0,)], "v double")
    got = {r.bucket: r.n for r in histogram(df, "v", 22).collect() if r.n}
    assert got == {0: 1, 14: 1, 21: 1}


def test_constant_column_has_one_bucket(spark):
    df = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "v double")
    rows = distribution(df, "v", 5).collect()
    assert [(r.bucket, r.lower, r.upper, r.bucket_n) for r in rows] == [(0, 7.0, 7.0, 3)]


def test_bad_arguments(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    with pytest.raises(ValueError):
        distribution(df, "v", 0)
    with pytest.raises(ValueError):
        exact_quantiles(df, "v", [1.5])
    with pytest.raises(ValueError):
        value_at_rank(df, "v", [-1])


def test_clustered_large_values_spread_over_many_ranges(spark):
    base = 1_772_000_000_000
    df = spark.range(20_000).selectExpr(f"double({base} + id * 100000) AS v")
    per_range = _with_ranges(value_counts(df)).groupBy("__rid").count().agg({"count": "max", "__rid": "count"}).first()
    assert max(per_range) > 1000 and min(per_range) < 50
    assert [r.value for r in exact_quantiles(df, "v", [0.25, 1.0]).orderBy("p").collect()] == \
        [base + 5000 * 100000.0, base + 19_999 * 100000.0]


def test_quantiles_of_extreme_doubles(spark):
    values = [-1.7e308, -5e-324, 0.0, 5e-324, 1.0, 1.7e308]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r.value for r in value_at_rank(df, "v", range(6)).orderBy("rank").collect()] == values


def test_values_are_not_gathered_by_group(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LARGE_GROUP", 50)
    rows = [("large", 1e12 + i) for i in range(100)] + [("small", float(i)) for i in range(9)]
    found = ranking.exact_quantiles(spark.createDataFrame(rows, "k string, v double"), "v", [0.25, 0.5], by="k")
    assert_same_rows(found.collect(), [("large", 0.25, 1e12 + 25), ("large", 0.5, 1e12 + 50), ("small", 0.25, 2.0), ("small", 0.5, 4.0)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = re.findall(r"Join \w+, \((k#\d+ = k#\d+)\)(.*)", plan)
    assert joins and all("rightHint=(strategy=broadcast)" in hint for _, hint in joins)


def test_profile_of_a_group_in_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LARGE_GROUP", 50)
    rows = [("large", float(i * i)) for i in range(100)] + [("large", 0.0)] * 20 + [("small", 1.0), ("small", 3.0), ("small", 3.0)]
    rows += [(None, 5.0), ("large", None), ("empty", None), ("small", float("nan"))]
    found = distribution(spark.createDataFrame(rows, "k string, v double"), "v", 2, by="k").collect()
    mean = sum(i * i for i in range(100)) / 120
    assert_same_rows(found, [
        ("large", 120, 0.0, 9801.0, mean, 100.0, 1600.0, 4900.0, 0, 0.0, 4900.5, 91),
        ("large", 120, 0.0, 9801.0, mean, 100.0, 1600.0, 4900.0, 1, 4900.5, 9801.0, 29),
        ("small", 3, 1.0, 3.0, 7 / 3, 1.0, 3.0, 3.0, 0, 1.0, 2.0, 1),
        ("small", 3, 1.0, 3.0, 7 / 3, 1.0, 3.0, 3.0, 1, 2.0, 3.0, 2)])
