"""Association rules against all subsets of all phases. Phases are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from phasewise.plans.associations import pattern_association_rules
from tests.conftest import assert_same_rows

SCHEMA = "patterns array<string>, npatterns int"


def brute_force(rows, support, confidence):
    held = [frozenset(p for p in patterns or () if p is not None) for patterns, n in rows if n != 0]
    counts = Counter(frozenset(c) for s in held for k in range(1, len(s) + 1) for c in itertools.combinations(s, k))
    out = []
    for both, n in counts.items():
        for then in both if len(both) > 1 else ():
            own = counts[both - {then}]
            if Fraction(n, len(held)) >= Fraction(support) and Fraction(n, own) >= Fraction(confidence):
                out.append((",".join(sorted(both - {then})), then, n, n / own, n / own / (counts[frozenset([then])] / len(held))))
    return out


@pytest.mark.parametrize("support, confidence", [("0.01", "0.5"), ("0.1", "0.7"), ("0.05", "0.01")])
def test_rules(spark, support, confidence):
    rnd = random.Random(9)
    rows = []
    for _ in range(300):
        own = [p for p, chance in (("0", 0.7), ("1", 0.5), ("10", 0.4), ("2", 0.2), ("21", 0.05), (None, 0.1)) if rnd.random() < chance]
        rnd.shuffle(own)
        rows.append((rnd.choice([own, own, own, own + own[:1], None]), rnd.choice([1, 1, 1, 1, 0])))
    active = sum(n != 0 for _, n in rows)
    # Exactly at the limits: a tenth of 10 * n phases, and seven of ten with the set.
    rows += [(["30", "31"], 2)] * 7 + [(["30"], 1)] * 3 + [(None, 2)] * (-(active + 10) % 10)
    want = brute_force(rows, support, confidence)
    assert want
    got = pattern_association_rules(spark.createDataFrame(rows, SCHEMA).repartition(3), float(support), float(confidence))
    assert_same_rows(got.collect(), want)


def test_equality_counts(spark):
    rows = [(["1", "2"], 2)] * 7 + [(["1"], 1)] * 3 + [(None, 1)] * 690
    got = pattern_association_rules(spark.createDataFrame(rows, SCHEMA), 0.01, 0.7).collect()
    assert {(r.if_patterns, r.then_pattern, r.phases) for r in got} == {("1", "2", 7), ("2", "1", 7)}


def test_no_patterns(spark):
    assert pattern_association_rules(spark.createDataFrame([(None, 1), ([], 1)], SCHEMA)).collect() == []
    assert pattern_association_rules(spark.createDataFrame([], SCHEMA)).collect() == []


def test_phases_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(["1", "2"], 2)] * 70 + [(["1"], 1)] * 20 + [(None, 1)] * 10
    got = pattern_association_rules(spark.createDataFrame(rows, SCHEMA).mapInArrow(counted, SCHEMA)).collect()
    assert {(r.if_patterns, r.then_pattern, r.phases) for r in got} == {("1", "2", 70), ("2", "1", 70)}
    assert read.value == len(rows)
