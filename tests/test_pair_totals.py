"""Time per job, pattern and pair over a few phases worked out by hand."""

from __future__ import annotations

import pytest

from phasewise.plans import attribution

PHASES = [  # duration, patterns, jobs; made up for the test
    (10.0, ["1", "2"], ["7"]),
    (5.0, ["2"], ["7", "8"]),
    (100.0, [], ["8"]),
    (None, ["1"], ["8"]),
]


@pytest.fixture(scope="module")
def phases(spark):
    rows = [(d, p, len(p), j, len(j)) for d, p, j in PHASES]
    return spark.createDataFrame(
        rows, "duration double, patterns array<string>, npatterns int, jobs array<string>, njobs int")


def test_job_pattern_time(phases):
    found = attribution.job_pattern_time(phases)
    totals = {(r["job"], r["pattern"]): r["total"] for r in found.collect() if r["total"]}
    assert totals == {("7", "1"): 10.0, ("7", "2"): 15.0, ("8", "2"): 5.0}


def test_pattern_pair_time(phases):
    found = attribution.pattern_pair_time(phases).collect()
    assert [(*r[:2], r["total"]) for r in found] == [("1", "2", 10.0)]
