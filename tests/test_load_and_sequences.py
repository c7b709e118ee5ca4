"""Load curves, job runs, pattern sequences and redeliveries against brute
force that looks at every millisecond, phase or line. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from phasewise.operators import sweep
from phasewise.plans import load, sequences
from phasewise.schema import JOB_RECORDS, PHASES
from tests.conftest import assert_same_rows

HOUR = 3_600_000
EPOCH = datetime(1970, 1, 1)


def phase(trace, start, end, patterns=("1",), jobs=(), ingested=0, npatterns=None, njobs=None):
    patterns, jobs = (None if x is None else list(x) for x in (patterns, jobs))
    return (trace, start, end, float(end - start), patterns, len(patterns or ()) if npatterns is None else npatterns,
            jobs, len(jobs or ()) if njobs is None else njobs, [], 0, EPOCH + timedelta(seconds=ingested))


@pytest.mark.parametrize("length", [7, 60])
def test_covered_time(spark, length):
    rnd = random.Random(length)
    ranges = [(k, s, s + rnd.choice([0, 1, 3, 8, 40, -2])) for k in "ab" for s in (rnd.randrange(-50, 300) for _ in range(60))]
    covered = {k: {t for own, s, e in ranges if own == k for t in range(s, e)} for k in "abc"}
    df = spark.createDataFrame(ranges, "key string, start long, end long").repartition(3)
    parts = sweep.new_parts(df, ["key"], length).collect()
    assert Counter((r.key, t) for r in parts for t in range(r.start, r.end)) == Counter((k, t) for k in covered for t in covered[k])
    assert all(r.start // length == (r.end - 1) // length == r.period for r in parts)
    points = [(k, t, str(t)) for k in "abc" for t in (*range(-60, 360, 11), 10**12)] + [(None, 5, "x")]
    got = sweep.covered_before(df, spark.createDataFrame(points, "key string, time long, name string"), ["key"], length).collect()
    assert_same_rows(got, [(k, t, n, sum(x < t for x in covered.get(k, ()))) for k, t, n in points])


def test_touching_ranges_make_one_part(spark):
    ranges = [("a", 0, 3), ("a", 3, 5), ("a", 5, 12), ("a", 4, 5), ("a", 14, 15), ("a", 14, 15), ("a", 16, 16),
              (None, 1, 2), (None, 2, 4), (None, None, 4), (None, 8, 7)]
    df = spark.createDataFrame(ranges, "key string, start long, end long")
    want = [("a", 0, 0, 10), ("a", 1, 10, 12), ("a", 1, 14, 15), (None, 0, 1, 4)]
    assert_same_rows(sweep.new_parts(df, ["key"], 10).collect(), want)
    assert sweep.new_parts(df.limit(0), ["key"], 10).collect() == []


def test_hourly_load_counts_every_millisecond(spark, monkeypatch):
    rnd = random.Random(2)
    first = 400_000 * HOUR
    rows = []
    for _ in range(40):  # close to hour bounds, some over several hours
        start = first + rnd.randrange(4) * HOUR + rnd.choice([0, HOUR - 3, HOUR - 1, 5, 9])
        rows.append(phase(rnd.choice("abcde"), start, start + rnd.choice([1, 2, 4, 7, 2 * HOUR + 1, -5, 0]), npatterns=rnd.choice([1, 1, 1, 0])))
    rows += rows[:5] + [phase("f", first + 8 * HOUR, first + 8 * HOUR + 2)]
    busy = defaultdict(set)
    edges = sorted({t for r in rows for t in (r[1], r[2])} | {first + h * HOUR for h in range(12)})
    for trace, start, end, *_, in (r for r in rows if r[5] != 0):
        for a, b in zip(edges, edges[1:]):
            if start <= a < end:
                busy[a, b].add(trace)
    want = []
    for hour in sorted({a // HOUR for a, _ in busy}):
        own = [(a, b, traces) for (a, b), traces in busy.items() if a // HOUR == hour]
        peak = max(len(t) for *_, t in own)
        want.append((EPOCH + timedelta(hours=hour), len(set.union(*(t for *_, t in own))), peak, min(a for a, _, t in own if len(t) == peak),
                     sum((b - a) * len(t) for a, b, t in own) / HOUR))
    assert_same_rows(load.hourly_trace_load(spark.createDataFrame(rows, PHASES).repartition(4)).collect(), want)


def test_job_runs(spark):
    rnd = random.Random(6)
    first = 1_700_000_000_000
    rows = [phase(rnd.choice("abc"), s := first + rnd.randrange(0, 5 * HOUR, 997), s + rnd.choice([0, 500, 90_000, HOUR, 3 * HOUR, -7]),
                  patterns=rnd.choice([(), ("1",)]), jobs=[rnd.choice(["1", "2", "3", "01", None]) for _ in range(rnd.randrange(4))])
            for _ in range(120)]
    rows += rows[:9] + [phase("a", first, first + 9 * HOUR, jobs=["4"], njobs=0), phase("a", first, first + 5, jobs=None, njobs=2)]

    def at(ms):
        return None if ms is None else EPOCH + timedelta(microseconds=round(ms * 1000))

    runs = [(1, first, first + HOUR), (1, first + 2 * HOUR, None), (1, first + 1000.25, first + 4 * HOUR + 0.5), (1, first, first + HOUR),
            (2, first - 9 * HOUR, first + 99 * HOUR), (2, first + HOUR, first + HOUR), (3, first + HOUR, first), (3, None, first),
            (4, first, first + HOUR), (5, first, None)]
    records = spark.createDataFrame([(j, "u", None, "n", 1, at(first), at(s), at(e), "DONE", 0) for j, s, e in runs], JOB_RECORDS)
    want = []
    for job, start, end in sorted({r for r in runs if r[1] is not None}, key=str):
        reached, seconds = start, 0.0
        for s, e in sorted((r[1], r[2]) for r in rows if r[7] and str(job) in (r[6] or [])):
            e = e if end is None else min(e, end)
            seconds += max(0, e - max(s, reached)) / 1000
            reached = max(reached, e)
        want.append((job, at(start), at(end), seconds, seconds * 1000 / (end - start) if end is not None and end > start else None))
    assert 0 < want[0][3] < 3600
    assert_same_rows(load.job_run_io_time(spark.createDataFrame(rows, PHASES).repartition(3), records).collect(), want)


@pytest.mark.parametrize("chunk", [10, 10_000])
def test_transitions(spark, chunk):
    rnd = random.Random(chunk)
    rows = [phase(rnd.choice("ab"), s := rnd.randrange(-40, 200), s + rnd.randrange(3), ingested=rnd.randrange(2),
                  patterns=rnd.choice([("1",), ("10", "2"), ("2", "10", "2"), ("2", None), (None,), None, (), ("3",)]),
                  npatterns=rnd.choice([1, 1, 1, 0])) for _ in range(150)]
    rows += rows[:30] + [phase("c", 0, 1)]
    want: Counter = Counter()
    for trace in "abc":
        own = {repr(r): r for r in rows if r[0] == trace and r[5] != 0 and any(p is not None for p in r[4] or ())}.values()
        order = sorted((r[1], r[2], ",".join(sorted({p for p in r[4] if p is not None}))) for r in own)
        want.update((a[2], b[2]) for a, b in zip(order, order[1:]))
    got = sequences.pattern_transition_counts(spark.createDataFrame(rows, PHASES).repartition(3), chunk)
    assert_same_rows(got.collect(), [(*k, n) for k, n in want.items()])
