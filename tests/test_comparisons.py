"""Slow phases, slowdown by job, the bill of projects, the phases of the whole file
system and quiet windows against brute force. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from phasewise.plans import billing, comparisons, load, whole_system
from phasewise.schema import JOB_RECORDS, PHASES
from tests.conftest import assert_same_rows

EPOCH = datetime(1970, 1, 1)


def drawn_phases(seed: int, n: int = 150) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for i in range(n):
        start = draw.randrange(-40, 400)
        patterns = draw.choice([["1"], ["1", "2"], ["2", "1", "2"], ["10", None], [], None, [None]])
        jobs = draw.choice([["7"], ["7", "8"], ["8", "8", "9"], ["07", None], [], None, ["-1"]])
        duration = draw.choice([1.0, 2.0, 3.0, 5.0, 90.0, 0.0, -4.0, None, float("nan"), float("inf")])
        rows.append((draw.choice("ab"), start, start + draw.choice([0, 1, 4, 9, 30, -3]), duration, patterns, draw.choice([0, 1, 2]),
                     jobs, draw.choice([0, 1, 2]), [], 0, EPOCH + timedelta(seconds=i)))
    return rows + rows[:20]


def tokens(values) -> tuple[str, ...]:
    return tuple(sorted({v for v in values or () if v is not None}))


def finite(value) -> bool:
    return value is not None and abs(value) < float("inf")


@pytest.fixture(params=[1, 2])
def rows(request):
    return drawn_phases(request.param)


def test_slow_phases(spark, rows):
    sets = defaultdict(list)
    for r in rows:
        if r[5] and finite(r[3]) and tokens(r[4]):
            sets[tokens(r[4])].append(r)
    want = []
    for own in sets.values():
        values = sorted(r[3] for r in own)
        q1, median, q3 = (values[int(len(values) * p)] for p in (0.25, 0.5, 0.75))
        want += [(*r[:5], median, q3 + (q3 - q1)) for r in own if r[3] > q3 + (q3 - q1)]
    assert want
    assert_same_rows(comparisons.slow_phases(spark.createDataFrame(rows, PHASES), factor=1).collect(), want)


def test_job_slowdown(spark, rows):
    used = [(tokens(r[4]), tokens(r[6]) if r[7] else (), r[3]) for r in rows if r[5] and finite(r[3]) and r[3] > 0 and tokens(r[4])]
    want = []
    for job in sorted({j for _, jobs, _ in used for j in jobs}):
        pairs = []
        for patterns, jobs, duration in used:
            others = [d for p, j, d in used if p == patterns and job not in j]
            if job in jobs and others:
                pairs.append((duration, sum(others) / len(others)))
        if pairs:
            observed, expected = map(sum, zip(*pairs))
            want.append((job, len(pairs), observed, expected, observed / expected))
    assert want
    assert_same_rows(comparisons.job_slowdown(spark.createDataFrame(rows, PHASES)).collect(), want)


def test_bill_adds_up(spark, rows):
    at = EPOCH + timedelta(days=1)
    records = [(7, " Ann ", "p1", "x", 1, EPOCH, None, None, "FAILED", None), (7, "BOB", "p2", "x", 1, at, None, None, "RUNNING", None),
               (8, "bob", None, "x", 1, at, None, None, "RUNNING", None)]
    payers = {"7": ("p2", "bob"), "8": (None, "bob")}
    bill = defaultdict(lambda: [set(), 0.0])
    used = {repr(r): r for r in rows if r[7] and finite(r[3]) and r[3] > 0 and tokens(r[6])}.values()
    for r in used:
        for job in tokens(r[6]):
            project, user = payers.get(job, (None, None))
            for key in (("user", project, user), ("project", project, None), ("all", None, None)):
                bill[key][0].add(job)
                bill[key][1] += r[3] / len(tokens(r[6]))
    total = sum(r[3] for r in used)
    want = [(*key, len(jobs), charged, charged * 100 / total) for key, (jobs, charged) in bill.items()]
    records = spark.createDataFrame(records, JOB_RECORDS)
    assert_same_rows(billing.project_io_bill(spark.createDataFrame(rows, PHASES), records).collect(), want)
    assert [tuple(r) for r in billing.project_io_bill(spark.createDataFrame([], PHASES), records).collect()] == [
        ("all", None, None, 0, 0.0, None)]


@pytest.mark.parametrize("chunk", [10, 64])
def test_file_system_phases(spark, rows, chunk):
    rows = rows[::4] + [("a", 900, 931, 1.0, ["3"], 1, None, 0, [], 0, EPOCH)]  # after long idle time
    used = [r for r in rows if r[5] and r[2] > r[1] and tokens(r[4])]
    want = []
    for t in range(min(r[1] for r in used), max(r[2] for r in used)):
        active = sorted({p for r in used if r[1] <= t < r[2] for p in tokens(r[4])})
        if want and want[-1][2] == active:
            want[-1][1] = t + 1
        else:
            want.append([t, t + 1, active])
    got = whole_system.file_system_phases(spark.createDataFrame(rows, PHASES), chunk)
    assert_same_rows(got.collect(), [(s, e, float(e - s), p, len(p)) for s, e, p in want])


@pytest.mark.parametrize("length, n", [(10, 40), (37, 12), (2000, 5)])
def test_maintenance_windows(spark, rows, length, n):
    midnight = 20_000 * 86_400_000
    rows = [(r[0], r[1] + midnight - 150, r[2] + midnight - 150, *r[3:]) for r in rows[:n]]  # on both sides of midnight
    used = [r for r in rows if r[5] and r[2] > r[1]]
    busy = {(r[0], t) for r in used for t in range(r[1], r[2])}
    best = {}
    for start in range(min(r[1] for r in used), max(r[2] for r in used) - length + 1):
        own = sum(start <= t < start + length for _, t in busy)
        day = start // 86_400_000
        if day not in best or own < best[day][1]:
            best[day] = (start, own)
    want = [(date(1970, 1, 1) + timedelta(days=day), start, own,
             len({j for r in used if r[7] and r[1] < start + length and r[2] > start for j in tokens(r[6])}))
            for day, (start, own) in best.items()]
    assert len(want) == (2 if length < 2000 else 0)
    assert_same_rows(load.maintenance_windows(spark.createDataFrame(rows, PHASES), length / 3_600_000, 64).collect(), want)


def test_no_phases(spark):
    none = spark.createDataFrame([], PHASES)
    for job in (comparisons.slow_phases, comparisons.job_slowdown, whole_system.file_system_phases, load.maintenance_windows):
        assert job(none).collect() == []
