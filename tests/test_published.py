"""Published reports: lasting names, one step from run to run, and the same
lines as the single analyses give. Trace lines are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from phasewise import catalog
from phasewise.schema import TRACE_LINES
from phasewise.sinks.published import publish_reports, read_reports
from tests.conftest import assert_same_rows, data_dir


def _lines(spark, rows):
    return spark.createDataFrame(rows, "report string, line_no int, text string")


def test_readers_find_one_whole_run(spark, scratch_dir):
    first = [("a", 1, "x;y"), ("a", 2, "1;2"), ("old", 1, "gone soon"), ("idle", 1, "é")]
    publish_reports(_lines(spark, first), scratch_dir)
    opened = read_reports(spark, scratch_dir)
    second = [("a", 1, "x;y"), ("a", 2, "3;4"), ("a", 3, ""), ("a", 4, "end")]
    publish_reports(_lines(spark, second), scratch_dir)
    assert_same_rows(opened.collect(), first)  # what was opened before stays whole
    assert_same_rows(read_reports(spark, scratch_dir).collect(), second)
    assert_same_rows(read_reports(spark, scratch_dir, "old").collect(), [])


def test_a_failed_run_publishes_nothing(spark, scratch_dir):
    publish_reports(_lines(spark, [("a", 1, "good")]), scratch_dir)
    broken = _lines(spark, [("a", 1, "bad")]).withColumn("text", F.raise_error(F.lit("broken")).cast("string"))
    try:
        publish_reports(broken, scratch_dir)
    except Exception as error:
        assert "broken" in str(error)
    assert_same_rows(read_reports(spark, scratch_dir).collect(), [("a", 1, "good")])


def expected_lines(rows):
    """Every report of ``(duration, patterns, jobs)`` rows, worked out by hand."""
    out = {}

    def profile(name, values, comma=False):
        if not values:
            return
        v, n = sorted(map(float, values)), len(values)
        low, width = v[0], v[-1] - v[0]
        edges = [low + b * width / 5 for b in range(5)] if width else [low]
        counts = [0] * len(edges)
        for x in v:
            counts[min(int((x - low) / width * 5), 4) if width else 0] += 1
        stats = [v[0], v[-1], sum(v) / n, *(v[int(n * p)] for p in (0.5, 0.25, 0.75))]
        fields = ["minimum", "maximum", "moyenne", "médiane", "premier quadrants", "troisième quadrants"]
        labels = [f"hist T{i}" for i in range(1, len(edges) + 1)]
        out[name] = [";".join(fields + labels), ";".join([*map(str, stats), *(f"{e},{c}" for e, c in zip(edges, counts))])]
        if comma:
            out[f"comma_{name}"] = [", ".join(fields) + "," + ",".join(labels),
                                    ",".join([*map(str, stats), *(f" [{e},{c}]" for e, c in zip(edges, counts))])]

    active = [r for r in rows if r[1]]
    profile("active", [r[0] for r in active], True)
    profile("idle", [r[0] for r in rows if not r[1]], True)
    profile("pattern_count", [len(r[1]) for r in active])
    profile("job_count", [len(r[2]) for r in active])
    solo = {p: [r[0] for r in active if r[1] == [p]] for p in "1237"}
    for pattern, values in solo.items():
        profile(f"solo_{pattern}", values, True)

    def listed(name, header, pairs):
        out[name] = [header, *(f"{k};{float(v)}" for k, v in pairs)]

    jobs, overall = ({k: float(sum(r[0] for r in of if k in r[i])) for k in keys if any(k in r[i] for r in of)}
                     for i, of, keys in ((2, rows, ("10", "20", "30")), (1, active, "1237")))
    profile("job_time", list(jobs.values()))
    first = lambda totals: sorted(totals.items(), key=lambda t: (-t[1], t[0]))
    listed("top_jobs", "job;total", first(jobs))
    alone = {p: float(sum(v)) for p, v in solo.items() if v}
    for name, totals in (("solo", alone), ("overall", overall)):
        listed(f"top_{name}_patterns", "pattern;total", first(totals))
        listed(f"{name}_pattern_share", "pattern;percent", [(p, 100 * t / sum(totals.values())) for p, t in sorted(totals.items())])
    out["total_idle_time"] = ["total_idle", str(float(sum(r[0] for r in rows if not r[1])))]
    return [(name, i, text) for name, lines in out.items() for i, text in enumerate(lines, 1)]


def test_latest_deliveries_replace_the_earliest(spark, monkeypatch):
    rnd = random.Random(3)
    lines, latest = [], []
    for version, patterns in enumerate((["1", "2", "7"], ["1", "2", "3"])):  # 7 is in the first delivery only
        for n in range(1, 65):
            own, jobs, duration = rnd.sample(patterns, rnd.randrange(3)), rnd.sample(["10", "20", "30"], rnd.randrange(3)), rnd.randrange(32)
            text = f"{n};{n + 5};{duration};{','.join(own)};{len(own)};{','.join(jobs)};{len(jobs)};;0"
            bad = rnd.choice([None] * 9 + ["start;end", "bad line"])
            lines.append(("f", datetime(2026, 3, 2) + timedelta(days=version), n, bad or text))
            if version and not bad:
                latest.append((duration, own, jobs))
    table = spark.createDataFrame(lines, TRACE_LINES)
    monkeypatch.setattr(catalog.tables, "read_trace_lines", lambda *_: table)
    got = catalog.published_trace_reports(spark, "").collect()
    assert_same_rows(got, expected_lines(latest))
    assert {"solo_3", "comma_solo_3"} <= {r.report for r in got} and not any(r.report.endswith("_7") for r in got)


def test_time_ranges_are_written_anew_each_time(spark):
    first = catalog.pattern_time_range_report(spark, data_dir("sf0.001")).collect()
    assert_same_rows(catalog.pattern_time_range_report(spark, data_dir("sf0.001")).collect(), first)
