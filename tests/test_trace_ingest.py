"""Delivered text spread over batches, out of order and again, and hourly
stream time from several files. The trace lines are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from phasewise.operators.sketches import approx_quantiles
from phasewise.plans.attribution import approx_distinct_jobs_by_day
from phasewise.sinks.text import write_lines_by_key
from phasewise.streaming import jobs

SCHEMA = "trace_file string, delivered_at timestamp, line_no long, line string"
OLD, NEW = datetime(2026, 3, 2, tzinfo=timezone.utc), datetime(2026, 3, 3, tzinfo=timezone.utc)


def line(start, end=""):
    return f"{start};{start + 5};5;1;1;7;1;2026-03-02;1{end}"


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_hourly_time_counts_every_file_of_a_load(spark, scratch_dir, zone):
    hour = 1_772_409_600_000  # 2026-03-02 00:00 UTC
    schema = ("trace_id string, start_time long, end_time long, duration double, patterns array<string>, npatterns int, "
              "jobs array<string>, njobs int, days array<string>, ndays int, ingested_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = lambda start, at: ("t", start, start + 1000, 1000.0, ["3"], 1, [], 0, [], 0, at)
        for i in range(5):
            spark.createDataFrame([row(hour + 5000 * i, OLD)], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        for day in (10, 11):  # later loads close the hour
            late = datetime(2026, 3, day, tzinfo=timezone.utc)
            spark.createDataFrame([row(hour + 10**10, late)], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
        jobs.start_hourly_pattern_time(stream, f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
        got = spark.read.parquet(f"{scratch_dir}/out").select(F.unix_millis("hour"), "pattern", "active_ms").collect()
        assert [tuple(r) for r in got] == [(hour, "3", 5000)]
        phases = spark.createDataFrame([("t", hour + 1, 0, 1.0, [], 0, ["7"], 1, [], 0, OLD)], schema)
        assert str(approx_distinct_jobs_by_day(phases).first().day) == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("n", [7, 8, 40, 101])
def test_approximate_quantiles_of_few_values_are_exact(spark, n):
    got = approx_quantiles(spark.range(n), "id", [0.25, 0.5, 0.75]).collect()
    assert [r.value for r in got] == [float(int(n * p)) for p in (0.25, 0.5, 0.75)]


def test_reports_of_vanished_keys_go(spark, scratch_dir):
    for keys in ([1, 2], [2]):
        rows = spark.createDataFrame([(k, 1, f"report {k}") for k in keys], "pattern int, line_no int, text string")
        write_lines_by_key(rows, "pattern", f"{scratch_dir}/reports")
    assert [r.value for r in spark.read.text(f"{scratch_dir}/reports").collect()] == ["report 2"]
