"""Hourly pattern time from a stream of phases. Rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa

from phasewise.functions.timecut import MS_PER_HOUR
from phasewise.schema import PHASES
from phasewise.streaming import jobs, sources
from tests.conftest import assert_same_rows


def test_late_rows_close_hours_but_do_not_count(spark, scratch_dir):
    day = datetime(2026, 3, 2)
    start = int((day - datetime(1970, 1, 1)).total_seconds()) * 1000
    landing, out = f"{scratch_dir}/phases", f"{scratch_dir}/out"

    def arrive(rows):
        phases = [("t", s, e, float(e - s), patterns, len(patterns), [], 0, [], 0, at) for s, e, patterns, at in rows]
        spark.createDataFrame(phases, PHASES).coalesce(1).write.mode("append").parquet(landing)
        query = jobs.start_hourly_pattern_time(sources.phase_stream(spark, landing), out, f"{scratch_dir}/checkpoint")
        query.awaitTermination()

    # 500 phases of 10 ms with two patterns each, and one that reaches into the next hour.
    own = [(start + 10 * i, start + 10 * i + 10, ["1", "2"], day) for i in range(500)]
    arrive([*own, (start + MS_PER_HOUR - 5, start + MS_PER_HOUR + 7, ["2"], day)])
    late = day + timedelta(days=3)
    arrive([(start + 100 * MS_PER_HOUR, start + 100 * MS_PER_HOUR + 1, ["1"], late), (start, start + 9, ["1"], late)])
    found = spark.read.parquet(out).select("hour", "pattern", "active_ms").collect()
    assert_same_rows(found, [(day, "1", 5000), (day, "2", 5005), (day + timedelta(hours=1), "2", 7)])


def test_a_task_passes_on_one_row_per_hour_and_pattern():
    columns = {"hour_ms": [0, 0, 0, 0], "pattern": ["1", "1", "2", "1"], "in_time": [True, True, True, False],
               "overlap": [3, 4, 5, 6], "ingested": [10, 30, 20, 40]}
    batch = pa.RecordBatch.from_pydict(columns)
    rows = [tuple(row.values()) for out in jobs._summed_pieces(iter([batch, batch])) for row in out.to_pylist()]
    assert sorted(rows) == [(0, "1", False, 12, 40), (0, "1", True, 14, 30), (0, "2", True, 10, 20)]
