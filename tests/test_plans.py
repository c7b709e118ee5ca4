"""Physical plans: no Python in batch analyses, pruned scans, partial aggregation."""

from __future__ import annotations

import re

import pytest

from phasewise import catalog
from tests.conftest import data_dir

BATCH = ["top_jobs", "active_duration_distribution", "solo_pattern_duration_distribution",
         "duration_ordinal_rank", "trace_gaps", "job_pattern_time", "pattern_pair_time", "user_io_time",
         "per_trace_top_jobs", "hourly_pattern_time"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plans(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_jobs_prunes_columns_and_aggregates_partially(spark):
    df = catalog.top_jobs(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert plan.count("HashAggregate") >= 2
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<duration:double,jobs:array<string>,njobs:int>" in scan
    assert "PushedFilters" in scan and "njobs" in scan.split("PushedFilters")[1]


def test_quiet_windows_come_to_the_phases(spark):
    """Windows are few; the phases within them are found without moving job lists."""
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        plan = _plan(catalog.maintenance_windows(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    joins = [line for line in plan.splitlines() if "Join" in line and "start_time" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_profiles_by_group_share_one_shuffle_by_range(spark):
    df = catalog.job_phase_duration_distribution(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df).split("Initial Plan")[0]
    assert len(re.findall(r"[+:]- Exchange hashpartitioning\(job#\d+, __rid#", plan)) == 1
