"""Spreading a phase's duration to the tokens it lists.

Every token of a list receives the phase's *full* duration; a token listed
twice receives it twice.  This is how phase time is attributed to jobs and
access patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_members(df: DataFrame, list_col: str, key: str, measure: str = "duration",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``list_col`` with the row's ``measure`` (nulls kept)."""
    return df.select(*keep, F.explode(F.col(list_col)).alias(key), F.col(measure))


def job_duration_rows(phases: DataFrame) -> DataFrame:
    """(trace_id, start_time, job, duration) for each job token of phases with jobs."""
    return explode_members(phases.where(F.col("njobs") != 0), "jobs", "job",
                           keep=("trace_id", "start_time"))


def pattern_duration_rows(phases: DataFrame) -> DataFrame:
    """(trace_id, start_time, pattern, duration) for each pattern token of active phases."""
    return explode_members(phases.where(F.col("npatterns") != 0), "patterns", "pattern",
                           keep=("trace_id", "start_time"))
