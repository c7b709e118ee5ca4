"""Joining phase time with batch-scheduler accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.plans.attribution import job_time_totals

RECORD_COLUMNS = ("job_id", "user_name", "project", "job_name", "nodes", "submit_time",
                  "start_time", "end_time", "state", "exit_code")


def latest_job_records(records: DataFrame) -> DataFrame:
    """One current record per job id, with cleaned user name and state.

    The record with the greatest submit time wins, then start time, end time
    and state (nulls lowest); the remaining columns only make the choice
    deterministic.  Chosen by a ``max`` over a struct, a partial aggregate,
    so a job with many records never gathers them in one task.
    """
    order = ("submit_time", "start_time", "end_time", "state",
             "user_name", "project", "job_name", "nodes", "exit_code")
    best = records.groupBy("job_id").agg(F.max(F.struct(*order)).alias("r"))
    return best.select(
        "job_id",
        F.lower(F.trim(F.col("r.user_name"))).alias("user_name"),
        F.col("r.project").alias("project"),
        F.col("r.job_name").alias("job_name"),
        F.col("r.nodes").alias("nodes"),
        F.col("r.submit_time").alias("submit_time"),
        F.col("r.start_time").alias("start_time"),
        F.col("r.end_time").alias("end_time"),
        F.upper(F.col("r.state")).alias("state"),
        F.col("r.exit_code").alias("exit_code"),
    )


def user_io_time(phases: DataFrame, records: DataFrame) -> DataFrame:
    """Total phase time per submitting user; job tokens without a scheduler
    record go to user null.  A token matches a job id when it is that number's
    decimal text."""
    users = latest_job_records(records).select(F.col("job_id").cast("string").alias("job"), "user_name")
    totals = job_time_totals(phases).select("job", "total")
    return totals.join(users, on="job", how="left").groupBy("user_name").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("total").alias("total"))
