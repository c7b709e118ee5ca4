"""Phases compared with others that hold the same access patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.functions.tokens import token_set
from phasewise.operators import filters
from phasewise.operators.ranking import exact_quantiles


def _finite(value: str) -> Column:
    return F.abs(F.col(value)) < F.lit(float("inf"))  # NaN is greater than any number


def slow_phases(phases: DataFrame, factor: float = 3.0) -> DataFrame:
    """Active phases that took unusually long for the patterns they hold.

    A phase is slow if its duration exceeds the third quartile of the phases
    with the same set of patterns by more than ``factor`` times the distance
    between the quartiles. Each slow phase is returned as stored, repeats
    included, with that limit and the set's median. Phases without a finite
    duration or a pattern are left out.
    """
    rows = filters.active_phases(phases).where(_finite("duration")).withColumn("__set", token_set("patterns")) \
        .where(F.size("__set") > 0)
    at = {name: F.max(F.when(F.col("p") == p, F.col("value"))) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    limits = exact_quantiles(rows, "duration", (0.25, 0.5, 0.75), "__set").groupBy("__set").agg(
        *(c.alias(name) for name, c in at.items())).select(
        "__set", F.col("median").alias("usual_duration"),
        (F.col("q3") + F.lit(float(factor)) * (F.col("q3") - F.col("q1"))).alias("duration_limit"))
    return rows.join(limits, "__set").where("duration > duration_limit").select(
        "trace_id", "start_time", "end_time", "duration", "patterns", "usual_duration", "duration_limit")


def job_slowdown(phases: DataFrame) -> DataFrame:
    """How much longer phases last with a job than without it, given the same
    patterns: ``job, phases, observed, expected, slowdown``.

    Each phase that lists the job is expected to last as long as the mean of
    those with the same set of patterns that don't list it; phases without such
    a counterpart are left out. That mean follows from the totals of the set and
    of the job within it, so phases are never compared one by one.
    """
    none = F.array().cast("array<string>")
    rows = filters.active_phases(phases).where(_finite("duration") & (F.col("duration") > 0)).select(
        token_set("patterns").alias("set"), "duration",
        F.when(F.col("njobs") != 0, token_set("jobs")).otherwise(none).alias("jobs")).where(F.size("set") > 0)
    sets = rows.groupBy("set").agg(F.count(F.lit(1)).alias("set_phases"), F.sum("duration").alias("set_time"))
    jobs = rows.select("set", "duration", F.explode("jobs").alias("job")).groupBy("set", "job").agg(
        F.count(F.lit(1)).alias("phases"), F.sum("duration").alias("time"))
    others = F.col("set_phases") - F.col("phases")
    return jobs.join(sets, "set").where(others > 0) \
        .withColumn("expected", F.col("phases") * (F.col("set_time") - F.col("time")) / others).groupBy("job").agg(
        F.sum("phases").alias("phases"), F.sum("time").alias("observed"), F.sum("expected").alias("expected")) \
        .withColumn("slowdown", F.col("observed") / F.col("expected"))
