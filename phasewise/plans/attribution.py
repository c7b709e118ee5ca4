"""Attributing phase time to jobs and access patterns.

A phase's full stored duration is credited to every token of its job list
(phases with a non-zero stored job count, idle or not) or of its pattern
list (active phases).  A token listed twice is credited twice.  Totals are
then shared out, ranked and profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.tokens import first_token
from phasewise.operators import aggregates as agg
from phasewise.operators import filters
from phasewise.operators.distribution import distribution
from phasewise.operators.explode import explode_members
from phasewise.operators.sketches import approx_distinct_by, approx_quantiles

DEFAULT_JOB_TOTAL_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("duration").isNotNull())


# ---- jobs -----------------------------------------------------------------

def job_time_totals(phases: DataFrame) -> DataFrame:
    """Per job token: ``total`` phase time and ``phases`` credited tokens."""
    rows = explode_members(_timed(filters.phases_with_jobs(phases)), "jobs", "job")
    return agg.sum_by_key(rows, "job", count_name="phases")


def job_time_share(phases: DataFrame) -> DataFrame:
    """Per job: total and percentage of all job time."""
    return agg.share_of_total(job_time_totals(phases).select("job", "total"))


def job_time_distribution(phases: DataFrame, bins: int = 5) -> DataFrame:
    """One profile over the jobs' total phase times (one value per job)."""
    return distribution(job_time_totals(phases), "total", bins)


def top_jobs(phases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the most total phase time: rank, job, total."""
    return top_jobs_from_totals(job_time_totals(phases), k)


def top_jobs_from_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of already computed job totals."""
    return agg.top_k(totals.select("job", "total"), "job", k)


def per_trace_top_jobs(phases: DataFrame, k: int = 5) -> DataFrame:
    """Per trace, the ``k`` jobs with the most phase time on it."""
    rows = explode_members(_timed(filters.phases_with_jobs(phases)), "jobs", "job", keep=("trace_id",))
    totals = agg.sum_by_key(rows, ["trace_id", "job"])
    return agg.top_k_by_group(totals, "trace_id", "job", k)


def job_activity_span(phases: DataFrame) -> DataFrame:
    """Per job token: first start, last end, rows listing it, their time and traces.

    A token listed twice in one row counts that row once.
    """
    rows = filters.phases_with_jobs(phases).select(
        "trace_id", "start_time", "end_time", "duration",
        F.explode(F.array_distinct("jobs")).alias("job"))
    return rows.groupBy("job").agg(
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.count(F.lit(1)).alias("phases"),
        F.sum("duration").alias("total"),
        F.countDistinct("trace_id").alias("traces"),
    )


def job_phase_duration_distribution(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Per job, the profile of the durations of the phases listing it."""
    rows = explode_members(filters.phases_with_jobs(phases), "jobs", "job")
    return distribution(rows, "duration", bins, by="job")


def approx_job_time_quantiles(phases: DataFrame, probs: Sequence[float] = DEFAULT_JOB_TOTAL_PROBS) -> DataFrame:
    """Approximate quantiles of per-job total phase time within 1% of the job count."""
    return approx_quantiles(job_time_totals(phases), "total", probs)


def approx_distinct_jobs_by_day(phases: DataFrame) -> DataFrame:
    """Per UTC day of the phase start, an estimate of the distinct job tokens seen."""
    rows = filters.phases_with_jobs(phases).select(
        F.date_from_unix_date(F.floor(F.col("start_time") / 86_400_000).cast("int")).alias("day"), F.explode("jobs").alias("job"))
    return approx_distinct_by(rows, "day", "job", "distinct_jobs")


# ---- patterns -------------------------------------------------------------

def _solo_pattern_rows(phases: DataFrame) -> DataFrame:
    return filters.solo_phases(phases).select(first_token("patterns").alias("pattern"), "duration") \
        .where(F.col("pattern").isNotNull())


def solo_pattern_keys(phases: DataFrame) -> DataFrame:
    """The access patterns that ever occur alone in a phase."""
    return agg.distinct_keys(_solo_pattern_rows(phases), "pattern")


def solo_pattern_totals(phases: DataFrame) -> DataFrame:
    return agg.sum_by_key(_timed(_solo_pattern_rows(phases)), "pattern")


def overall_pattern_totals(phases: DataFrame) -> DataFrame:
    rows = explode_members(_timed(filters.active_phases(phases)), "patterns", "pattern")
    return agg.sum_by_key(rows, "pattern")


def concurrent_pattern_totals(phases: DataFrame) -> DataFrame:
    rows = explode_members(_timed(phases.where(F.col("npatterns") > 1)), "patterns", "pattern")
    return agg.sum_by_key(rows, "pattern")


def solo_pattern_share(phases: DataFrame) -> DataFrame:
    """Each pattern's percentage of the time spent in single-pattern phases."""
    return agg.share_of_total(solo_pattern_totals(phases))


def overall_pattern_share(phases: DataFrame) -> DataFrame:
    """Each pattern's percentage of pattern time over all active phases; a
    phase counts once per pattern token it holds."""
    return agg.share_of_total(overall_pattern_totals(phases))


def concurrent_pattern_share(phases: DataFrame) -> DataFrame:
    """Each pattern's percentage of pattern time over phases holding several patterns."""
    return agg.share_of_total(concurrent_pattern_totals(phases))


def top_solo_patterns(phases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patterns with the most single-pattern time, as raw totals."""
    return agg.top_k(solo_pattern_totals(phases), "pattern", k)


def top_overall_patterns(phases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patterns with the most overall pattern time, as raw totals."""
    return agg.top_k(overall_pattern_totals(phases), "pattern", k)


def overall_pattern_duration_distribution(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Per pattern, the profile of the durations of all active phases holding it."""
    rows = explode_members(filters.active_phases(phases), "patterns", "pattern")
    return distribution(rows, "duration", bins, by="pattern")


def operation_time_share(phases: DataFrame, access_patterns: DataFrame) -> DataFrame:
    """Share of overall pattern time per kind of operation.

    Pattern totals are reduced to one row per pattern before the lookup, so
    the join is between two pattern-sized tables.
    """
    kinds = access_patterns.select(F.col("pattern_id").alias("pattern"), "operation")
    totals = overall_pattern_totals(phases).join(kinds, on="pattern", how="left")
    by_kind = totals.groupBy("operation").agg(F.sum("total").alias("total"))
    return agg.share_of_total(by_kind)


def job_pattern_time(phases: DataFrame) -> DataFrame:
    """Time each job spends under each pattern: every (job token, pattern token)
    pair of a phase gets its full duration. Pairs are summed before the shuffle."""
    rows = _timed(phases.where((F.col("npatterns") != 0) & (F.col("njobs") != 0)))
    return rows.select(F.explode("jobs").alias("job"), "patterns", "duration") \
        .select("job", F.explode("patterns").alias("pattern"), "duration") \
        .groupBy("job", "pattern").agg(F.sum("duration").alias("total"), F.count(F.lit(1)).alias("phases"))


def pattern_pair_time(phases: DataFrame) -> DataFrame:
    """For each unordered pair of distinct patterns seen together in an active
    phase: phases and total duration, with ``pattern_a < pattern_b``. A phase
    lists at most the few known patterns, so it makes few pairs."""
    rows = _timed(filters.active_phases(phases)).select(F.array_distinct("patterns").alias("p"), "duration")
    return rows.select(F.explode("p").alias("pattern_a"), "p", "duration") \
        .select("pattern_a", F.explode("p").alias("pattern_b"), "duration").where("pattern_a < pattern_b") \
        .groupBy("pattern_a", "pattern_b").agg(F.count(F.lit(1)).alias("phases"), F.sum("duration").alias("total"))
