"""How long phases last: totals, summaries, order statistics and profiles.

Every phase row counts, repeats included; durations are taken as stored and
never recomputed from the bounds.  Idle and active are judged by the stored
pattern count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.tokens import first_token
from phasewise.operators import aggregates as agg
from phasewise.operators import filters
from phasewise.operators.distribution import distribution, histogram
from phasewise.operators.ranking import exact_quantiles, ordinal_rank, value_at_rank
from phasewise.operators.sketches import approx_quantiles

DEFAULT_QUANTILE_PROBS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0)
DEFAULT_APPROX_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def total_active_time(phases: DataFrame) -> DataFrame:
    """One row: ``total_active``, the sum of active phases' stored durations."""
    return agg.column_total(filters.active_phases(phases), "duration", "total_active")


def total_idle_time(phases: DataFrame) -> DataFrame:
    """One row: ``total_idle``, the sum of idle phases' stored durations."""
    return agg.column_total(filters.idle_phases(phases), "duration", "total_idle")


def summary_stats_by_trace(phases: DataFrame) -> DataFrame:
    """Per trace: count of non-null durations, min, max, mean."""
    return agg.summary_stats(phases, "duration", by="trace_id")


def active_duration_distribution(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Profile of active phases' durations."""
    return distribution(filters.active_phases(phases), "duration", bins)


def idle_duration_distribution(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Profile of idle phases' durations."""
    return distribution(filters.idle_phases(phases), "duration", bins)


def solo_pattern_duration_distribution(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Per access pattern, the profile of the durations of phases where it runs alone."""
    solo = filters.solo_phases(phases).select(first_token("patterns").alias("pattern"), "duration")
    return distribution(solo, "duration", bins, by="pattern")


def pattern_count_distribution(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Profile of the stored pattern count over active phases."""
    return distribution(filters.active_phases(phases), "npatterns", bins)


def job_count_distribution(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Profile of the stored job count over active phases, zeros included."""
    return distribution(filters.active_phases(phases), "njobs", bins)


def duration_distribution_by_trace(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Per trace, the profile of active phase durations with its own bucket edges."""
    return distribution(filters.active_phases(phases), "duration", bins, by="trace_id")


def duration_histogram_by_trace(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Per trace, an equal-width histogram of active phase durations."""
    return histogram(filters.active_phases(phases), "duration", bins, by="trace_id")


def exact_duration_quantiles(phases: DataFrame, probs: Sequence[float] = DEFAULT_QUANTILE_PROBS) -> DataFrame:
    """Per trace and probability, the exact quantile of active phase durations."""
    return exact_quantiles(filters.active_phases(phases), "duration", probs, by="trace_id")


def duration_ordinal_rank(phases: DataFrame) -> DataFrame:
    """Every active phase duration numbered 0..n-1 in ascending order."""
    return ordinal_rank(filters.active_phases(phases), "duration").select("rank", "duration")


def duration_value_at_rank(phases: DataFrame, ranks: Sequence[int]) -> DataFrame:
    """The active phase durations at the given 0-based ascending ranks."""
    return value_at_rank(filters.active_phases(phases), "duration", ranks)


def approx_active_duration_quantiles(phases: DataFrame,
                                     probs: Sequence[float] = DEFAULT_APPROX_PROBS) -> DataFrame:
    """Approximate quantiles of active phase duration within 1% of n in rank."""
    return approx_quantiles(filters.active_phases(phases), "duration", probs)


def top_traces_by_active_time(phases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` traces with the most active phase time."""
    active = filters.active_phases(phases).where(F.col("duration").isNotNull())
    totals = agg.sum_by_key(active, "trace_id")
    return agg.top_k(totals, "trace_id", k)
