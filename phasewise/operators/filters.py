"""Row filters and projections on the phase table.

Idle and active are judged by the stored pattern count, never by the list
itself; "has jobs" by the stored job count.  Each filter returns the input's
columns unchanged, repeats included, so filters compose and push down to the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.tokens import contains_all_tokens, first_token, validate_wanted


def active_phases(phases: DataFrame) -> DataFrame:
    """Phases that are not idle: stored pattern count other than 0."""
    return phases.where(F.col("npatterns") != 0)


def idle_phases(phases: DataFrame) -> DataFrame:
    """Idle phases: stored pattern count 0, whatever the list holds."""
    return phases.where(F.col("npatterns") == 0)


def solo_phases(phases: DataFrame) -> DataFrame:
    """Phases with exactly one access pattern by stored count."""
    return phases.where(F.col("npatterns") == 1)


def phases_with_jobs(phases: DataFrame) -> DataFrame:
    """Phases with at least one job by stored count, idle ones included."""
    return phases.where(F.col("njobs") != 0)


def contains_all(df: DataFrame, list_col: str, wanted: Iterable[str]) -> DataFrame:
    """Rows whose list holds every wanted token as a whole token, extras allowed."""
    return df.where(contains_all_tokens(list_col, validate_wanted(wanted)))


def phases_with_all_jobs(phases: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Phases with jobs whose job list names every wanted job id."""
    wanted = validate_wanted(wanted, "wanted jobs")
    return phases.where((F.col("njobs") != 0) & contains_all_tokens("jobs", wanted))


def phases_with_patterns(phases: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Phases whose stored pattern count is at least the number of wanted
    patterns and whose list holds all of them.  The cheap count test comes first."""
    wanted = validate_wanted(wanted, "wanted patterns")
    return phases.where((F.col("npatterns") >= len(wanted)) & contains_all_tokens("patterns", wanted))


def solo_pattern_durations(phases: DataFrame) -> DataFrame:
    """Solo phases narrowed to (pattern, duration): the first pattern token and
    the stored duration, nulls kept."""
    return solo_phases(phases).select(first_token("patterns").alias("pattern"), F.col("duration"))


def exact_repeats_removed(df: DataFrame) -> DataFrame:
    """One row per distinct row; partial aggregation merges copies map-side."""
    return df.distinct()
