"""Where phases sit in time: pattern searches, merged ranges, gaps, cuts by
hour and day, per-trace summaries and data-quality audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.operators import filters
from phasewise.operators.intervals import DEFAULT_CHUNK_MS, cut_by_day, cut_by_hour, gaps_between, merge_ranges

DEFAULT_WANTED_PATTERNS = ("0", "1", "2", "3")


def time_ranges_with_patterns(phases: DataFrame, wanted: Sequence[str] = DEFAULT_WANTED_PATTERNS,
                              keep: Sequence[str] = ("trace_id",)) -> DataFrame:
    """Start, end and full pattern list of every phase holding all wanted
    patterns; neighbouring phases are not merged."""
    return filters.phases_with_patterns(phases, wanted).select(*keep, "start_time", "end_time", "patterns")


def merged_time_ranges_with_patterns(phases: DataFrame, wanted: Sequence[str] = DEFAULT_WANTED_PATTERNS,
                                     chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Time ranges holding all wanted patterns, with touching or overlapping
    phases of a trace merged; exact repeated rows count once."""
    rows = filters.exact_repeats_removed(filters.phases_with_patterns(phases, wanted))
    spans = rows.select("trace_id",
                        F.least("start_time", "end_time").alias("s"),
                        F.greatest("start_time", "end_time").alias("e"))
    merged = merge_ranges(spans, "trace_id", "s", "e", chunk_ms=chunk_ms)
    return merged.select("trace_id", "range_start", "range_end", F.col("members").alias("phases"))


def trace_gaps(phases: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Stretches inside each trace's span that no phase covers.

    Repeated rows cover the same time, so they need no removal first.
    """
    spans = phases.select("trace_id",
                          F.least("start_time", "end_time").alias("s"),
                          F.greatest("start_time", "end_time").alias("e"))
    merged = merge_ranges(spans, "trace_id", "s", "e", chunk_ms=chunk_ms)
    return gaps_between(merged, "trace_id", chunk_ms=chunk_ms)


def daily_idle_time(phases: DataFrame) -> DataFrame:
    """Idle time per UTC day, each idle phase cut at midnight by its bounds."""
    pieces = cut_by_day(filters.idle_phases(phases), "start_time", "end_time")
    return pieces.groupBy("period").agg(F.sum("overlap").alias("idle_ms"), F.count(F.lit(1)).alias("idle_phases")) \
        .where(F.col("idle_ms") > 0) \
        .select(F.date_from_unix_date(F.col("period").cast("int")).alias("day"), "idle_ms", "idle_phases")


def hourly_pattern_time(phases: DataFrame) -> DataFrame:
    """Active time per UTC hour and pattern token, phases cut at hour boundaries."""
    pieces = cut_by_hour(filters.active_phases(phases), "start_time", "end_time", keep=("patterns",))
    per_hour = pieces.select("period", "overlap", F.explode("patterns").alias("pattern"))
    return per_hour.groupBy("period", "pattern").agg(F.sum("overlap").alias("active_ms")) \
        .where(F.col("active_ms") > 0) \
        .select(F.timestamp_millis(F.col("period") * F.lit(3_600_000)).alias("hour"), "pattern", "active_ms")


def per_trace_summary(phases: DataFrame) -> DataFrame:
    """One row per trace: phase counts, active and idle time, bounds and distinct jobs."""
    active = F.col("npatterns") != 0
    base = phases.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("phases"),
        F.count(F.when(active, 1)).alias("active_phases"),
        F.count(F.when(~active, 1)).alias("idle_phases"),
        F.coalesce(F.sum(F.when(active, F.col("duration"))), F.lit(0.0)).alias("active_time"),
        F.coalesce(F.sum(F.when(~active, F.col("duration"))), F.lit(0.0)).alias("idle_time"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )
    jobs = filters.phases_with_jobs(phases).select("trace_id", F.explode("jobs").alias("job")) \
        .groupBy("trace_id").agg(F.countDistinct("job").alias("distinct_jobs"))
    return base.join(jobs, on="trace_id", how="left").select(
        "trace_id", "phases", "active_phases", "idle_phases", "active_time", "idle_time",
        "first_start", "last_end", F.coalesce(F.col("distinct_jobs"), F.lit(0)).cast("long").alias("distinct_jobs"),
    )


def phase_consistency_audit(phases: DataFrame) -> DataFrame:
    """Per trace, rows whose stored values disagree with their bounds or lists,
    and rows that repeat another row exactly."""
    def n_tokens(c: str):
        return F.coalesce(F.size(c), F.lit(0))

    def flag(cond):
        return F.count(F.when(cond, 1))

    d = F.col("duration")
    counts = phases.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("rows"),
        flag(d.isNull()).alias("null_duration"),
        flag(d < 0).alias("negative_duration"),
        flag(d.isNotNull() & (d != (F.col("end_time") - F.col("start_time")).cast("double"))).alias("duration_mismatch"),
        flag((F.col("npatterns") != 0) & (F.col("npatterns") != n_tokens("patterns"))).alias("pattern_count_mismatch"),
        flag((F.col("njobs") != 0) & (F.col("njobs") != n_tokens("jobs"))).alias("job_count_mismatch"),
        flag(F.col("ndays") != n_tokens("days")).alias("day_count_mismatch"),
    )
    distinct_rows = phases.distinct().groupBy("trace_id").agg(F.count(F.lit(1)).alias("__distinct"))
    return counts.join(distinct_rows, on="trace_id").select(
        "trace_id", "rows", "null_duration", "negative_duration", "duration_mismatch",
        "pattern_count_mismatch", "job_count_mismatch", "day_count_mismatch",
        (F.col("rows") - F.col("__distinct")).alias("repeated_rows"),
    )


def dedupe_phases(phases: DataFrame) -> DataFrame:
    """One row per distinct phase row; rows differing in any column are kept."""
    return filters.exact_repeats_removed(phases)


def trace_busy_time_by_hour(phases: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Per trace and UTC hour: milliseconds covered by at least one phase
    (overlapping and repeated phases count once) and that time's fraction of
    the hour.  The complement of :func:`trace_gaps`, cut at hour boundaries."""
    spans = phases.select("trace_id",
                          F.least("start_time", "end_time").alias("s"),
                          F.greatest("start_time", "end_time").alias("e"))
    merged = merge_ranges(spans, "trace_id", "s", "e", chunk_ms=chunk_ms)
    pieces = cut_by_hour(merged, "range_start", "range_end", keep=("trace_id",))
    return pieces.groupBy("trace_id", "period").agg(F.sum("overlap").alias("busy_ms")) \
        .select("trace_id", F.timestamp_millis(F.col("period") * F.lit(3_600_000)).alias("hour"), "busy_ms",
                (F.col("busy_ms") / F.lit(3_600_000.0)).alias("busy_ratio"))
