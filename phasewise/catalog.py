"""Ready-to-run jobs over a folder of Parquet tables.

Every function takes a session and the folder holding the tables
(``phases``, ``trace_lines``, ``job_records``, ``access_patterns``) and
returns a lazy DataFrame with the job's result.  Jobs whose result includes
written output (reports, tables) write to a folder of the job's name below
:func:`phasewise.session.output_dir`, replacing the last run's, and return what
they wrote. Time ranges go to a new folder, as they never replace anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.operators import filters
from phasewise.operators.explode import job_duration_rows as _job_rows
from phasewise.operators.explode import pattern_duration_rows as _pattern_rows
from phasewise.plans import (associations, attribution, billing, clusters, comparisons, deliveries, durations, load,
                             reports, scheduler, sequences, timeline, whole_system)
from phasewise.session import fresh_path, output_dir
from phasewise.sinks import text as sinks
from phasewise.sinks.published import read_reports
from phasewise.sources import tables, trace_text

# Ranks looked up by the value-at-rank job: the smallest, a few orders of
# magnitude, and ranks far past any realistic phase count.
DEFAULT_RANKS = (0, 1, 10, 100, 1_000, 10_000, 100_000, 1_000_000, 10_000_000)
# Job ids the all-jobs filter looks for by default: two long-running jobs.
DEFAULT_WANTED_JOBS = ("9000001", "9000002")


def _phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_phases(spark, tables_dir)


def _run(spark: SparkSession, name: str) -> reports.RunFolders:
    return reports.RunFolders(f"{output_dir(spark)}/{name}")


def _saved(spark: SparkSession, df: DataFrame, path: str, sort_by=()) -> DataFrame:
    sinks.write_table(df, path, sort_by)
    return spark.read.parquet(path)


# ---- durations --------------------------------------------------------------

def summary_stats_by_trace(spark, tables_dir):
    return durations.summary_stats_by_trace(_phases(spark, tables_dir))


def total_active_time(spark, tables_dir):
    return durations.total_active_time(_phases(spark, tables_dir))


def total_idle_time(spark, tables_dir):
    return durations.total_idle_time(_phases(spark, tables_dir))


def exact_duration_quantiles(spark, tables_dir):
    return durations.exact_duration_quantiles(_phases(spark, tables_dir))


def duration_histogram_by_trace(spark, tables_dir):
    return durations.duration_histogram_by_trace(_phases(spark, tables_dir))


def duration_distribution_by_trace(spark, tables_dir):
    return durations.duration_distribution_by_trace(_phases(spark, tables_dir))


def duration_ordinal_rank(spark, tables_dir):
    return durations.duration_ordinal_rank(_phases(spark, tables_dir))


def duration_value_at_rank(spark, tables_dir):
    return durations.duration_value_at_rank(_phases(spark, tables_dir), DEFAULT_RANKS)


def top_traces_by_active_time(spark, tables_dir):
    return durations.top_traces_by_active_time(_phases(spark, tables_dir))


def active_duration_distribution(spark, tables_dir):
    return durations.active_duration_distribution(_phases(spark, tables_dir))


def idle_duration_distribution(spark, tables_dir):
    return durations.idle_duration_distribution(_phases(spark, tables_dir))


def solo_pattern_duration_distribution(spark, tables_dir):
    return durations.solo_pattern_duration_distribution(_phases(spark, tables_dir))


def pattern_count_distribution(spark, tables_dir):
    return durations.pattern_count_distribution(_phases(spark, tables_dir))


def job_count_distribution(spark, tables_dir):
    return durations.job_count_distribution(_phases(spark, tables_dir))


def approx_active_duration_quantiles(spark, tables_dir):
    return durations.approx_active_duration_quantiles(_phases(spark, tables_dir))


# ---- attribution --------------------------------------------------------------

def job_time_totals(spark, tables_dir):
    return attribution.job_time_totals(_phases(spark, tables_dir))


def job_time_share(spark, tables_dir):
    return attribution.job_time_share(_phases(spark, tables_dir))


def job_time_distribution(spark, tables_dir):
    return attribution.job_time_distribution(_phases(spark, tables_dir))


def top_jobs(spark, tables_dir):
    return attribution.top_jobs(_phases(spark, tables_dir))


def solo_pattern_keys(spark, tables_dir):
    return attribution.solo_pattern_keys(_phases(spark, tables_dir))


def solo_pattern_share(spark, tables_dir):
    return attribution.solo_pattern_share(_phases(spark, tables_dir))


def overall_pattern_share(spark, tables_dir):
    return attribution.overall_pattern_share(_phases(spark, tables_dir))


def concurrent_pattern_share(spark, tables_dir):
    return attribution.concurrent_pattern_share(_phases(spark, tables_dir))


def top_solo_patterns(spark, tables_dir):
    return attribution.top_solo_patterns(_phases(spark, tables_dir))


def top_overall_patterns(spark, tables_dir):
    return attribution.top_overall_patterns(_phases(spark, tables_dir))


def job_activity_span(spark, tables_dir):
    return attribution.job_activity_span(_phases(spark, tables_dir))


def per_trace_top_jobs(spark, tables_dir):
    return attribution.per_trace_top_jobs(_phases(spark, tables_dir))


def job_phase_duration_distribution(spark, tables_dir):
    return attribution.job_phase_duration_distribution(_phases(spark, tables_dir))


def overall_pattern_duration_distribution(spark, tables_dir):
    return attribution.overall_pattern_duration_distribution(_phases(spark, tables_dir))


def operation_time_share(spark, tables_dir):
    return attribution.operation_time_share(_phases(spark, tables_dir),
                                            tables.read_access_patterns(spark, tables_dir))


def job_pattern_time(spark, tables_dir):
    return attribution.job_pattern_time(_phases(spark, tables_dir))


def pattern_pair_time(spark, tables_dir):
    return attribution.pattern_pair_time(_phases(spark, tables_dir))


def approx_job_time_quantiles(spark, tables_dir):
    return attribution.approx_job_time_quantiles(_phases(spark, tables_dir))


def approx_distinct_jobs_by_day(spark, tables_dir):
    return attribution.approx_distinct_jobs_by_day(_phases(spark, tables_dir))


# ---- row-level operators --------------------------------------------------------

def active_phases(spark, tables_dir):
    return filters.active_phases(_phases(spark, tables_dir))


def idle_phases(spark, tables_dir):
    return filters.idle_phases(_phases(spark, tables_dir))


def solo_phases(spark, tables_dir):
    return filters.solo_phases(_phases(spark, tables_dir))


def phases_with_jobs(spark, tables_dir):
    return filters.phases_with_jobs(_phases(spark, tables_dir))


def phases_with_all_jobs(spark, tables_dir):
    return filters.phases_with_all_jobs(_phases(spark, tables_dir), DEFAULT_WANTED_JOBS)


def solo_pattern_durations(spark, tables_dir):
    return filters.solo_pattern_durations(_phases(spark, tables_dir))


def job_duration_rows(spark, tables_dir):
    return _job_rows(_phases(spark, tables_dir))


def pattern_duration_rows(spark, tables_dir):
    return _pattern_rows(_phases(spark, tables_dir))


def dedupe_phases(spark, tables_dir):
    """Distinct phase rows, written as a table and read back."""
    path = f"{output_dir(spark)}/dedupe_phases"
    return _saved(spark, timeline.dedupe_phases(_phases(spark, tables_dir)), path)


# ---- time line ------------------------------------------------------------------

def time_ranges_with_patterns(spark, tables_dir):
    return timeline.time_ranges_with_patterns(_phases(spark, tables_dir))


def merged_time_ranges_with_patterns(spark, tables_dir):
    return timeline.merged_time_ranges_with_patterns(_phases(spark, tables_dir))


def trace_gaps(spark, tables_dir):
    return timeline.trace_gaps(_phases(spark, tables_dir))


def daily_idle_time(spark, tables_dir):
    return timeline.daily_idle_time(_phases(spark, tables_dir))


def hourly_pattern_time(spark, tables_dir):
    return timeline.hourly_pattern_time(_phases(spark, tables_dir))


def per_trace_summary(spark, tables_dir):
    return timeline.per_trace_summary(_phases(spark, tables_dir))


def phase_consistency_audit(spark, tables_dir):
    return timeline.phase_consistency_audit(_phases(spark, tables_dir))


def hourly_trace_load(spark, tables_dir):
    return load.hourly_trace_load(_phases(spark, tables_dir))


def pattern_transition_counts(spark, tables_dir):
    return sequences.pattern_transition_counts(_phases(spark, tables_dir))


def maintenance_windows(spark, tables_dir):
    return load.maintenance_windows(_phases(spark, tables_dir))


def file_system_phases(spark, tables_dir):
    return whole_system.file_system_phases(_phases(spark, tables_dir))


def slow_phases(spark, tables_dir):
    return comparisons.slow_phases(_phases(spark, tables_dir))


def job_slowdown(spark, tables_dir):
    return comparisons.job_slowdown(_phases(spark, tables_dir))


def job_io_clusters(spark, tables_dir):
    return clusters.job_io_clusters(_phases(spark, tables_dir))


def pattern_association_rules(spark, tables_dir):
    return associations.pattern_association_rules(_phases(spark, tables_dir))


# ---- scheduler records ------------------------------------------------------------

def latest_job_records(spark, tables_dir):
    """Current record per job, written as a table clustered by job id and read back."""
    path = f"{output_dir(spark)}/latest_job_records"
    merged = scheduler.latest_job_records(tables.read_job_records(spark, tables_dir))
    return _saved(spark, merged, path, sort_by=("job_id",))


def user_io_time(spark, tables_dir):
    return scheduler.user_io_time(_phases(spark, tables_dir), tables.read_job_records(spark, tables_dir))


def project_io_bill(spark, tables_dir):
    return billing.project_io_bill(_phases(spark, tables_dir), tables.read_job_records(spark, tables_dir))


def job_run_io_time(spark, tables_dir):
    return load.job_run_io_time(_phases(spark, tables_dir), tables.read_job_records(spark, tables_dir))


# ---- trace text ---------------------------------------------------------------------

def drop_header_lines(spark, tables_dir):
    return trace_text.drop_header_lines(tables.read_trace_lines(spark, tables_dir))


def ingest_trace_lines(spark, tables_dir):
    """Typed phases of the latest deliveries, written (quarantine beside) and read back."""
    run = _run(spark, "ingest_trace_lines")
    return reports.ingest(spark, tables.read_trace_lines(spark, tables_dir), run)


def redelivery_changes(spark, tables_dir):
    """What each further delivery of a file changes; all deliveries are parsed once into a table."""
    run = _run(spark, "redelivery_changes")
    trace_text.ingest_trace_text(tables.read_trace_lines(spark, tables_dir), run.lines)
    return deliveries.redelivery_changes(trace_text.read_all_lines(spark, run.lines))


def read_phase_text_strict(spark, tables_dir):
    return trace_text.strict_phases(tables.read_trace_lines(spark, tables_dir))


def phase_duration_report(spark, tables_dir):
    return reports.phase_duration_report(spark, tables.read_trace_lines(spark, tables_dir),
                                         _run(spark, "phase_duration_report"))


def phase_duration_report_comma(spark, tables_dir):
    return reports.phase_duration_report(spark, tables.read_trace_lines(spark, tables_dir),
                                         _run(spark, "phase_duration_report_comma"), dialect=sinks.COMMA)


def pattern_count_report(spark, tables_dir):
    return reports.pattern_count_report(spark, tables.read_trace_lines(spark, tables_dir),
                                        _run(spark, "pattern_count_report"))


def job_count_report(spark, tables_dir):
    return reports.job_count_report(spark, tables.read_trace_lines(spark, tables_dir),
                                    _run(spark, "job_count_report"))


def job_time_report(spark, tables_dir):
    return reports.job_time_report(spark, tables.read_trace_lines(spark, tables_dir),
                                   _run(spark, "job_time_report"))


def idle_time_report(spark, tables_dir):
    return reports.idle_time_report(spark, tables.read_trace_lines(spark, tables_dir),
                                    _run(spark, "idle_time_report"))


def pattern_share_report(spark, tables_dir):
    return reports.pattern_share_report(spark, tables.read_trace_lines(spark, tables_dir),
                                        _run(spark, "pattern_share_report"))


def pattern_time_range_report(spark, tables_dir):
    return reports.pattern_time_range_report(spark, tables.read_trace_lines(spark, tables_dir),
                                             _run(spark, "pattern_time_range_report"))


def trace_report_suite(spark, tables_dir):
    return reports.trace_report_suite(spark, tables.read_trace_lines(spark, tables_dir),
                                      _run(spark, "trace_report_suite"))


def published_trace_reports(spark, tables_dir):
    """Every report under its lasting name: published from each file's earliest
    delivery, then from its latest. Returns the lines that a reader finds."""
    run = _run(spark, "published_trace_reports")
    trace_text.ingest_trace_text(tables.read_trace_lines(spark, tables_dir), run.lines)
    for earliest in (True, False):
        reports.publish_trace_reports(trace_text.read_ingested_phases(spark, run.lines, earliest), run.out("reports"))
    return read_reports(spark, run.out("reports"))


# ---- writers over phase-table results --------------------------------------------------

def format_distribution_lines(spark, tables_dir):
    """The active-duration profile as two semicolon report lines, written as one text file."""
    root = f"{output_dir(spark)}/format_distribution_lines"
    profile = _saved(spark, durations.active_duration_distribution(_phases(spark, tables_dir)), f"{root}/profile")
    lines = sinks.distribution_lines(profile)
    sinks.write_lines(lines, f"{root}/report")
    return lines


def write_solo_pattern_reports(spark, tables_dir):
    """One semicolon report per solo pattern, written in one job keyed by pattern."""
    root = f"{output_dir(spark)}/write_solo_pattern_reports"
    profile = _saved(spark, durations.solo_pattern_duration_distribution(_phases(spark, tables_dir)),
                     f"{root}/profile")
    lines = sinks.distribution_lines_by_key(profile, "pattern")
    sinks.write_lines_by_key(lines, "pattern", f"{root}/reports")
    return lines


def write_result_pairs(spark, tables_dir):
    """The top jobs as ``job;total`` lines with a header, written as UTF-8 text."""
    root = f"{output_dir(spark)}/write_result_pairs"
    top = _saved(spark, attribution.top_jobs(_phases(spark, tables_dir)), f"{root}/top_jobs")
    lines = sinks.result_lines(top, ["job", "total"], ["rank"])
    sinks.write_lines(lines, f"{root}/text")
    return lines


def write_time_ranges(spark, tables_dir):
    """Phases holding the default patterns as ``start;end;patterns`` lines in a new folder."""
    root = fresh_path(output_dir(spark), "write_time_ranges")
    found = timeline.time_ranges_with_patterns(_phases(spark, tables_dir))
    sinks.write_time_ranges(found, f"{root}/text")
    return spark.read.text(f"{root}/text").select(F.col("value").alias("text"))


def trace_busy_time_by_hour(spark, tables_dir):
    return timeline.trace_busy_time_by_hour(_phases(spark, tables_dir))
