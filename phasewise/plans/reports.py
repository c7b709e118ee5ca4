"""End-to-end reports from delivered trace text.

Each report parses the latest deliveries once into a written phase table
(quarantining invalid lines), computes its analyses from that table, writes
its outputs under a run folder, and returns its result rows read back from
what it wrote.  Writing first cuts the lineage: the returned DataFrame does
not re-parse the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.functions.numbers import java_double_string
from phasewise.functions.tokens import first_token, validate_wanted
from phasewise.operators import filters
from phasewise.operators.distribution import distribution
from phasewise.plans import attribution, durations, timeline
from phasewise.session import fresh_path
from phasewise.sinks import text as sinks
from phasewise.sinks.published import publish_reports
from phasewise.sources.trace_text import ingest_trace_text, read_ingested_phases


@dataclass(frozen=True)
class RunFolders:
    """Where one report run writes: the parsed line table and the outputs."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"


def ingest(spark: SparkSession, lines: DataFrame, run: RunFolders) -> DataFrame:
    """Parse ``lines`` once into ``run.lines`` and read back the valid phases.

    Invalid lines stay in the same table's quarantine partition.
    """
    ingest_trace_text(lines, run.lines)
    return read_ingested_phases(spark, run.lines)


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duration_profiles(phases: DataFrame, bins: int = 5) -> DataFrame:
    """Active, idle and per-solo-pattern duration profiles, one ``report`` name
    each. A phase counts in every report it belongs to, so one pass makes all."""
    count = F.col("npatterns")
    names = F.array(F.when(count != 0, "active"), F.when(count == 0, "idle"),
                    F.when(count == 1, F.concat(F.lit("solo_"), first_token("patterns"))))
    rows = phases.select(F.explode(F.array_compact(names)).alias("report"), "duration")
    return distribution(rows, "duration", bins, by="report")


def phase_duration_report(spark: SparkSession, lines: DataFrame, run: RunFolders,
                          dialect: str = sinks.SEMICOLON, bins: int = 5) -> DataFrame:
    """Duration profiles written as one report per profile (``report=<name>`` folders)."""
    phases = ingest(spark, lines, run)
    profiles = _materialise(spark, duration_profiles(phases, bins), run.out("profiles"))
    sinks.write_lines_by_key(sinks.distribution_lines_by_key(profiles, "report", dialect), "report",
                             run.out("reports"))
    return profiles


def _profile_report(spark: SparkSession, profile: DataFrame, run: RunFolders, name: str) -> DataFrame:
    saved = _materialise(spark, profile, run.out(f"{name}_profile"))
    sinks.write_lines(sinks.distribution_lines(saved), run.out(name))
    return saved


def pattern_count_report(spark: SparkSession, lines: DataFrame, run: RunFolders, bins: int = 5) -> DataFrame:
    """Profile of the pattern count of active phases, written as a semicolon report."""
    phases = ingest(spark, lines, run)
    return _profile_report(spark, durations.pattern_count_distribution(phases, bins), run, "pattern_count")


def job_count_report(spark: SparkSession, lines: DataFrame, run: RunFolders, bins: int = 5) -> DataFrame:
    """Profile of the job count of active phases, written as a semicolon report."""
    phases = ingest(spark, lines, run)
    return _profile_report(spark, durations.job_count_distribution(phases, bins), run, "job_count")


def job_time_report(spark: SparkSession, lines: DataFrame, run: RunFolders, k: int = 10) -> DataFrame:
    """Profile of per-job totals (semicolon report) and the ``k`` busiest jobs
    (``job;total`` lines); returns the top jobs."""
    phases = ingest(spark, lines, run)
    totals = _materialise(spark, attribution.job_time_totals(phases), run.out("job_totals"))
    profile = _materialise(spark, distribution(totals, "total"), run.out("job_time_profile"))
    sinks.write_lines(sinks.distribution_lines(profile), run.out("job_time_distribution"))
    top = _materialise(spark, attribution.top_jobs_from_totals(totals, k), run.out("top_jobs_table"))
    sinks.write_lines(sinks.result_lines(top, ["job", "total"], ["rank"]), run.out("top_jobs"))
    return top


def idle_time_report(spark: SparkSession, lines: DataFrame, run: RunFolders) -> DataFrame:
    """Total idle time written as a one-value result."""
    phases = ingest(spark, lines, run)
    total = _materialise(spark, durations.total_idle_time(phases), run.out("total_idle_table"))
    sinks.write_lines(sinks.result_lines(total, ["total_idle"], ["total_idle"]), run.out("total_idle"))
    return total


def pattern_shares(phases: DataFrame, k: int = 10) -> DataFrame:
    """Solo and overall pattern totals and shares with their top-``k`` ranks."""
    parts = []
    for scope, totals in (("solo", attribution.solo_pattern_totals(phases)),
                          ("overall", attribution.overall_pattern_totals(phases))):
        share = attribution.agg.share_of_total(totals)
        top = attribution.agg.top_k(totals, "pattern", k).select("pattern", F.col("rank").alias("top_rank"))
        parts.append(share.join(top, on="pattern", how="left")
                     .select(F.lit(scope).alias("scope"), "pattern", "total", "percent", "top_rank"))
    return parts[0].unionByName(parts[1])


def pattern_share_report(spark: SparkSession, lines: DataFrame, run: RunFolders, k: int = 10) -> DataFrame:
    """Solo and overall pattern shares and top-``k`` totals: four written outputs."""
    phases = ingest(spark, lines, run)
    shares = _materialise(spark, pattern_shares(phases, k), run.out("pattern_shares"))
    for scope in ("solo", "overall"):
        rows = shares.where(F.col("scope") == scope)
        sinks.write_lines(sinks.result_lines(rows, ["pattern", "percent"], ["pattern"]),
                          run.out(f"{scope}_pattern_percent"))
        sinks.write_lines(sinks.result_lines(rows.where(F.col("top_rank").isNotNull()),
                                             ["pattern", "total"], ["top_rank"]),
                          run.out(f"top_{scope}_pattern_total"))
    return shares


def pattern_time_range_report(spark: SparkSession, lines: DataFrame, run: RunFolders,
                              wanted: Sequence[str] = timeline.DEFAULT_WANTED_PATTERNS) -> DataFrame:
    """Phases holding all wanted patterns, written as ``start;end;patterns`` lines
    to a new folder for each run."""
    wanted = validate_wanted(wanted, "wanted patterns")
    phases = ingest(spark, lines, run)
    found = _materialise(spark, timeline.time_ranges_with_patterns(phases, wanted, keep=("trace_file", "line_no")),
                         run.out("time_ranges_table"))
    sinks.write_time_ranges(found, fresh_path(run.root, "time_ranges"))
    return found.select("trace_file", "line_no", "start_time", "end_time", "patterns")


def trace_report_suite(spark: SparkSession, lines: DataFrame, run: RunFolders, bins: int = 5,
                       k: int = 10, wanted: Sequence[str] = timeline.DEFAULT_WANTED_PATTERNS) -> DataFrame:
    """Every report over one delivery set, parsing the text once.

    Returns ``(report, line_no, text)``: the lines of every written text report.
    """
    wanted = validate_wanted(wanted, "wanted patterns")
    phases = ingest(spark, lines, run)
    outputs: list[DataFrame] = []

    def keep(name: str, lines_df: DataFrame) -> None:
        outputs.append(lines_df.select(F.lit(name).alias("report"), "line_no", "text"))

    profiles = _materialise(spark, duration_profiles(phases, bins), run.out("duration_profiles"))
    for name, dialect in (("duration", sinks.SEMICOLON), ("duration_comma", sinks.COMMA)):
        by_report = sinks.distribution_lines_by_key(profiles, "report", dialect)
        sinks.write_lines_by_key(by_report, "report", run.out(f"{name}_reports"))
        outputs.append(by_report.select(F.concat(F.lit(f"{name}_"), F.col("report")).alias("report"),
                                        "line_no", "text"))

    for name, profile in (("pattern_count", durations.pattern_count_distribution(phases, bins)),
                          ("job_count", durations.job_count_distribution(phases, bins))):
        saved = _materialise(spark, profile, run.out(f"{name}_profile"))
        lines_df = sinks.distribution_lines(saved)
        sinks.write_lines(lines_df, run.out(name))
        keep(name, lines_df)

    totals = _materialise(spark, attribution.job_time_totals(phases), run.out("job_totals"))
    profile = _materialise(spark, distribution(totals, "total", bins), run.out("job_time_profile"))
    lines_df = sinks.distribution_lines(profile)
    sinks.write_lines(lines_df, run.out("job_time_distribution"))
    keep("job_time_distribution", lines_df)
    top = attribution.top_jobs_from_totals(totals, k)
    lines_df = sinks.result_lines(top, ["job", "total"], ["rank"])
    sinks.write_lines(lines_df, run.out("top_jobs"))
    keep("top_jobs", lines_df)

    total = durations.total_idle_time(phases)
    lines_df = sinks.result_lines(total, ["total_idle"], ["total_idle"])
    sinks.write_lines(lines_df, run.out("total_idle"))
    keep("total_idle", lines_df)

    shares = _materialise(spark, pattern_shares(phases, k), run.out("pattern_shares"))
    for scope in ("solo", "overall"):
        rows = shares.where(F.col("scope") == scope)
        lines_df = sinks.result_lines(rows, ["pattern", "percent"], ["pattern"])
        sinks.write_lines(lines_df, run.out(f"{scope}_pattern_percent"))
        keep(f"{scope}_pattern_percent", lines_df)
        lines_df = sinks.result_lines(rows.where(F.col("top_rank").isNotNull()), ["pattern", "total"], ["top_rank"])
        sinks.write_lines(lines_df, run.out(f"top_{scope}_pattern_total"))
        keep(f"top_{scope}_pattern_total", lines_df)

    found = timeline.time_ranges_with_patterns(phases, wanted, keep=())
    sinks.write_time_ranges(found, fresh_path(run.root, "time_ranges"))

    result = outputs[0]
    for part in outputs[1:]:
        result = result.unionByName(part)
    return _materialise(spark, result, run.out("suite_lines"))


#: Columns of the published lists; every other report is a profile.
LIST_COLUMNS = {
    "top_jobs": "job;total", "top_solo_patterns": "pattern;total", "top_overall_patterns": "pattern;total",
    "solo_pattern_share": "pattern;percent", "overall_pattern_share": "pattern;percent", "total_idle_time": "total_idle",
}


def _profile_lines(phases: DataFrame, job_totals: DataFrame, path: str, bins: int) -> DataFrame:
    """Every profile in its layouts. All are computed at once, from one pass."""
    active = F.col("npatterns") != 0

    def value(name: Column, of: str, where: Column) -> Column:
        return F.when(where, F.struct(name.alias("report"), F.col(of).cast("double").alias("value")))

    values = F.array_compact(F.array(
        value(F.lit("active"), "duration", active), value(F.lit("idle"), "duration", ~active),
        value(F.concat(F.lit("solo_"), first_token("patterns")), "duration", F.col("npatterns") == 1),
        value(F.lit("pattern_count"), "npatterns", active), value(F.lit("job_count"), "njobs", active)))
    rows = phases.select(F.explode(values).alias("v")).select("v.*").where("report IS NOT NULL") \
        .unionByName(job_totals.select(F.lit("job_time").alias("report"), F.col("total").alias("value")))
    profiles = _materialise(phases.sparkSession, distribution(rows, "value", bins, by="report"), path)
    durations_only = profiles.where(~F.col("report").isin("pattern_count", "job_count", "job_time"))
    return sinks.distribution_lines_by_key(profiles, "report").unionByName(
        sinks.distribution_lines_by_key(durations_only.withColumn("report", F.concat(F.lit("comma_"), "report")), "report", sinks.COMMA))


def _list_lines(phases: DataFrame, job_totals: DataFrame, path: str, k: int) -> DataFrame:
    """Every list: its header, then a line per job or pattern."""
    solo, overall = attribution.solo_pattern_totals(phases), attribution.overall_pattern_totals(phases)
    share, top, place = attribution.agg.share_of_total, attribution.agg.top_k, F.row_number().over(Window.orderBy("pattern"))
    lists = {
        "top_jobs": (attribution.top_jobs_from_totals(job_totals, k), F.col("rank"), "job", "total"),
        "top_solo_patterns": (top(solo, "pattern", k), F.col("rank"), "pattern", "total"),
        "top_overall_patterns": (top(overall, "pattern", k), F.col("rank"), "pattern", "total"),
        "solo_pattern_share": (share(solo), place, "pattern", "percent"),
        "overall_pattern_share": (share(overall), place, "pattern", "percent"),
        "total_idle_time": (durations.total_idle_time(phases), F.lit(1), None, "total_idle"),
    }
    parts = [df.select(F.lit(name).alias("report"), (nth + 1).cast("int").alias("line_no"),
                       (F.concat(F.coalesce(key, F.lit("")), F.lit(";")) if key else F.lit("")).alias("key"), F.col(number).alias("value"))
             for name, (df, nth, key, number) in lists.items()]
    rows = _materialise(phases.sparkSession, reduce(DataFrame.unionByName, parts), path)
    header = phases.sparkSession.createDataFrame([(n, 1, c) for n, c in LIST_COLUMNS.items()], "report string, line_no int, text string")
    return header.unionByName(rows.select("report", "line_no", F.concat("key", F.coalesce(java_double_string("value"), F.lit(""))).alias("text")))


def publish_trace_reports(phases: DataFrame, root: str, bins: int = 5, k: int = 10) -> None:
    """Compute every report of ``phases`` in all layouts and publish them all
    at once under their lasting names in ``root``.

    Profiles: ``active``, ``idle`` and ``solo_<pattern>`` durations, again with
    the prefix ``comma_`` in the comma layout, ``pattern_count`` and
    ``job_count`` of active phases, and ``job_time`` of jobs' totals. Lists:
    those of :data:`LIST_COLUMNS`. A profile without values gives no report.
    """
    work = fresh_path(root, "work")
    totals = _materialise(phases.sparkSession, attribution.job_time_totals(phases), f"{work}/job_totals")
    publish_reports(_profile_lines(phases, totals, f"{work}/profiles", bins)
                    .unionByName(_list_lines(phases, totals, f"{work}/lists", k)), root)
