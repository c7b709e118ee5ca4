"""How busy the file system is, over time and during the runs of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phasewise.functions.timecut import MS_PER_DAY, MS_PER_HOUR
from phasewise.functions.tokens import token_set
from phasewise.operators import filters
from phasewise.operators.sweep import covered_before, cut_ranges, new_parts, period_of

#: A time after all others, in microseconds: where a run without end ends.
_NEVER = 1 << 60


def hourly_trace_load(phases: DataFrame) -> DataFrame:
    """Per UTC hour, how many traces are busy: at some time in it, at its peak
    and when that begins, and on average over the hour.

    A trace is busy while one of its active phases lasts, by the phases'
    bounds; overlapping and repeated phases count once. Starts and ends are
    summed per millisecond before an hour is swept, so an hour never holds more
    rows than it has milliseconds, whatever the number of traces.
    """
    active = filters.active_phases(phases).select("trace_id", F.col("start_time").alias("start"), F.col("end_time").alias("end"))
    parts = new_parts(active, ["trace_id"]).withColumn(
        "first", F.row_number().over(Window.partitionBy("trace_id", "period").orderBy("start")) == 1)
    changes = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("busy"),
                 F.col("first").cast("int").alias("traces")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy"), F.lit(0).alias("traces")))
    per_ms = parts.select("period", F.explode(changes).alias("c")).groupBy("period", "c.at").agg(
        F.sum("c.change").alias("change"), F.sum("c.busy").alias("busy"), F.sum("c.traces").alias("traces"))
    upto = Window.partitionBy("period").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct(F.col("now"), (-F.col("at")).alias("before")))
    return per_ms.withColumn("now", F.sum("change").over(upto)).groupBy("period").agg(
        F.sum("traces").alias("busy_traces"), peak.alias("peak"), F.sum("busy").alias("busy")).select(
        F.timestamp_millis(F.col("period") * F.lit(MS_PER_HOUR)).alias("hour"), "busy_traces",
        F.col("peak.now").alias("peak_traces"), (-F.col("peak.before")).alias("peak_at"),
        (F.col("busy") / F.lit(float(MS_PER_HOUR))).alias("mean_traces"))


def job_run_io_time(phases: DataFrame, records: DataFrame) -> DataFrame:
    """For each run in the scheduler's records, the seconds in which the file
    system saw its job active, and their fraction of the run.

    A run is a distinct job id, start and end; without an end it lasts on, and
    has no fraction. Phases of the job on several traces at once count once,
    as do repeated ones, and each run is measured by itself where runs of a job
    overlap. Only the bounds of a run are looked up, so neither a long run nor
    a busy job fills a task.
    """
    tokens = filters.phases_with_jobs(phases).select(
        (F.col("start_time") * 1000).alias("start"), (F.col("end_time") * 1000).alias("end"), F.explode("jobs").alias("job"))
    runs = records.where("start_time IS NOT NULL").select(
        "job_id", F.col("start_time").alias("run_start"), F.col("end_time").alias("run_end")).distinct()
    start, end = F.unix_micros("run_start"), F.coalesce(F.unix_micros("run_end"), F.lit(_NEVER))
    bounds = F.array(F.struct(start.alias("time"), F.lit(-1).alias("sign")),
                     F.struct(F.greatest(start, end).alias("time"), F.lit(1).alias("sign")))
    points = runs.select(F.col("job_id").cast("string").alias("job"), "job_id", "run_start", "run_end", F.explode(bounds).alias("b")) \
        .select("job", "job_id", "run_start", "run_end", "b.*")
    covered = covered_before(tokens.where("job IS NOT NULL"), points, ["job"], 1000 * MS_PER_HOUR)
    length = F.unix_micros("run_end") - F.unix_micros("run_start")
    return covered.groupBy("job_id", "run_start", "run_end").agg(F.sum(F.col("sign") * F.col("covered")).alias("busy")).select(
        "job_id", "run_start", "run_end", (F.col("busy") / F.lit(1e6)).alias("io_seconds"),
        F.when(length > 0, F.col("busy") / length).alias("io_fraction"))


def maintenance_windows(phases: DataFrame, hours: float = 4, chunk_ms: int = MS_PER_HOUR) -> DataFrame:
    """For each UTC day, the window of ``hours`` starting that day in which the
    traces are least busy: ``day, window_start, busy_ms, jobs``.

    ``busy_ms`` sums the busy time of all traces within the window, ``jobs``
    counts the jobs it would disturb. Of equally quiet windows the earliest is
    taken. Windows lie between the first start and the last end of an active
    phase; if none fits there, there are no rows.

    A window that starts later gains the busy time that comes in at its end and
    loses what it leaves behind. So how busy it is changes evenly until one of its
    bounds meets the start or end of busy time, and only windows there and at the
    bounds of days are looked at. Chunks of ``chunk_ms`` are swept by themselves
    and joined through a table with a row for each.
    """
    length = round(hours * MS_PER_HOUR)
    active = filters.active_phases(phases).where("end_time > start_time")
    ranges = active.select("trace_id", F.col("start_time").alias("start"), F.col("end_time").alias("end"))
    moved = F.array(F.struct((F.col("start") - length).alias("start"), (F.col("end") - length).alias("end"), F.lit(1).alias("gain")),
                    F.struct("start", "end", F.lit(-1).alias("gain")))
    gains = cut_ranges(new_parts(ranges, ["trace_id"], chunk_ms).select(F.explode(moved).alias("m")).select("m.*"), ["gain"], chunk_ms)
    turns = gains.select("period", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.col("gain").alias("change")),
        F.struct(F.col("end").alias("at"), (-F.col("gain")).alias("change")))).alias("t")).select("period", "t.*")

    # One row: the first and last moment at which a window can start.
    span = ranges.agg(F.min("start").alias("first"), (F.max("end") - length).alias("last")).where("first <= last")
    days = F.sequence(period_of(F.col("first"), MS_PER_DAY), period_of(F.col("last"), MS_PER_DAY))
    day_start = F.col("day") * F.lit(MS_PER_DAY)
    edges = span.select("first", "last", F.explode(days).alias("day")).select(F.explode(F.array(
        F.greatest("first", day_start), F.least("last", day_start + F.lit(MS_PER_DAY - 1)))).alias("at"))
    edges = edges.select(period_of(F.col("at"), chunk_ms).alias("period"), "at", F.lit(0).alias("change"))

    # Within a chunk, busy time counts from that of a window at its start. Days come first in
    # the order, though times imply it, so that the quietest of each is found without sorting again.
    chunk_start = F.col("period") * F.lit(chunk_ms)
    rows = turns.unionByName(edges).select("period", period_of(F.col("at"), MS_PER_DAY).alias("day"),
                                           (F.col("at") - chunk_start).alias("into"), "change")
    upto = Window.partitionBy("period").orderBy("day", "into").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    busy = F.col("into") * F.sum("change").over(upto) - F.sum(F.col("change") * F.col("into")).over(upto)
    quietest = F.min(F.when(F.col("window_start").between(F.col("first"), F.col("last")), F.struct("busy", "window_start")))
    chunks = rows.select("period", "day", (F.col("into") + chunk_start).alias("window_start"), busy.alias("busy"),
                         (-F.col("change") * F.col("into")).alias("gained")) \
        .crossJoin(F.broadcast(span)).groupBy("period", "day").agg(F.sum("gained").alias("gained"), quietest.alias("quietest"))
    earlier = Window.orderBy("period").rangeBetween(Window.unboundedPreceding, -1)
    best = chunks.withColumn("earlier", F.coalesce(F.sum("gained").over(earlier), F.lit(0))).where("quietest IS NOT NULL") \
        .groupBy("day").agg(F.min(F.struct((F.col("earlier") + F.col("quietest.busy")).alias("busy_ms"), "quietest.window_start")).alias("best")) \
        .select("day", "best.*")

    # A row per day and window, so few that phases need not be moved to find those in a window.
    stop = F.col("window_start") + length
    touched = best.select("day", "window_start", F.explode(F.sequence("day", period_of(stop - 1, MS_PER_DAY))).alias("on"))
    with_jobs = filters.phases_with_jobs(active).select("start_time", "end_time", "jobs", F.explode(F.sequence(
        period_of(F.col("start_time"), MS_PER_DAY), period_of(F.col("end_time") - 1, MS_PER_DAY))).alias("on"))
    disturbed = with_jobs.join(F.broadcast(touched), "on").where((F.col("start_time") < stop) & (F.col("end_time") > F.col("window_start"))) \
        .select("day", F.explode(token_set("jobs")).alias("job")).groupBy("day").agg(F.count_distinct("job").alias("jobs"))
    return best.join(disturbed, "day", "left").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "window_start", "busy_ms", F.coalesce("jobs", F.lit(0)).alias("jobs"))
