"""Continuously maintained phase analyses.

* :func:`start_job_time_totals` and :func:`start_idle_time_by_trace` keep
  running totals in Spark's state store and emit the updated keys after each
  micro-batch; :func:`read_latest` folds the emitted updates into the
  current table.
* :func:`start_time_ranges_with_patterns` appends qualifying phases to a
  Parquet sink.
* :func:`start_hourly_pattern_time` keeps per-(hour, pattern) time and emits an
  hour once it is closed, 24 hours after it ends in ingestion time.
* :func:`start_user_io_time` credits phase time to users while scheduler
  records still arrive, and moves it when a job turns out to be another user's.
* :func:`start_trace_ingest` parses delivered text per micro-batch into the line
  table, whose readers see each file's latest delivery.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from phasewise.functions.timecut import MS_PER_HOUR
from phasewise.operators import filters
from phasewise.operators.intervals import cut_by_hour
from phasewise.plans.timeline import DEFAULT_WANTED_PATTERNS
from phasewise.sources.trace_text import ingest_trace_text

# Hours close this long after they end, measured in ingestion time.
HOUR_CLOSE_DELAY_MS = 24 * MS_PER_HOUR
# Rows of one load carry one ingestion time and may come in several files. Without
# a delay, the first file would make the others late.
INGEST_DELAY = "10 minutes"


def _batch_writer(out: str):
    """foreachBatch sink writing batch ``n`` to ``<out>/batch_id=<n>``, overwriting
    that folder only, so a replayed batch is idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def read_latest(spark: SparkSession, out: str, key: str | Sequence[str]) -> DataFrame:
    """Current value per key from a folder of per-batch updates: the row of the
    highest batch id.  A partial ``max`` over a struct, so no key is gathered
    into one task."""
    keys = [key] if isinstance(key, str) else list(key)
    updates = spark.read.parquet(out)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    best = updates.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("__r"))
    return best.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in values])


def start_job_time_totals(phases: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Per-job phase time totals, updated after each micro-batch."""
    rows = phases.where((F.col("njobs") != 0) & F.col("duration").isNotNull()) \
        .select(F.explode("jobs").alias("job"), "duration")
    totals = rows.groupBy("job").agg(F.sum("duration").alias("total"), F.count(F.lit(1)).alias("phases"))
    return (totals.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def start_idle_time_by_trace(phases: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per-trace idle phase count and idle time, updated after each micro-batch."""
    idle = filters.idle_phases(phases)
    totals = idle.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("idle_phases"),
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("idle_time"))
    return (totals.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def start_time_ranges_with_patterns(phases: DataFrame, out: str, checkpoint: str,
                                    wanted: Sequence[str] = DEFAULT_WANTED_PATTERNS,
                                    trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving phase holding all wanted patterns to a Parquet sink."""
    found = filters.phases_with_patterns(phases, wanted).select("trace_id", "start_time", "end_time", "patterns")
    return (found.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


HOURLY_STATE = "active_ms long, close_at long"
HOURLY_OUTPUT = "hour_ms long, pattern string, active_ms long"
HOURLY_PIECES = "hour_ms long, pattern string, in_time boolean, overlap long, ingested long"


def _summed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per hour, pattern and ``in_time`` of a task: the sum of ``overlap``
    and the latest ``ingested``."""
    columns, total = ["hour_ms", "pattern", "in_time", "overlap", "ingested"], []
    for batch in batches:
        rows = pa.concat_tables([*total, pa.Table.from_arrays(batch.columns, columns)])
        summed = rows.group_by(columns[:3]).aggregate([("overlap", "sum"), ("ingested", "max")])
        total = [summed.select([*columns[:3], "overlap_sum", "ingested_max"]).rename_columns(columns)]
    for table in total:
        yield from table.combine_chunks().to_batches()


def _hourly_state(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Accumulate one (hour, pattern); emit it when its close time has passed."""
    hour_ms, pattern = key
    if state.hasTimedOut:
        active_ms, _ = state.get
        state.remove()
        if active_ms > 0:
            yield pd.DataFrame({"hour_ms": [hour_ms], "pattern": [pattern],
                                "active_ms": [active_ms]})
        return
    active_ms = state.get[0] if state.exists else 0
    for pdf in pieces:
        active_ms += int(pdf["overlap"].sum())
    close_at = int(hour_ms) + MS_PER_HOUR + HOUR_CLOSE_DELAY_MS
    state.update((active_ms, close_at))
    state.setTimeoutTimestamp(close_at)


def start_hourly_pattern_time(phases: DataFrame, out: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Hourly active time per pattern, each hour emitted once closed.

    A row's overlap with an hour counts only when the row was ingested before
    the hour's end plus 24 hours.  The watermark follows ``ingested_at``
    (rows arrive in ingestion order), and an hour's state times out once the
    watermark passes its close time; no qualifying row can arrive after that.
    Each task sums its rows first, so the shuffle and the state get a row per
    hour and pattern of a task, however many phases arrive.
    """
    pieces = cut_by_hour(filters.active_phases(phases), "start_time", "end_time", keep=("patterns", "ingested_at"))
    in_time = F.col("ingested_at") < F.timestamp_millis(F.col("hour_ms") + F.lit(MS_PER_HOUR + HOUR_CLOSE_DELAY_MS))
    summed = pieces.select(
        (F.col("period") * F.lit(MS_PER_HOUR)).alias("hour_ms"), F.explode("patterns").alias("pattern"), "overlap", "ingested_at",
    ).select("hour_ms", "pattern", in_time.alias("in_time"), "overlap", F.unix_micros("ingested_at").alias("ingested")) \
        .mapInArrow(_summed_pieces, HOURLY_PIECES).withColumn("ingested_at", F.timestamp_micros("ingested"))
    # Rows that came too late still move the watermark, so they are left out after it.
    summed = summed.withWatermark("ingested_at", INGEST_DELAY).where(in_time).select("hour_ms", "pattern", "overlap", "ingested_at")
    closed = summed.groupBy("hour_ms", "pattern").applyInPandasWithState(
        _hourly_state, HOURLY_OUTPUT, HOURLY_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    closed = closed.select(F.timestamp_millis("hour_ms").alias("hour"), "pattern", "active_ms")
    return (closed.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def start_user_io_time(phases: DataFrame, records: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Phase time per submitting user, from a stream of phases and one of
    scheduler records; read it with :func:`read_user_io_time`.

    Each job's time and current record are kept in Spark's state store. Whatever
    order the rows arrive in, the last record names the user of all of the job's
    time. After each micro-batch the users' times are written to a folder of
    that batch, which a replayed batch overwrites.
    """
    tokens = phases.where((F.col("njobs") != 0) & F.col("duration").isNotNull()) \
        .select(F.explode("jobs").alias("job"), F.col("duration").alias("total"), F.lit(1).cast("long").alias("phases"))
    owners = records.select(F.col("job_id").cast("string").alias("job"),
                            F.struct("submit_time", "start_time", "end_time", "state", "user_name").alias("record"))
    totals = tokens.unionByName(owners, allowMissingColumns=True).groupBy("job").agg(
        F.sum("total").alias("total"), F.count("phases").alias("phases"), F.max("record").alias("record"))
    users = totals.where("phases > 0").select(F.lower(F.trim("record.user_name")).alias("user_name"), "total")
    write = _batch_writer(out)

    def write_users(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("user_name").agg(F.count(F.lit(1)).alias("jobs"), F.sum("total").alias("total")), batch_id)

    return (users.writeStream.outputMode("complete").foreachBatch(write_users)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_user_io_time(spark: SparkSession, out: str) -> DataFrame:
    """``user_name, jobs, total`` as of the last micro-batch."""
    users = spark.read.schema("user_name string, jobs long, total double, batch_id long").parquet(out)
    last = users.agg(F.max("batch_id").alias("batch_id"))
    return users.join(last, "batch_id", "left_semi").select("user_name", "jobs", "total")


def start_trace_ingest(lines: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving deliveries into the line table, one folder per micro-batch.

    Readers resolve each file's latest delivery over all batches, so lines of
    one delivery may arrive in several. A replayed batch replaces itself.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_trace_text(batch, table, f"stream-{batch_id}")

    return (lines.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
