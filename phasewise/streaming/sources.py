"""Streaming readers over landing folders of Parquet files.

Files are taken oldest first. A micro-batch takes as many as fit its bound in
bytes, one at least, so that many small files cost no more than a few large ones.
A bound in files may be given instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from phasewise.schema import JOB_RECORDS, PHASES, TRACE_LINES

BATCH_BYTES = 512 * 1024 * 1024


def _stream(spark: SparkSession, schema: StructType, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    bound = {"maxBytesPerTrigger": BATCH_BYTES} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    return spark.readStream.schema(schema).options(**bound).parquet(landing)


def phase_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Phase rows arriving as Parquet files in ``landing``."""
    return _stream(spark, PHASES, landing, max_files_per_trigger)


def trace_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered trace lines arriving as Parquet files in ``landing``."""
    return _stream(spark, TRACE_LINES, landing, max_files_per_trigger)


def job_record_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scheduler records arriving as Parquet files in ``landing``."""
    return _stream(spark, JOB_RECORDS, landing, max_files_per_trigger)
