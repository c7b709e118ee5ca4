"""Reading phase text straight from files, as the original batch programs did.

``spark.read.text`` splits files across tasks by byte ranges, so large files
are read in parallel.  The file path and modification time come from the
file metadata; text files carry no line numbers, so ``line_no`` is null and
bad lines are named by file and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.schema import PHASE_TEXT_COLUMNS
from phasewise.sources.trace_text import parse_trace_lines, strict_phases, valid_phases


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as (trace_file, delivered_at, line_no, line)."""
    raw = spark.read.text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("trace_file"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_phase_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Typed phases from ``;``-delimited text files.

    Headers (first field ``start``) are dropped wherever they occur and blank
    lines skipped.  With ``strict`` an invalid line fails the job, as in the
    original programs; otherwise invalid lines are left out (see
    :func:`phasewise.sources.trace_text.invalid_lines` for a quarantine).
    Returns ``trace_file`` and the nine phase fields.
    """
    lines = read_text_lines(spark, path)
    if strict:
        return strict_phases(lines, latest_only=False).select("trace_file", *PHASE_TEXT_COLUMNS)
    return valid_phases(parse_trace_lines(lines)).select("trace_file", *PHASE_TEXT_COLUMNS)
