"""What follows what: the order of phases within a trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phasewise.functions.timecut import MS_PER_HOUR
from phasewise.operators import filters
from phasewise.operators.sweep import period_of


def pattern_transition_counts(phases: DataFrame, chunk_ms: int = MS_PER_HOUR) -> DataFrame:
    """How often one set of access patterns follows another within a trace:
    ``from_patterns, to_patterns, transitions``.

    Phases are active ones with at least one pattern, exact repeats once, in
    order of start, end and set; idle phases and gaps between don't matter. A
    set is its distinct patterns in order, joined by commas, and may follow
    itself.

    A trace is never sorted as a whole: phases are put in order within chunks
    of ``chunk_ms``, and only each chunk's first and last phase are compared
    with those of its neighbours.
    """
    tokens = F.array_distinct(F.filter("patterns", lambda p: p.isNotNull()))
    rows = filters.exact_repeats_removed(filters.active_phases(phases)).where(F.size(tokens) > 0).select(
        "trace_id", period_of(F.col("start_time"), chunk_ms).alias("chunk"),
        F.struct("start_time", "end_time", F.array_join(F.array_sort(tokens), ",").alias("set")).alias("phase"))
    in_chunk = Window.partitionBy("trace_id", "chunk").orderBy("phase")
    within = rows.select(F.col("phase.set").alias("from_patterns"), F.lead("phase.set").over(in_chunk).alias("to_patterns"))
    chunks = rows.groupBy("trace_id", "chunk").agg(F.min("phase").alias("first"), F.max("phase").alias("last"))
    across = chunks.select(F.col("last.set").alias("from_patterns"),
                           F.lead("first.set").over(Window.partitionBy("trace_id").orderBy("chunk")).alias("to_patterns"))
    return within.unionByName(across).where("to_patterns IS NOT NULL") \
        .groupBy("from_patterns", "to_patterns").agg(F.count(F.lit(1)).alias("transitions"))
