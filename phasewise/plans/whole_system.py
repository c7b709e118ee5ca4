"""The phases of all storage traces, combined into phases of the file system."""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phasewise.functions.timecut import MS_PER_HOUR
from phasewise.functions.tokens import token_set
from phasewise.operators import filters
from phasewise.operators.sweep import new_parts, period_of


def _sets_over_time(changes: pd.DataFrame) -> pd.DataFrame:
    """The patterns active from each change on, within one period."""
    ordered = changes.sort_values("at", kind="stable")
    active: set[str] = set()
    starts, sets = [], []
    for at, own in groupby(zip(ordered["at"], ordered["pattern"], strict=True), key=lambda change: change[0]):
        active ^= {pattern for _, pattern in own}
        starts.append(at)
        sets.append(sorted(active))
    return pd.DataFrame({"period": ordered["period"].iloc[0], "start_time": starts, "patterns": sets})


def file_system_phases(phases: DataFrame, chunk_ms: int = MS_PER_HOUR) -> DataFrame:
    """Phases of the whole file system: the longest stretches in which the same
    patterns are active on any trace, as ``start_time, end_time, duration,
    patterns, npatterns``.

    They follow one another without gaps from the first active phase to the last;
    where none is active, the list is empty. Active phases count by their bounds,
    those that end before they start not at all.

    Time is swept in chunks of ``chunk_ms``. A chunk holds only the moments at
    which a pattern starts or stops on the file system as a whole, however many
    traces there are. Chunks are joined through a table with a row for each.
    """
    rows = filters.active_phases(phases).where("end_time > start_time").select(
        F.explode(token_set("patterns")).alias("pattern"), F.col("start_time").alias("start"), "end_time")
    longest = rows.groupBy("pattern", "start").agg(F.max("end_time").alias("end"))
    bounds = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                     F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = new_parts(longest, ["pattern"], chunk_ms).select("period", "pattern", F.explode(bounds).alias("b")) \
        .groupBy("period", "pattern", F.col("b.at").alias("at")).agg(F.sum("b.change").alias("change")).where("change <> 0")
    swept = changes.select("period", "pattern", "at").groupBy("period").applyInPandas(
        _sets_over_time, "period long, start_time long, patterns array<string>")
    # All patterns stop at the end of a chunk; what the next one starts with counts.
    points = swept.groupBy("start_time").agg(F.max_by("patterns", "period").alias("patterns")) \
        .withColumn("chunk", period_of(F.col("start_time"), chunk_ms))

    in_chunk, chunks = Window.partitionBy("chunk").orderBy("start_time"), Window.orderBy("chunk")
    carried = points.groupBy("chunk").agg(F.max_by("patterns", "start_time").alias("last")) \
        .select("chunk", F.lag("last").over(chunks).alias("carried"))
    before = F.coalesce(F.lag("patterns").over(in_chunk), "carried", F.array().cast("array<string>"))
    changed = points.join(carried, "chunk").withColumn("before", before).where("patterns <> before")
    following = changed.groupBy("chunk").agg(F.min("start_time").alias("first")) \
        .select("chunk", F.lead("first").over(chunks).alias("following"))
    ended = changed.join(following, "chunk").withColumn("end_time", F.coalesce(F.lead("start_time").over(in_chunk), "following"))
    return ended.where("end_time IS NOT NULL").select(
        "start_time", "end_time", (F.col("end_time") - F.col("start_time")).cast("double").alias("duration"),
        "patterns", F.size("patterns").alias("npatterns"))
