"""What changes when a trace file is delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phasewise.schema import PHASE_TEXT_COLUMNS


def redelivery_changes(parsed: DataFrame) -> DataFrame:
    """Every delivery of a file but its first, against the one before it.

    ``parsed`` holds the classified lines of all deliveries (see
    :func:`phasewise.sources.trace_text.parse_trace_lines`). Gives the valid
    lines before and after, the new delivery's invalid lines, how many lines
    were added and removed, and the change in active time. Lines are equal if
    all their parsed fields are; their numbers don't matter, and copies count.
    A delivery without valid lines removes all earlier ones.

    Lines meet only those with the same fields, so a large file is spread over
    the cluster. What is known per delivery is one small row.
    """
    valid = F.col("kind") == "valid"
    active = F.when(valid & (F.col("npatterns") != 0), F.col("duration"))
    each = parsed.groupBy("trace_file", "delivered_at").agg(
        F.count(F.when(valid, 1)).alias("lines_after"), F.count(F.when(F.col("kind") == "invalid", 1)).alias("invalid_after"),
        F.coalesce(F.sum(active), F.lit(0.0)).alias("active"))
    by_time = Window.partitionBy("trace_file").orderBy("delivered_at")
    each = each.select("*", F.lag("lines_after").over(by_time).alias("lines_before"), F.lag("active").over(by_time).alias("active_before"),
                       F.lead("delivered_at").over(by_time).alias("next_at"))

    # A line counts for its own delivery, and against the next one.
    sides = F.array_compact(F.array(
        F.when(F.col("lines_before").isNotNull(), F.struct(F.col("delivered_at").alias("at"), F.lit(1).alias("change"))),
        F.when(F.col("next_at").isNotNull(), F.struct(F.col("next_at").alias("at"), F.lit(-1).alias("change")))))
    compared = parsed.where(valid).join(each.select("trace_file", "delivered_at", sides.alias("sides")), ["trace_file", "delivered_at"]) \
        .select("trace_file", *PHASE_TEXT_COLUMNS, F.explode("sides").alias("side"))
    changes = compared.groupBy("trace_file", F.col("side.at").alias("delivered_at"), *PHASE_TEXT_COLUMNS).agg(
        F.sum("side.change").alias("change"))
    totals = changes.groupBy("trace_file", "delivered_at").agg(
        F.sum(F.greatest(F.col("change"), F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed"))
    return each.where("lines_before IS NOT NULL").join(totals, ["trace_file", "delivered_at"], "left").select(
        "trace_file", "delivered_at", "lines_before", "lines_after", "invalid_after",
        F.coalesce("added", F.lit(0)).cast("long").alias("added"), F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        (F.col("active") - F.col("active_before")).alias("active_time_change"))
