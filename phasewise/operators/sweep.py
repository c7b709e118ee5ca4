"""Covered time by sweeping over ranges within short periods.

Ranges are cut at period bounds first. What a range adds to the earlier ones is
then decided inside its period, so no task ever holds more than one key's rows
of one period, however long a range or however busy a key is.

Times are whole numbers of any unit, and ranges are half-open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasewise.functions.timecut import MS_PER_HOUR


def period_of(time: Column, length: int) -> Column:
    """Index of the period that holds a time, exact for any whole number."""
    return ((time - F.pmod(time, F.lit(length))) / F.lit(length)).cast("long")


def cut_ranges(ranges: DataFrame, key: Sequence[str], length: int) -> DataFrame:
    """``key, period, start, end``: the parts of each range in each period."""
    periods = F.sequence(period_of(F.col("start"), length), period_of(F.col("end") - 1, length))
    cut = ranges.where("end > start").select(*key, "start", "end", F.explode(periods).alias("period"))
    low = F.col("period") * F.lit(length)
    return cut.select(*key, "period", F.greatest("start", low).alias("start"), F.least("end", low + F.lit(length)).alias("end"))


def _reach(key: Sequence[str]) -> Column:
    """The furthest end of the rows before this one in its period."""
    before = Window.partitionBy(*key, "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.max("end").over(before), F.col("start"))


def new_parts(ranges: DataFrame, key: Sequence[str], length: int = MS_PER_HOUR) -> DataFrame:
    """What ``ranges(key, start, end)`` cover, each time once: ``key, period,
    start, end``, disjoint for each key and cut at period bounds. Within a period,
    ranges that touch or overlap make one part, so there are as many as gaps."""
    period = Window.partitionBy(*key, "period")
    in_order = period.orderBy("start", "end")
    parts = cut_ranges(ranges, key, length) \
        .withColumn("reach", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("last", F.max("end").over(period))
    # A part ends where the ranges before the next one reach.
    return parts.where("reach IS NULL OR start > reach") \
        .select(*key, "period", "start", F.coalesce(F.lead("reach").over(in_order), "last").alias("end"))


def covered_before(ranges: DataFrame, points: DataFrame, key: Sequence[str], length: int = MS_PER_HOUR) -> DataFrame:
    """``points(key, time, ...)`` with ``covered``: how much of the time before
    each is covered by at least one of ``ranges(key, start, end)`` of its key.

    The time covered between two points is the difference of their values, so a
    long stretch costs no more than a short one. Points are swept with the
    ranges of their period; whole periods before are added from one small row
    per key and period.
    """
    carried = [c for c in points.columns if c not in key]
    marks = points.select(*key, period_of(F.col("time"), length).alias("period"), F.col("time").alias("start"),
                          F.col("time").alias("end"), F.struct(*carried).alias("point"))
    rows = cut_ranges(ranges, key, length).unionByName(marks, allowMissingColumns=True).withColumn("reach", _reach(key)) \
        .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reach")))
    upto = Window.partitionBy(*key, "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = rows.withColumn("sum", F.sum("new").over(upto)).where("point IS NOT NULL")
    earlier = Window.partitionBy(*key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy(*key, "period").agg(F.sum("new").alias("new")).select(
        *key, "period", F.sum("new").over(earlier).alias("earlier"))
    # What reaches beyond the point lies after it: all rows so far began before.
    covered = F.coalesce("earlier", F.lit(0)) + F.col("sum") - F.greatest(F.lit(0), F.col("reach") - F.col("start"))
    return swept.join(whole, [*key, "period"], "left").select(*key, "point.*", covered.alias("covered"))
