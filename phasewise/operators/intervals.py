"""Interval algebra on phase time ranges: merging, gaps, period cuts.

Merging touching or overlapping ranges per key is a running maximum over the
ranges sorted by start.  Sorting a whole key in one task does not survive a
key that holds a third of all rows, so the sweep is split by *time chunks*
(the chunk of a range is that of its start):

1. inside each ``(key, chunk)``, ranges are merged by a window sweep;
2. a small per-chunk table carries, for each chunk, the furthest end reached
   by any earlier chunk of the same key, and the start of the last merged
   range begun in an earlier chunk;
3. a chunk-local range joins the merged range of an earlier chunk when it
   starts at or before that furthest end; otherwise it begins a new one;
4. merged ranges are the groups of step 3, aggregated by their first start.

Only step 2 looks across chunks, and its table has one row per key and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasewise.functions.timecut import MS_PER_DAY, MS_PER_HOUR, overlap_ms, period_index_range

DEFAULT_CHUNK_MS = MS_PER_HOUR


def _keys(key: Sequence[str] | str) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _chunk(start: str, chunk_ms: int) -> Column:
    """Time chunk of a start. Never null, so that no join adds a null filter
    that would keep Spark from reusing a shuffle."""
    return F.coalesce(F.floor(F.col(start) / F.lit(chunk_ms)).cast("long"), F.lit(0).cast("long"))


def merge_ranges(df: DataFrame, key: Sequence[str] | str, start: str = "start", end: str = "end",
                 weight: str | None = None, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Merge ranges ``[start, end]`` (``start <= end``) that overlap or touch, per key.

    Ranges with a null key or start are left out.
    Returns ``(key, range_start, range_end, members)`` where ``members`` sums
    ``weight`` (1 per row when ``weight`` is None) over the merged rows.
    """
    k = _keys(key)
    w = F.col(weight) if weight else F.lit(1).cast("long")
    rows = df.select(*k, F.col(start).alias("__s"), F.col(end).alias("__e"), w.alias("__w")) \
        .dropna(subset=[*k, "__s"]).withColumn("__chunk", _chunk("__s", chunk_ms))

    # 1. Sweep inside each (key, chunk).
    sweep = Window.partitionBy(*k, "__chunk").orderBy("__s", "__e")
    before = sweep.rowsBetween(Window.unboundedPreceding, -1)
    upto = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__reach", F.max("__e").over(before)) \
        .withColumn("__new", F.col("__reach").isNull() | (F.col("__s") > F.col("__reach"))) \
        .withColumn("__grp", F.sum(F.col("__new").cast("long")).over(upto))
    local = rows.groupBy(*k, "__chunk", "__grp").agg(
        F.min("__s").alias("__rs"), F.max("__e").alias("__re"), F.sum("__w").alias("__m"))

    # 2. Furthest end reached by earlier chunks of the same key.
    chunks = local.groupBy(*k, "__chunk").agg(F.max("__re").alias("__chunk_end"))
    earlier = Window.partitionBy(*k).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("__prior_end", F.max("__chunk_end").over(earlier)).drop("__chunk_end")

    # 3. A chunk-local range opens a new merged range unless an earlier chunk reaches it.
    local = local.join(chunks, on=[*k, "__chunk"]) \
        .withColumn("__opens", F.col("__prior_end").isNull() | (F.col("__rs") > F.col("__prior_end")))
    openers = local.groupBy(*k, "__chunk").agg(
        F.max(F.when(F.col("__opens"), F.col("__rs"))).alias("__last_open"))
    openers = openers.withColumn("__prior_open", F.max("__last_open").over(earlier)).drop("__last_open")
    in_chunk = Window.partitionBy(*k, "__chunk").orderBy("__rs") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.join(openers, on=[*k, "__chunk"]).withColumn(
        "__gid",
        F.coalesce(F.max(F.when(F.col("__opens"), F.col("__rs"))).over(in_chunk), F.col("__prior_open")),
    )

    # 4. Merged ranges.
    return local.groupBy(*k, "__gid").agg(
        F.min("__rs").alias("range_start"), F.max("__re").alias("range_end"), F.sum("__m").alias("members"),
    ).drop("__gid")


def gaps_between(merged: DataFrame, key: Sequence[str] | str, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Uncovered stretches between consecutive merged ranges of each key.

    ``merged`` holds disjoint, non-touching ``(key, range_start, range_end)``.
    The next range's start is looked up inside the range's chunk, or for the
    last range of a chunk in the first range of the next non-empty chunk.
    Returns ``(key, gap_start, gap_end, gap_ms)``.
    """
    k = _keys(key)
    r = merged.withColumn("__chunk", _chunk("range_start", chunk_ms))
    chunk_first = r.groupBy(*k, "__chunk").agg(F.min("range_start").alias("__first"))
    following = Window.partitionBy(*k).orderBy("__chunk")
    chunk_first = chunk_first.withColumn("__next_chunk_first", F.lead("__first").over(following)).drop("__first")
    in_chunk = Window.partitionBy(*k, "__chunk").orderBy("range_start")
    r = r.withColumn("__next", F.lead("range_start").over(in_chunk)) \
        .join(chunk_first, on=[*k, "__chunk"]) \
        .withColumn("gap_end", F.coalesce(F.col("__next"), F.col("__next_chunk_first")))
    return r.where(F.col("gap_end").isNotNull() & (F.col("gap_end") > F.col("range_end"))).select(
        *k, F.col("range_end").alias("gap_start"), "gap_end",
        (F.col("gap_end") - F.col("range_end")).alias("gap_ms"),
    )


def cut_by_period(df: DataFrame, start: str, end: str, period_ms: int,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per period a ``[start, end)`` range with ``end > start`` overlaps:
    ``keep`` columns, ``period`` index and ``overlap`` in ms."""
    s, e = F.col(start), F.col(end)
    pieces = df.where(e > s).select(*keep, s.alias("__s"), e.alias("__e"),
                                    F.explode(period_index_range(s, e, period_ms)).alias("period"))
    return pieces.select(*keep, "period",
                         overlap_ms(F.col("__s"), F.col("__e"), F.col("period"), period_ms).alias("overlap"))


def cut_by_hour(df: DataFrame, start: str, end: str, keep: Sequence[str] = ()) -> DataFrame:
    return cut_by_period(df, start, end, MS_PER_HOUR, keep)


def cut_by_day(df: DataFrame, start: str, end: str, keep: Sequence[str] = ()) -> DataFrame:
    return cut_by_period(df, start, end, MS_PER_DAY, keep)
