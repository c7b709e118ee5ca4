"""Exact order statistics without a global sort in one task.

The k-th smallest value of a group is found in two levels:

1. count rows per ``(group, value)``;
2. map each value of a large group to a *range id* that never decreases as the
   value grows: a logarithmic one, so heavy tails spread over many ranges, plus a
   linear position, so values far from zero but close together do too. A smaller
   group is one range, so it stays together;
3. prefix-sum the small table of per-range counts inside each group;
4. only in the ranges that hold a wanted rank, run a cumulative count over
   the distinct values, partitioned by ``(group, range)``.

Copies of one value collapse in step 1, so a value held by a third of all rows
costs one row; the windows only ever sort one range's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Range ids per unit of log1p(|value|): about 1.6% relative width per range.
RANGE_RESOLUTION = 64
# Linear positions between a group's smallest and largest value.
LINEAR_RANGES = 4096
# Groups with as many rows are split into ranges.
LARGE_GROUP = 1 << 20
# Ranks produced per task-sized slice when numbering a very common value.
RANK_SLICE = 1 << 20
_ALL = "__all"


def range_id(v: Column, lo: Column, hi: Column) -> Column:
    """Monotone (non-decreasing) range id of a double within ``[lo, hi]``."""
    scale = F.signum(v) * F.floor(F.log1p(F.abs(v)) * F.lit(RANGE_RESOLUTION))
    # Halves, as the difference of two large doubles may be infinite.
    width = hi / 2 - lo / 2
    position = F.when(width > 0, F.floor((v / 2 - lo / 2) / width * F.lit(LINEAR_RANGES))).otherwise(F.lit(0))
    # Never null, so that no join adds a null filter that would keep Spark from reusing a shuffle.
    return F.coalesce((scale + position).cast("long"), F.lit(0).cast("long"))


def _with_ranges(vc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``vc`` with the range id of each value in its group as ``__rid``. Groups are
    dealt out by range, so that all steps on a range share one shuffle."""
    # Large groups are few, so the table of bounds is small enough to broadcast.
    bounds = vc.groupBy(*by).agg(F.min("v").alias("__lo"), F.max("v").alias("__hi"), F.sum("c").alias("__rows")) \
        .where(F.col("__rows") >= (LARGE_GROUP if by else 1)).drop("__rows")
    rid = range_id(F.col("v"), F.col("__lo"), F.col("__hi"))
    if not by:
        return vc.crossJoin(F.broadcast(bounds)).withColumn("__rid", rid).drop("__lo", "__hi")
    bounded = vc.join(F.broadcast(bounds), on=list(by), how="left")
    return bounded.withColumn("__rid", F.when(F.col("__lo").isNotNull(), rid).otherwise(F.lit(0).cast("long"))) \
        .drop("__lo", "__hi").repartition(*by, "__rid")


def _keys(by: Sequence[str] | str) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def clean_values(df: DataFrame, col: str, by: Sequence[str] | str = ()) -> DataFrame:
    """``by`` columns and the value as a double ``v``; null and non-finite values
    and rows with a null group key are left out."""
    by = _keys(by)
    v = F.col(col).cast("double")
    cond = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    for k in by:
        cond = cond & F.col(k).isNotNull()
    return df.select(*by, v.alias("v")).where(cond)


def value_counts(values: DataFrame, by: Sequence[str] | str = ()) -> DataFrame:
    """Rows per ``(by, v)`` as ``c``: the base every order statistic starts from."""
    return values.groupBy(*_keys(by), "v").agg(F.count(F.lit(1)).alias("c"))


def _with_group(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, by
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _range_table(vc: DataFrame, g: list[str]) -> DataFrame:
    """Per ``(group, range)``: first and past-the-end ranks, and the group size."""
    # Ranges follow one another by their smallest value, too. With it, this reads the
    # same columns as the other steps, and Spark reuses their shuffle.
    per_range = vc.groupBy(*g, "__rid").agg(F.sum("c").alias("__rc"), F.min("v").alias("__low"))
    upto = Window.partitionBy(*g).orderBy("__low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    return per_range.withColumn("__end", F.sum("__rc").over(upto)) \
        .withColumn("__n", F.sum("__rc").over(whole)) \
        .withColumn("__start", F.col("__end") - F.col("__rc")).drop("__rc", "__low")


def _pick(vc: DataFrame, hits: DataFrame, g: list[str]) -> DataFrame:
    """Values at the ranks of ``hits`` (``g, __rid, __start, rank, ...``): a
    cumulative count over the distinct values of the hit ranges only."""
    wanted = hits.select(*g, "__rid", "__start").distinct()
    in_range = vc.join(wanted, on=[*g, "__rid"])
    by_value = Window.partitionBy(*g, "__rid").orderBy("v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_range = in_range.withColumn("__cum", F.col("__start") + F.sum("c").over(by_value)) \
        .select(*g, "__rid", "v", "c", "__cum")
    return hits.join(in_range, on=[*g, "__rid"]) \
        .where((F.col("rank") >= F.col("__cum") - F.col("c")) & (F.col("rank") < F.col("__cum"))) \
        .withColumnRenamed("v", "value") \
        .drop("__rid", "__start", "__cum", "c")


def values_at_ranks(vc: DataFrame, targets: DataFrame, by: Sequence[str] | str = ()) -> DataFrame:
    """Value at each wanted 0-based ``rank`` of its group.

    ``vc`` holds ``(by, v, c)`` from :func:`value_counts`; ``targets`` holds
    ``(by, rank, ...)``.  Returns the target rows that fall inside their group,
    with ``value`` added.
    """
    by = _keys(by)
    vc, g = _with_group(_with_ranges(vc, by), by)
    targets, _ = _with_group(targets, by)
    ranges = _range_table(vc, g)
    hits = targets.join(ranges, on=g) \
        .where((F.col("rank") >= F.col("__start")) & (F.col("rank") < F.col("__end"))) \
        .drop("__end", "__n")
    picked = _pick(vc, hits, g)
    return picked.drop(_ALL) if not by else picked


def values_at_probs(vc: DataFrame, probs: Sequence[float], by: Sequence[str] | str = ()) -> DataFrame:
    """``(by, p, rank, value)``: the value at 0-based rank ``floor(n*p)`` of each
    group (``n-1`` for ``p = 1``).  The wanted ranks are found directly in the
    per-range table, which already knows each group's size."""
    probs = _check_probs(probs)
    by = _keys(by)
    vc, g = _with_group(_with_ranges(vc, by), by)
    ranges = _range_table(vc, g)
    hits = ranges.select(*g, "__rid", "__start", "__end", "__n",
                         F.explode(F.array(*[F.lit(p) for p in probs])).alias("p")) \
        .withColumn("rank", F.least(F.floor(F.col("__n") * F.col("p")).cast("long"), F.col("__n") - 1)) \
        .where((F.col("rank") >= F.col("__start")) & (F.col("rank") < F.col("__end"))) \
        .drop("__end", "__n")
    picked = _pick(vc, hits, g)
    return picked.drop(_ALL) if not by else picked


def _check_probs(probs: Sequence[float]) -> list[float]:
    probs = [float(p) for p in probs]
    if not probs:
        raise ValueError("probs must hold at least one probability")
    if any(p < 0.0 or p > 1.0 for p in probs):
        raise ValueError(f"probabilities must lie in [0, 1]: {probs}")
    if len(set(probs)) != len(probs):
        raise ValueError(f"probabilities repeat: {probs}")
    return probs


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    by: Sequence[str] | str = ()) -> DataFrame:
    """Ascending value at 0-based rank ``floor(n*p)`` per group and ``p``; the
    largest value for ``p = 1``.  No interpolation: every value occurs in the data."""
    by = _keys(by)
    vc = value_counts(clean_values(df, col, by), by)
    return values_at_probs(vc, probs, by).select(*by, "p", "value")


def value_at_rank(df: DataFrame, col: str, ranks: Sequence[int]) -> DataFrame:
    """The ascending values at the given 0-based ranks; ranks past the end give no row."""
    ranks = [int(r) for r in ranks]
    if not ranks:
        raise ValueError("ranks must hold at least one rank")
    if any(r < 0 for r in ranks) or len(set(ranks)) != len(ranks):
        raise ValueError(f"ranks must be distinct and non-negative: {ranks}")
    vc = value_counts(clean_values(df, col))
    spark = df.sparkSession
    targets = spark.createDataFrame([(r,) for r in ranks], "rank long")
    return values_at_ranks(vc, targets).select("rank", "value")


def ordinal_rank(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Number every non-null value by its ascending position, 0 to n-1.

    Equal values take consecutive numbers.  Each distinct value's first rank
    comes from per-range prefix sums; a very common value is numbered in
    slices of :data:`RANK_SLICE` spread over the cluster.
    """
    name = name or col
    vc = _with_ranges(value_counts(clean_values(df, col)))
    per_range = vc.groupBy("__rid").agg(F.sum("c").alias("__rc"))
    # One row per range id: at most a few tens of thousands for any double, so
    # the single-partition prefix sum and the broadcast are bounded.
    upto = Window.orderBy("__rid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_range = per_range.withColumn("__base", F.sum("__rc").over(upto) - F.col("__rc")).drop("__rc")
    by_value = Window.partitionBy("__rid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = vc.join(F.broadcast(per_range), "__rid") \
        .withColumn("__first", F.col("__base") + F.sum("c").over(by_value) - F.col("c"))
    slices = firsts.select(
        "v", "c", "__first",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("c") - 1) / F.lit(RANK_SLICE)).cast("long")))
        .alias("__slice"),
    ).repartition("v", "__slice")
    lo = F.col("__first") + F.col("__slice") * F.lit(RANK_SLICE)
    hi = F.col("__first") + F.least(F.col("c"), (F.col("__slice") + 1) * F.lit(RANK_SLICE)) - 1
    return slices.select(F.explode(F.sequence(lo, hi)).alias("rank"), F.col("v").alias(name))
