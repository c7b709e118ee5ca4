"""Distribution profiles: summary statistics, quartiles and equal-width histogram.

A profile of the non-null values ``v`` of a group holds ``n``, ``min``,
``max``, ``mean``, the quartiles ``q1``, ``median``, ``q3`` (ascending value
at 0-based rank ``floor(n*p)``, no interpolation) and ``bins`` equal-width
buckets.  In doubles, bucket ``b`` has ``lower = min + b*(max-min)/bins``,
``upper`` = the next lower edge and ``max`` for the last bucket; a value goes
to bucket ``min(floor((v-min)/(max-min)*bins), bins-1)``.  A constant group
has a single bucket ``[v, v]``; a group without values has no profile.

The result is flat: one row per group and bucket, the profile columns
repeated on each.  Statistics, quartiles and buckets are all derived from one
``(group, value, count)`` aggregate, whose shuffle Spark reuses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phasewise.operators.ranking import _with_ranges, clean_values, value_counts, values_at_probs

QUARTILES = ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))


def _keys(by: Sequence[str] | str) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _join_per_group(big: DataFrame, per_group: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Join a per-group table onto rows of that group.

    With no grouping the per-group table has exactly one row, so broadcasting
    it is bounded; otherwise adaptive execution picks the strategy from the
    measured size and splits a skewed group.
    """
    if not by:
        return big.crossJoin(F.broadcast(per_group))
    return big.join(per_group, on=by, how=how)


def _bounds_per_range(ranged: DataFrame, by: list[str]) -> DataFrame:
    """Smallest and largest value of each group, on a row for each of its ranges."""
    group = Window.partitionBy(*by)
    sizes = ranged.groupBy(*by, "__rid").agg(F.min("v").alias("min"), F.max("v").alias("max"), F.sum("c").alias("n"))
    return sizes.select(*by, "__rid", F.min("min").over(group).alias("min"), F.max("max").over(group).alias("max"), "n") \
        .where(F.col("n") > 0).drop("n")


def bucket_index(v, lo, hi, bins: int):
    """Bucket of ``v`` among ``bins`` equal-width buckets over ``[lo, hi]``."""
    return F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((v - lo) / (hi - lo) * F.lit(bins)), F.lit(bins - 1))
    ).cast("int")


def bucket_grid(bounds: DataFrame, bins: int, by: list[str]) -> DataFrame:
    """Every bucket of every group with its edges, from ``(by, min, max)``."""
    lo, hi = F.col("min"), F.col("max")
    buckets = F.when(hi == lo, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
    grid = bounds.select(*by, "min", "max", F.explode(buckets).alias("bucket"))
    b = F.col("bucket")
    return grid.withColumn("lower", lo + b * (hi - lo) / F.lit(bins)).withColumn(
        "upper",
        F.when((hi == lo) | (b == bins - 1), hi).otherwise(lo + (b + 1) * (hi - lo) / F.lit(bins)),
    )


def _check_bins(bins: int) -> None:
    if int(bins) != bins or bins < 1:
        raise ValueError(f"bins must be a positive integer, got {bins!r}")


def histogram(df: DataFrame, col: str, bins: int = 5, by: Sequence[str] | str = ()) -> DataFrame:
    """Equal-width histogram per group: ``(by, bucket, lower, upper, n)``; empty buckets included."""
    _check_bins(bins)
    by = _keys(by)
    vc = value_counts(clean_values(df, col, by), by)
    # A global aggregate over no values yields one null row: keep groups with values only.
    bounds = vc.groupBy(*by).agg(F.min("v").alias("min"), F.max("v").alias("max")).where(F.col("min").isNotNull())
    counts = _join_per_group(vc, bounds, by) \
        .withColumn("bucket", bucket_index(F.col("v"), F.col("min"), F.col("max"), bins)) \
        .groupBy(*by, "bucket").agg(F.sum("c").alias("n"))
    grid = bucket_grid(bounds, bins, by)
    return grid.join(counts, on=[*by, "bucket"], how="left") \
        .select(*by, "bucket", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def distribution(df: DataFrame, col: str, bins: int = 5, by: Sequence[str] | str = ()) -> DataFrame:
    """Flat profile per group: ``by`` + n, min, max, mean, q1, median, q3,
    bucket, lower, upper, bucket_n."""
    _check_bins(bins)
    by = _keys(by)
    vc = value_counts(clean_values(df, col, by), by)
    ranged = _with_ranges(vc, by) if by else vc
    stats = ranged.groupBy(*by).agg(
        F.sum("c").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
    ).where(F.col("n") > 0)
    picked = values_at_probs(vc, [p for p, _ in QUARTILES], by)
    quartiles = picked.groupBy(*by).agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name) for p, name in QUARTILES]
    )
    # Rows dealt out by range stay where they are when they meet the bounds of their group.
    counts = (_join_per_group(ranged, _bounds_per_range(ranged, by), [*by, "__rid"]) if by
              else _join_per_group(vc, stats.select("min", "max"), by)) \
        .withColumn("bucket", bucket_index(F.col("v"), F.col("min"), F.col("max"), bins)) \
        .groupBy(*by, "bucket").agg(F.sum("c").alias("bucket_n"))
    profile = stats.join(quartiles, on=by, how="inner") if by else stats.crossJoin(quartiles)
    grid = bucket_grid(profile, bins, [*by, "n", "mean", *[name for _, name in QUARTILES]])
    return grid.join(counts, on=[*by, "bucket"], how="left").select(
        *by, "n", "min", "max", "mean", "q1", "median", "q3", "bucket", "lower", "upper",
        F.coalesce(F.col("bucket_n"), F.lit(0)).cast("long").alias("bucket_n"),
    )
