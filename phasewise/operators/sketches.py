"""Approximate aggregates: mergeable sketches with stated error bounds.

Both are ordinary partial/final aggregates, so they scale like a sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most n / accuracy.
DEFAULT_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation.
DEFAULT_RSD = 0.01


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(p, value)`` per probability; each value occurs in the data and sits
    within ``n / accuracy`` ranks of ``floor(n*p)``.  No rows without values."""
    probs = [float(p) for p in probs]
    if not probs or any(p < 0 or p > 1 for p in probs):
        raise ValueError(f"probabilities must be given and lie in [0, 1]: {probs}")
    # The sketch answers with rank ceil(n * p), counted from 1. Counted from the
    # other end, that is the wanted floor(n * p), counted from 0.
    v = F.col(col).cast("double")
    clean = df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))
    agg = clean.agg(F.transform(
        F.percentile_approx(-F.col("v"), F.array(*[F.lit(1 - p) for p in probs]), accuracy), lambda q: -q).alias("qs"))
    pairs = agg.where(F.col("qs").isNotNull()).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("qs").alias("value")))
        .alias("z"))
    return pairs.select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def approx_distinct_by(df: DataFrame, key: str | Sequence[str], col: str, name: str = "distinct",
                       rsd: float = DEFAULT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null ``col`` values per key."""
    by = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("long").alias(name))
