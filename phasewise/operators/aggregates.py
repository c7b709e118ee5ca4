"""Grouped totals, shares and top-k rankings.

All aggregations are declared with ``groupBy().agg()`` so Spark runs a
partial aggregate before the shuffle: a key holding a third of all rows is
combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cols(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def summary_stats(df: DataFrame, col: str, by: Sequence[str] | str = ()) -> DataFrame:
    """Count of non-null values, min, max and mean of ``col`` per group."""
    v = F.col(col).cast("double")
    return df.groupBy(*_cols(by)).agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
    )


def column_total(df: DataFrame, col: str, name: str = "total") -> DataFrame:
    """One row: the sum of ``col``'s non-null values, 0 when there are none."""
    return df.agg(F.coalesce(F.sum(F.col(col).cast("double")), F.lit(0.0)).alias(name))


def sum_by_key(df: DataFrame, key: str | Sequence[str], col: str = "duration",
               count_name: str | None = None) -> DataFrame:
    """Sum of ``col`` per key (non-null values), optionally with a row count."""
    aggs = [F.sum(F.col(col).cast("double")).alias("total")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*_cols(key)).agg(*aggs)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def share_of_total(totals: DataFrame, total_col: str = "total", name: str = "percent") -> DataFrame:
    """Add ``total * 100 / sum of all totals``; null when that sum is 0.

    The grand total is a one-row aggregate, so broadcasting it is bounded.
    """
    grand = totals.agg(F.sum(total_col).alias("__grand"))
    return totals.crossJoin(F.broadcast(grand)).withColumn(
        name, F.try_divide(F.col(total_col) * F.lit(100.0), F.col("__grand"))
    ).drop("__grand")


def top_k(totals: DataFrame, key: str, k: int = 10, total_col: str = "total") -> DataFrame:
    """The ``k`` largest totals, descending, ties by key ascending; rank from 1.

    Planned as a take-ordered (per-partition heaps merged into one), not a sort.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.col(total_col).desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, total_col,
    )


def top_k_by_group(totals: DataFrame, group: str | Sequence[str], key: str, k: int = 10,
                   total_col: str = "total") -> DataFrame:
    """Per group, the ``k`` largest totals with rank from 1.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so a group with many keys ships at most ``k`` rows per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    g = _cols(group)
    w = Window.partitionBy(*g).orderBy(F.col(total_col).desc(), F.col(key).asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select(*g, F.col("rank").cast("int").alias("rank"), key, total_col)
