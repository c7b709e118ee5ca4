"""Cutting time intervals at fixed period boundaries (hours, days).

Times are integer milliseconds since the Unix epoch.  A half-open interval
``[start, end)`` with ``end > start`` touches the periods ``floor(start/P)``
through ``floor((end-1)/P)``; its overlap with period ``i`` is
``min(end, (i+1)P) - max(start, iP)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def period_index_range(start: Column, end: Column, period_ms: int) -> Column:
    """Array of the period indexes ``[start, end)`` overlaps (``end > start``)."""
    return F.sequence(F.floor(start / F.lit(period_ms)).cast("long"),
                      F.floor((end - F.lit(1)) / F.lit(period_ms)).cast("long"))


def overlap_ms(start: Column, end: Column, index: Column, period_ms: int) -> Column:
    """Milliseconds of ``[start, end)`` inside period ``index``."""
    lo = index * F.lit(period_ms)
    hi = lo + F.lit(period_ms)
    return F.least(end, hi) - F.greatest(start, lo)
