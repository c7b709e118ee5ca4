"""phasewise: Spark-native analytics for parallel-file-system activity traces.

A trace is cut into *phases*: time intervals listing the I/O access patterns
and the batch jobs seen during each one.  A phase without any pattern is idle.
The package loads phases from Parquet tables or from delivered delimited text,
profiles durations and counts (summary statistics, exact quantiles,
equal-width histograms), attributes phase time to jobs and patterns, ranks
and shares those totals, searches for phases holding given patterns, works on
the time intervals themselves (merging, gaps, per-hour and per-day cuts), and
writes the results as text reports or tables.

Everything is a lazy DataFrame transformation; no step collects data to the
Spark driver or loops over keys there.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
