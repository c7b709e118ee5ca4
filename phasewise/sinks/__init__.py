"""Writers: text reports, result lines, time ranges and tables."""

from phasewise.sinks.text import (
    distribution_lines,
    distribution_lines_by_key,
    result_lines,
    time_range_lines,
    write_lines,
    write_lines_by_key,
    write_time_ranges,
    write_table,
)

__all__ = [
    "distribution_lines", "distribution_lines_by_key", "result_lines", "time_range_lines",
    "write_lines", "write_lines_by_key", "write_time_ranges", "write_table",
]
