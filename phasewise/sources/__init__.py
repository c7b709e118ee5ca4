"""Readers: typed Parquet tables and delivered trace text."""

from phasewise.sources.tables import read_table, read_phases, read_trace_lines, read_job_records, read_access_patterns
from phasewise.sources.text_files import read_phase_text, read_text_lines

__all__ = [
    "read_phase_text", "read_text_lines",
    "read_table", "read_phases", "read_trace_lines", "read_job_records", "read_access_patterns",
    
    
]
