"""DuckDB SQL stating what the fixed-result analyses return.

Each ``<name>.sql`` file computes the result of the analysis of that name
over the tables registered as views under their own names.  The test suite
runs them against the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def result_statements() -> dict[str, str]:
    """Map of analysis name to its SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[:-4]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
