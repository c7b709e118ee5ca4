"""Every analysis with a fixed result against its DuckDB statement.

The statements live beside the analyses; here both run over the same
Parquet tables and must return the same rows.
"""

from __future__ import annotations

import duckdb
import pytest

from phasewise import catalog
from phasewise.plans.sql import result_statements
from tests.conftest import assert_same_rows, data_dir

TABLES = ("phases", "trace_lines", "job_records", "access_patterns")
STATEMENTS = result_statements()


def _duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_result_statements(spark, name, folder):
    path = data_dir(folder)
    df = getattr(catalog, name)(spark, path)
    cols, expected = _duckdb_rows(path, STATEMENTS[name])
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected, f"{name}@{folder}")
