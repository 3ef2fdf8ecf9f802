"""Every job that has a DuckDB statement of its result agrees with it, on
the regular tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from oracle_cases import CASES

TABLES = ["billing_export", "budgets", "budget_messages", "billing_status", "cap_ledger", "team_budgets"]


def duck(root, zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    root = str(data_root / folder)
    expected = duck(root).execute(sql).fetchdf()
    actual = job(spark, root).toPandas()
    assert_same_rows(actual, expected, f"{name}@{folder}")


@pytest.mark.parametrize("name", sorted(CASES))
def test_sql_does_not_depend_on_session_zone(data_root, name):
    """The statements give the same rows whatever the DuckDB session zone."""
    _, sql = CASES[name]
    root = str(data_root / "sf0.001")
    utc = duck(root).execute(sql).fetchdf()
    other = duck(root, "Asia/Kolkata").execute(sql).fetchdf()
    assert_same_rows(other, utc, f"{name} under Asia/Kolkata")
