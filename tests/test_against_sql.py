"""Each query equals its plain-SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from budgetscope.plans import jobs, oracle
from tests.conftest import data_root
from tests.rows import assert_same_rows

TABLES = ("expenditure_records", "group_rules", "excluded_codes", "line_offsets")
SETS = ("sf0.01", "odd")


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(oracle.all_queries()))
def test_query_matches_sql(spark, name, table_set):
    folder = f"{data_root()}/{table_set}"
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {table_set}")
    got = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    rel = con.sql(oracle.all_queries()[name])
    assert list(got.columns) == list(rel.columns)
    tol = 1e-6 if "density" in name else 1e-9
    assert_same_rows(got.collect(), rel.fetchall(), rel=tol, abs_tol=1e-12)
