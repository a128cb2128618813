"""Every query that has a DuckDB statement of its result returns the same rows,
on the smallest scale and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import runlens.plans
from runlens.plans import table_jobs
from tests.compare import assert_same_bag, duckdb_result

SQL_DIR = Path(runlens.plans.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(table_jobs, p.stem))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_statement(spark, tables_root, name, dataset):
    tables_dir = os.path.join(tables_root, dataset)
    got = getattr(table_jobs, name)(spark, tables_dir)
    want = duckdb_result((SQL_DIR / f"{name}.sql").read_text(), tables_dir)
    assert_same_bag(got, want, list(want.columns))
