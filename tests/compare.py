"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("calc_statistics", "instrument_data", "batch_summary", "job_definitions", "run_exports",
          "job_logs", "job_dependencies", "job_runs", "dependency_snapshots")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date, np.datetime64)):
        if pd.isna(v):
            return None
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, (float, int)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return out


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_bag(spark_df, duck_df: pd.DataFrame, columns=None) -> None:
    columns = list(columns or spark_df.columns)
    left = rows_of(spark_df.toPandas(), columns)
    right = rows_of(duck_df, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = [(x, y) for x, y in zip(left, right) if not all(same(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
