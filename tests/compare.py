"""Compare a Spark result with an SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, tables_dir: str):
    """Column names and rows (Python values) of ``sql`` over the tables in ``tables_dir``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None:
        return ("0",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2", v)
    if v is pd.NaT or v is pd.NA:
        return ("0",)
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("3", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("2", float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return ("4", str(v))


def _rows(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def _close(a, b, tol):
    if a == b:
        return True
    if a[0] == "2" and b[0] == "2":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "3" and b[0] == "3" and len(a[1]) == len(b[1]):
        return all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return False


def assert_same_rows(spark_df, sql: str, tables_dir: str, tol: float = 1e-9, ordered: bool = False):
    want_cols, want = duckdb_result(sql, tables_dir)
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    g, w = _rows(spark_df.collect()), _rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if not ordered:
        g, w = sorted(g, key=repr), sorted(w, key=repr)
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
