"""Helpers shared by the tests: table folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["projection_cells", "usage_report_cells", "workbook_files", "daily_sales", "shift_sales",
          "weekly_usage", "daily_usage"]


def data_dir(name: str) -> str:
    """A folder of test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of a folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def row_key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9, abs_: float = 1e-6) -> int:
    """The Spark result and the DuckDB result hold the same rows (as multisets).

    Column names must match in order; doubles are compared with a tolerance
    because sums may be added in another order. Returns the row count.
    """
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows_of(got), key=row_key)
    w = sorted(rows_of(want), key=row_key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(got.columns, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: spark={x!r} sql={y!r}\n{a}\n{b}"
    return len(g)


def close_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Two sorted row lists are equal, doubles within a tolerance (sums may be added in another order)."""
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b)), (a, b)
