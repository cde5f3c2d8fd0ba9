"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ("meter_readings", "meters", "landed_files", "forecast_batches")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    """Run reference SQL with the landed tables of ``root`` registered under their names."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        if not glob.glob(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           if not isinstance(x, float) else (x is None, "f", round(x, 6))
                                           for x in r))


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] and a == b
    return a == b


def assert_same(spark_df, ref: pd.DataFrame, rel: float = 1e-9) -> None:
    """Assert equal column names and equal multisets of rows (floats within ``rel``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    cols = list(got.columns)
    a, b = _rows(got, cols), _rows(ref, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
