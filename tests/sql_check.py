"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            first = next((v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))), None)
            if first is not None and hasattr(first, "year") and not isinstance(first, str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _scalar(v):
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    return v


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                 rel: float = 1e-9, abs_: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison with a float tolerance; returns (ok, message)."""
    a, e = _normalise(actual), _normalise(expected)
    if list(a.columns) != list(e.columns):
        return False, f"columns differ: {list(a.columns)} vs {list(e.columns)}"
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    sort_cols = keys or list(a.columns)
    a = a.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = x.astype("float64").to_numpy()
            yv = y.astype("float64").to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_) | both_nan
            if not close.all():
                i = int(np.argmin(close))
                return False, f"column {c} differs at row {i}: {xv[i]} vs {yv[i]}\n{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}"
        else:
            xs = [_scalar(v) for v in x]
            ys = [_scalar(v) for v in y]
            for i, (p, q) in enumerate(zip(xs, ys)):
                if p != q and not (p is not None and q is not None and str(p) == str(q)):
                    return False, f"column {c} differs at row {i}: {p!r} vs {q!r}"
    return True, "ok"


def compare(spark_df, sql: str, data_dir: str, keys: list[str] | None = None, rel: float = 1e-9,
            abs_: float = 1e-9) -> tuple[bool, str]:
    actual = spark_df.toPandas()
    expected = duck(data_dir).execute(sql).df()
    return frames_equal(actual, expected, keys, rel, abs_)
