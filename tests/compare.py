"""Result comparison against reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _norm_col(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]")
    return s


def spark_result(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.copy()
    e = expected.copy()
    for c in a.columns:
        a[c] = _norm_col(pd.Series(a[c]))
        e[c] = _norm_col(pd.Series(e[c]))
    order = key or list(a.columns)
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if _missing(x) and _missing(y):
                continue
            assert not (_missing(x) or _missing(y)), (c, i, x, y)
            if isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False
