"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], pd.Timestamp):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (list, np.ndarray)):
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else None)
    return out


def _nullish(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _key(v) -> str:
    if _nullish(v):
        return "\0"
    if isinstance(v, (float, np.floating)):
        return f"{float(v):.6g}"
    return str(v)


def _sort(pdf: pd.DataFrame) -> pd.DataFrame:
    keys = pdf.astype(object).map(_key)
    order = keys.sort_values(list(keys.columns)).index
    return pdf.loc[order].reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _sort(_normalise(actual))
    e = _sort(_normalise(expected))
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            np.testing.assert_allclose(
                av.astype(float).to_numpy(), ev.astype(float).to_numpy(), rtol=rel, atol=1e-9,
                equal_nan=True, err_msg=c)
        else:
            left = [None if _nullish(v) else v for v in av]
            right = [None if _nullish(v) else v for v in ev]
            mism = [(x, y) for x, y in zip(left, right) if not (x == y or (x is None and y is None))]
            assert not mism, (c, mism[:5])


def assert_matches_sql(df, sql: str, source_dir: str, rel: float = 1e-6) -> None:
    assert_frames_match(df.toPandas(), duckdb_result(sql, source_dir), rel)
