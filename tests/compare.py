"""Run a DuckDB statement over a landed folder and compare frames."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["price_bars", "fetch_requests", "index_members", "core_watchlist",
          "macro_series", "macro_observations"]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                           else str(v))
    return out


def frame_problems(got: pd.DataFrame, want: pd.DataFrame, rtol=1e-6, atol=1e-7) -> list[str]:
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        return [f"rows {len(got)} vs {len(want)}"]
    got, want = _norm(got), _norm(want)
    keys = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c])
            and not pd.api.types.is_float_dtype(want[c])]
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    want = want.sort_values(keys, kind="mergesort").reset_index(drop=True)
    problems = []
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a, b = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            ok = np.isclose(a, b, rtol=rtol, atol=atol) | (np.isnan(a) & np.isnan(b))
            if not ok.all():
                problems.append(f"{c}: {int((~ok).sum())} differ")
        elif not (a.astype(str) == b.astype(str)).all():
            problems.append(f"{c}: values differ")
    return problems
