"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_bars", "bar_file_lines", "strategy_configs", "instruments")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and len(out) and isinstance(out[c].dropna().iloc[0]
                                                              if out[c].notna().any() else None,
                                                              (list, np.ndarray)):
            out[c] = out[c].map(lambda v: None if v is None else tuple(float(x) for x in v))
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str],
                        atol: float = 1e-6, rtol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = _norm(got).sort_values(keys, kind="mergesort").reset_index(drop=True)
    w = _norm(want).sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av, bv = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            both_nan = np.isnan(av) & np.isnan(bv)
            close = np.isclose(av, bv, atol=atol, rtol=rtol) | both_nan
            assert close.all(), f"{c}: {np.flatnonzero(~close)[:5]} {av[~close][:5]} {bv[~close][:5]}"
        elif a.map(lambda v: isinstance(v, tuple)).any():
            for x, y in zip(a, b):
                assert (x is None and y is None) or np.allclose(x, y, atol=atol, rtol=rtol), (c, x, y)
        else:
            left = a.astype(object).where(a.notna(), None).tolist()
            right = b.astype(object).where(b.notna(), None).tolist()
            if pd.api.types.is_numeric_dtype(a) or pd.api.types.is_numeric_dtype(b):
                left = [None if v is None else float(v) for v in left]
                right = [None if v is None else float(v) for v in right]
            bad = [i for i, (x, y) in enumerate(zip(left, right)) if x != y]
            assert not bad, f"{c}: rows {bad[:5]}: {[left[i] for i in bad[:5]]} vs {[right[i] for i in bad[:5]]}"
