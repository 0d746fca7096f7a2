"""Comparison helpers for tests: order-insensitive frame equality with tolerance."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "return_links", "shop_orders", "shop_order_items", "shop_customers", "evidence_payloads", "briefs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype.kind == "f":
            out[c] = out[c].round(6)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    out = out.astype(object).where(pd.notna(out), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    a, b = _norm(got), _norm(want)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if x is None or y is None:
                assert x is None and y is None, (c, i, x, y)
            elif isinstance(x, (float, int, np.floating, np.integer)) and isinstance(y, (float, int, np.floating,
                                                                                        np.integer)):
                assert abs(float(x) - float(y)) <= rel * max(1.0, abs(float(y))) + 1e-6, (c, i, x, y)
            else:
                assert str(x) == str(y), (c, i, x, y)
