"""Comparison helpers: DuckDB over the Parquet tables, and tolerant row matching."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``table_dir`` as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(table_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(table_dir, f)}')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return norm(v.item())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)]


def close(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-6) -> None:
    """Equal as multisets of rows, numbers within a relative tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(sorted(got, key=_key), sorted(want, key=_key))):
        assert len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b)), f"row {i}: {a} != {b}"


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-6) -> None:
    pdf = df.toPandas()
    res = con.execute(sql).df()
    assert list(pdf.columns) == list(res.columns)
    assert_same_rows(rows_of(pdf), rows_of(res), rel)


def newton_fit(x, y, strength):
    """Ridge-penalised logistic regression on standardised columns; coefficients on the original scale."""
    scale = x.std(0, ddof=1)
    z = np.hstack([x / scale, np.ones((len(x), 1))])
    penalty = np.diag([strength] * x.shape[1] + [0.0])
    w = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(x) + penalty, z.T @ (p - y) / len(x) + penalty @ w)
    return np.append(w[:-1] / scale, w[-1])
