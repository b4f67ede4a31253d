"""Comparing Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

SHOP_TABLES = ("shoppers", "products", "purchases", "arrivals", "vocab")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        text = v.strftime("%Y-%m-%d %H:%M:%S")
        return text[:10] if text.endswith(" 00:00:00") else text
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    parts = []
    for v in row:
        if v is None:
            parts.append((0, ""))
        elif isinstance(v, float):
            parts.append((1, f"{round(v, 1):.1f}"))
        else:
            parts.append((1, str(v)))
    return tuple(parts)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol + 1e-9 * abs(float(b))
    return a == b or str(a) == str(b)


def assert_same_rows(
    got: DataFrame | pd.DataFrame, want: pd.DataFrame, ordered: bool = False, tol: float = 0.0100001
) -> None:
    """Same columns, and the same rows as a multiset (or in order); floats within ``tol``."""
    got_pd = got.toPandas() if isinstance(got, DataFrame) else got
    assert list(got_pd.columns) == list(want.columns), (list(got_pd.columns), list(want.columns))
    g, w = _rows(got_pd), _rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    bad = [(x, y) for x, y in zip(g, w) if not all(_same(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
