"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("patient", "department", "imaging_procedure", "imaging_order", "imaging_exam",
          "exam_update", "exam_csv_lines")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not isinstance(v, str) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
