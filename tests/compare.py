"""Comparing Spark results with DuckDB results of reference SQL, as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb
import pandas as pd

FIELD_TABLES = ("tree_measurements", "tree_tags", "plot_years", "allometry", "diameter_fixes", "litter_traps",
                "litter_mass", "root_cores", "root_masses", "soil_samples", "soil_bulk")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for t in FIELD_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(df: pd.DataFrame, digits: int = 9) -> Counter:
    out = Counter()
    records = df.astype(object).where(pd.notna(df), None).itertuples(index=False, name=None)
    for rec in records:
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got, digits), rows(expected, digits)
    if a != b:
        only_got = list((a - b).elements())[:5]
        only_exp = list((b - a).elements())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in result: {only_got}; only expected: {only_exp}")
