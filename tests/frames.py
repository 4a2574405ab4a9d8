"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("wait_readings", "weather_readings", "wait_scoring_raw")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        if key:
            got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
            expected = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    g_rows, e_rows = rows_of(got), rows_of(expected)
    bad = []
    for i, (g, e) in enumerate(zip(g_rows, e_rows)):
        for c, gv, ev in zip(got.columns, g, e):
            if not same_value(gv, ev, tol):
                bad.append((i, c, gv, ev))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
