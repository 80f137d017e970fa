"""Compare a Spark result with a DuckDB reference query over the same input tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("movie_rows", "rating_rows", "viewers", "ranker_weights")


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _is_float(series: pd.Series) -> bool:
    if pd.api.types.is_float_dtype(series):
        return True
    if series.dtype != object:
        return False
    return bool(series.map(lambda v: isinstance(v, float) and not math.isnan(v)).any())


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the reference SQL (empty when they agree)."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    floats = [c for c in got.columns if (len(got) and _is_float(got[c])) or (len(want) and _is_float(want[c]))]
    others = [c for c in got.columns if c not in floats]

    def rows(df):
        out = []
        for rec in df.itertuples(index=False):
            out.append(tuple(_norm(v) for v in rec))
        return out

    idx_f = [list(got.columns).index(c) for c in floats]
    idx_o = [list(got.columns).index(c) for c in others]

    def key(r):
        return (
            tuple("" if r[i] is None else repr(r[i]) for i in idx_o),
            tuple(-1e300 if r[i] is None else round(float(r[i]), 4) for i in idx_f),
        )

    g, w = sorted(rows(got), key=key), sorted(rows(want), key=key)
    bad = 0
    for a, b in zip(g, w):
        ok = all(a[i] == b[i] for i in idx_o)
        for i in idx_f:
            x, y = a[i], b[i]
            if x is None or y is None:
                ok &= x is None and y is None
            else:
                ok &= abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
        if not ok:
            bad += 1
            if bad <= 5:
                problems.append(f"row differs: {a} vs {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
