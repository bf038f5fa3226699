"""Run reference SQL in DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "raw_listings",
    "listing_pages",
    "owner_requests",
    "auction_results",
    "auction_api_pages",
    "renewal_rates",
)


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    """Compare a Spark result with the reference rows, keyed and unordered."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)

    def keyed(df):
        recs = rows(df, cols)
        idx = [cols.index(k) for k in key]
        return {tuple(r[i] for i in idx): r for r in recs}

    g, e = keyed(got), keyed(expected)
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == e.keys(), list(set(g) ^ set(e))[:5]
    bad = []
    for k, row in g.items():
        for c, a, b in zip(cols, row, e[k]):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=rel, abs_tol=1e-6):
                    bad.append((k, c, a, b))
            elif a != b:
                if hasattr(a, "isoformat") and hasattr(b, "isoformat") and str(a)[:10] == str(b)[:10]:
                    continue
                bad.append((k, c, a, b))
    assert not bad, bad[:10]
