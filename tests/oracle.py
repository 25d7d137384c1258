"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["log_lines", "movie_docs", "user_docs", "served_lists", "model_cards", "ab_log",
          "impressions", "responses", "viewings", "rec_requests", "health_probes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, digits=6):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark: {g}\nsql:   {w}"
