"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["player_seasons", "actor_films", "teams", "games", "game_details", "devices",
          "web_events", "web_events_next"]


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when both results hold the same rows (floats to 9 digits)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_result(sql, data_dir)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(_norm(r) for r in s_rows)
    b = Counter(_norm(r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_s}; "
            f"only in SQL: {only_d}")
