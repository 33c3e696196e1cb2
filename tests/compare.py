"""Comparing a Spark result with a DuckDB statement over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["conflict_monthly", "covid_daily", "hazard_alerts", "conflict_forecasts", "risk_indicators",
          "health_stats", "risk_trend", "risk_codebook", "source_registry", "catalog_responses", "country_lookup",
          "landed_files"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset().total_seconds() == 0 else v.astimezone(tz=None).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def bag(cols: list[str], rows: list[tuple], order: list[str]) -> Counter:
    index = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in index) for r in rows)


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert set(s_cols) == set(d_cols), (s_cols, d_cols)
    left, right = bag(s_cols, s_rows, s_cols), bag(d_cols, d_rows, s_cols)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_spark}; duckdb-only {only_duck}")
