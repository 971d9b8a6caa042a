"""Helpers that compare a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

WEATHER_TABLES = ["city_roster", "weather_payloads", "current_weather", "dim_city",
                  "dim_weather_condition", "fact_weather_observation",
                  "bridge_observation_weather"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in WEATHER_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, digits: int = 9):
    got_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want_rows = rel.fetchall()
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    got, want = normalise(got_rows, digits), normalise(want_rows, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{len(got_rows)} rows vs {len(want_rows)}; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
    return len(got_rows)
