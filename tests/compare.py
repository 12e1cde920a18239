"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables.

Both sides are compared as multisets of rows of plain Python values:
timestamps as UTC epoch microseconds, doubles rounded, arrays as tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "sensor_readings", "switch_control", "sensor_lines", "text_lines", "user_behavior",
    "marketing_events", "ad_click_log", "login_log", "order_log", "receipt_log",
]
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - _EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r: tuple):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def diff(spark_df, sf_dir: str, sql: str) -> str | None:
    """None when equal as multisets; otherwise a short description."""
    cols = spark_df.columns
    got = normalise(tuple(r) for r in spark_df.collect())
    ref_cols, ref = duck(sf_dir, sql)
    if ref_cols != cols:
        return f"columns differ: {cols} vs {ref_cols}"
    want = normalise(ref)
    if got == want:
        return None
    gs, ws = Counter(got), Counter(want)
    more = list((gs - ws).elements())[:3]
    less = list((ws - gs).elements())[:3]
    return f"rows {len(got)} vs {len(want)}; only spark: {more}; only sql: {less}"
