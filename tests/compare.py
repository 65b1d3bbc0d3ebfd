"""Order-insensitive comparison of Spark results with rows from DuckDB or a brute-force oracle."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("genres", "raw_artists", "raw_tracks", "audio_files", "feature_docs", "feature_docs_added", "feature_messages",
          "audio_messages", "play_events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return _canon(a, 12) == _canon(b, 12)


def _raw(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_raw(x) for x in v]
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def assert_same_rows(got_rows, want_rows, columns=None):
    """Assert two row collections are equal as multisets, floats compared within 1e-9."""
    got = [tuple(_raw(x) for x in r) for r in got_rows]
    want = [tuple(_raw(x) for x in r) for r in want_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    def key(r):
        return repr(_canon(r, 5))

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), f"{columns}\n got  {g}\n want {w}"
