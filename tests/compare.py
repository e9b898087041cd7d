"""Order-insensitive comparison of Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED = ["submissions", "communities", "post_lines", "post_messages", "media_objects",
          "image_tags"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def sort_key(row):
    return repr(row)


def spark_rows(df):
    return [canon(tuple(r)) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    """The Spark DataFrame and the SQL give the same multiset of rows and the same column names."""
    names, expected = duckdb_rows(root, sql)
    assert df.columns == names, (df.columns, names)
    got = sorted(spark_rows(df), key=sort_key)
    want = sorted((canon(tuple(r)) for r in expected), key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
