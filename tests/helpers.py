"""Comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = [
    "tasks",
    "images",
    "box_labels",
    "annotations",
    "annotation_edits",
    "label_edits",
    "task_removals",
    "region_requests",
    "archives",
]


def normalize(value):
    if isinstance(value, Row):
        return tuple((k, normalize(v)) for k, v in value.asDict(recursive=False).items())
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(root: str, sql: str):
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(zip(cols, (normalize(v) for v in row))) for row in cur.fetchall()]


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(zip(cols, (normalize(v) for v in row))) for row in df.collect()]


def _sort_maps(rows, map_columns):
    """Map values compare as sets of entries."""
    if not map_columns:
        return rows
    return [tuple((c, tuple(sorted(v)) if c in map_columns and v is not None else v) for c, v in row) for row in rows]


def key(row):
    return repr(row)


def assert_same(df, root: str, sql: str, map_columns=()):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    s_rows, d_rows = _sort_maps(s_rows, map_columns), _sort_maps(d_rows, map_columns)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_sorted = sorted(s_rows, key=key)
    d_sorted = sorted(d_rows, key=key)
    if s_sorted != d_sorted:
        missing = [r for r in d_sorted if r not in set(s_sorted)][:5]
        extra = [r for r in s_sorted if r not in set(d_sorted)][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; missing {missing}; extra {extra}")
