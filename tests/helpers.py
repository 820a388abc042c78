"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables
and compare its rows with a Spark DataFrame as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("bronze_states", "bronze_legacy", "silver_states", "dense_states", "payloads")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        # Spark returns naive datetimes in the process's local zone; DuckDB returns aware ones.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_rows, sql_rows, ordered=False):
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    a = spark_rows if ordered else sorted(spark_rows, key=key)
    b = sql_rows if ordered else sorted(sql_rows, key=key)
    for x, y in zip(a, b):
        assert x == y, (x, y)
