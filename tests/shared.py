"""Test tables, DuckDB over them, and comparison of results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("access_lines", "topic_messages", "alert_docs", "report_docs", "login_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck_over(folder: str):
    """A DuckDB connection with the tables of ``folder`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def as_rows(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_con, sql: str) -> int:
    """The Spark result equals the DuckDB result as a multiset of rows; returns the row count."""
    expected_cur = duck_con.execute(sql)
    expected_cols = [d[0] for d in expected_cur.description]
    expected = as_rows(expected_cur.fetchall())
    assert spark_df.columns == expected_cols
    actual = as_rows(spark_df.collect())
    if actual != expected:
        missing = list((expected - actual).elements())[:5]
        extra = list((actual - expected).elements())[:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
    return sum(expected.values())
