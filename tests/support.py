"""Helpers shared by the tests: the data folder, DuckDB views, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["incident_reports", "report_exports", "view_selections"]


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables of ``root``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, root)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s, d = normalized(s_rows), normalized(d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(s_rows)} vs {len(d_rows)} rows\nonly in Spark: {only_s}\nonly in SQL: {only_d}"
        )
