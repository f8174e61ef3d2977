"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return float(f"{v:.12g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    """Rows of a Spark DataFrame as a sorted list of tuples."""
    return sorted((tuple(_cell(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    """Rows of a DuckDB query as a sorted list of tuples."""
    return sorted((tuple(_cell(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def columns_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
