"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "registrations",
    "registrations_2020",
    "registry_archives",
    "listings_wide",
    "calendar_days",
)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int,)):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        if f == int(f) and abs(f) < 2**53:
            return int(f)
        return round(f, 9)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def differences(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description of the difference."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, reference rows {sum(b.values())}; "
        f"only in spark: {only_a}; only in reference: {only_b}"
    )


def compare(df, sql: str, tables_dir: str) -> str:
    spark_rows = [tuple(r) for r in df.collect()]
    con = duckdb_connection(tables_dir)
    duck_rows = con.execute(sql).fetchall()
    width = len(df.columns)
    if duck_rows and len(duck_rows[0]) != width:
        return f"column count {width} vs {len(duck_rows[0])}"
    return differences(spark_rows, duck_rows)
