"""Comparing Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["event_messages", "lake_events", "metrics_history", "lake_files", "batch_runs"]


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in records)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, rows_of(cursor.fetchall())


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = rows_of(spark_df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]}, unexpected {list(extra)[:3]}"
    )
