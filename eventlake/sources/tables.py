"""Reading the service's tables from a folder of Parquet files, one file or folder per table.

A folder such as a nightly export holds ``event_messages``, ``lake_events``,
``metrics_history``, ``lake_files`` and ``batch_runs``. Each reader passes the
table's explicit schema, so column types never depend on footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.schemas import (
    FILE_LISTING_SCHEMA,
    METRICS_SCHEMA,
    RAW_SCHEMA,
    RUNS_SCHEMA,
    TOPIC_SCHEMA,
)
from eventlake.sources.lake import read_or_empty

TOPIC_TABLE = "event_messages"
LAKE_TABLE = "lake_events"
METRICS_TABLE = "metrics_history"
LISTING_TABLE = "lake_files"
RUNS_TABLE = "batch_runs"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event topic as a table of records (key, value and broker metadata)."""
    return _read(spark, tables_dir, TOPIC_TABLE, TOPIC_SCHEMA)


def read_lake_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event lake as one table with its twelve columns; empty if it is missing."""
    return read_or_empty(spark, table_path(tables_dir, LAKE_TABLE), RAW_SCHEMA)


def read_metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily metrics table as written by earlier runs."""
    return _read(spark, tables_dir, METRICS_TABLE, METRICS_SCHEMA)


def read_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A listing of the lake's files: path, modification time, length."""
    return _read(spark, tables_dir, LISTING_TABLE, FILE_LISTING_SCHEMA)


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the daily metrics job recorded by the scheduler."""
    return _read(spark, tables_dir, RUNS_TABLE, RUNS_SCHEMA)
