"""Maintenance jobs over the lake and the metrics table: backfill, late data, compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from eventlake.operators.checks import missing_metric_days
from eventlake.plans.daily import run_days
from eventlake.schemas import METRICS_SCHEMA
from eventlake.sinks.lake import append_lake, write_lake
from eventlake.session import work_area
from eventlake.sources.lake import has_sink_log, read_lake


def backfill(
    spark: SparkSession,
    lake: DataFrame,
    listing: DataFrame,
    listing_metrics_root: str,
    metrics_path: str,
    processed_at: Column | dt.datetime | str | None = None,
) -> DataFrame:
    """Write metrics for every day with raw events whose output fails the audit.

    Candidate days come from ``listing`` (a file listing of the metrics
    table under ``listing_metrics_root``). Each day is computed over the
    lake, replaces its partition in ``metrics_path`` and is audited; the
    written rows are returned, read back.
    """
    todo = missing_metric_days(lake, listing, listing_metrics_root).select("process_date")
    # One row per calendar day that needs work; bounded by the lake's span of days.
    days = [row.process_date for row in todo.collect()]
    if not days:
        return spark.createDataFrame([], METRICS_SCHEMA)
    return run_days(spark, lake, metrics_path, days, processed_at)


def recompute_late_days(
    spark: SparkSession,
    new_rows: DataFrame,
    lake_path: str,
    metrics_path: str,
    processed_at: Column | dt.datetime | str | None = None,
) -> DataFrame:
    """Recompute exactly the days that newly ingested rows touch, and add the rows to the lake.

    Affected days are the distinct event dates of the new rows, however old.
    The rows are parsed once, into a staged lake in the shared work area. The
    days' metrics come from the lake and the staged rows together; only then are the rows
    appended. A run that failed before the append can simply be repeated.

    A lake that a stream writes has the new rows already, as they came through the
    stream: nothing is appended, and the days are recomputed from the lake alone.
    Returns the recomputed metrics, read back.
    """
    area = work_area(spark, "late-rows")
    write_lake(new_rows, area)
    staged = read_lake(spark, area)
    # One row per calendar day, read from the staged partitions.
    days = sorted(row.event_date for row in staged.where("event_date IS NOT NULL").select("event_date").distinct().collect())
    streamed = has_sink_log(spark, lake_path)
    lake = read_lake(spark, lake_path)
    if days:
        metrics = run_days(spark, lake if streamed else lake.union(staged), metrics_path, days, processed_at)
    else:
        metrics = spark.createDataFrame([], METRICS_SCHEMA)
    if not streamed:
        append_lake(staged, lake_path)
    return metrics


def compact_lake(spark: SparkSession, lake_path: str, target_path: str) -> DataFrame:
    """Rewrite a lake into few large files per day partition, at ``target_path``.

    Rows are rebalanced on the partition columns, so adaptive execution
    sizes the output: small days become one file, a very large day is split
    over several tasks. The source is left as it is; switching readers to
    the compacted copy is the caller's step. ``target_path`` must not exist
    yet: nothing already there is replaced. Returns the compacted lake.
    """
    write_lake(read_lake(spark, lake_path), target_path, mode="errorifexists")
    return read_lake(spark, target_path)


__all__ = ["backfill", "compact_lake", "recompute_late_days"]
