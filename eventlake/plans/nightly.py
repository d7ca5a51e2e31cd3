"""The nightly job: let the stream catch up, then recompute every day that received events since the last run.

A ledger keeps, for each run, the last batch that it covers. It is written before any metric, so a run that is
repeated after a failure covers the same rows, even if the lake has grown since. A finished run
changes nothing when it is repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.values import timestamp_value
from eventlake.plans.daily import run_days
from eventlake.sources.lake import read_metrics, read_or_empty
from eventlake.streaming.batches import batch_folders, days_in_batches, read_batches, start_batch_ingest
from eventlake.streaming.ingest import run_until_caught_up

LEDGER_SCHEMA = "run_at timestamp, through bigint, finished boolean"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """One row per run: its time, the last batch that it covers, and whether it finished."""
    entries = read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    return entries.groupBy("run_at").agg(F.min("through").alias("through"), F.max("finished").alias("finished"))


def _note(spark: SparkSession, ledger_path: str, run_at: dt.datetime, through: int, finished: bool) -> None:
    entry = spark.range(1).select(timestamp_value(run_at).alias("run_at"), F.lit(through).cast("bigint").alias("through"), F.lit(finished).alias("finished"))
    entry.write.mode("append").parquet(ledger_path)


def run_nightly(
    spark: SparkSession,
    records: DataFrame,
    lake_path: str,
    checkpoint_path: str,
    metrics_path: str,
    ledger_path: str,
    run_at: dt.datetime,
) -> DataFrame:
    """Ingest what the topic stream ``records`` holds, then replace the metrics of every day that got rows; return the metrics table.

    ``run_at`` (with a time zone) names the run and becomes ``processed_at``. The lake is one of batch folders
    (:mod:`eventlake.streaming.batches`). If it is compacted, do so after a finished run and up to the batch
    that this run covers: a folder is recomputed whole.
    """
    # One row per run since the service began: a few thousand in ten years.
    runs = {row.at: row for row in read_ledger(spark, ledger_path).withColumn("at", F.unix_micros("run_at")).collect()}
    now = round(run_at.timestamp() * 1_000_000)
    run = runs.get(now)
    if run is None:
        run_until_caught_up(start_batch_ingest(records, lake_path, checkpoint_path, available_now=True))
        through = max((last for _, last in batch_folders(spark, lake_path)), default=-1)
        _note(spark, ledger_path, run_at, through, finished=False)
    else:
        through = run.through
    if run is None or not run.finished:
        before = max((row.through for at, row in runs.items() if at < now), default=-1)
        days = days_in_batches(spark, lake_path, before, through)
        if days:
            run_days(spark, read_batches(spark, lake_path, through=through), metrics_path, days, run_at)
        _note(spark, ledger_path, run_at, through, finished=True)
    return read_metrics(spark, metrics_path)
