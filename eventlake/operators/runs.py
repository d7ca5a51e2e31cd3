"""Resolving scheduler runs to the day each run processes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.days import metrics_partition, raw_partition, target_day


def target_days(runs: DataFrame) -> DataFrame:
    """Per run: ``run_id, logical_date, date_arg, target_day, valid, raw_partition, metrics_partition``.

    A run without a day argument processes the day before its logical date;
    a well-formed argument names the day itself; a malformed one gives a
    NULL ``target_day`` and ``valid`` false, so the run can be reported
    instead of run.
    """
    resolved = runs.select(
        "run_id",
        "logical_date",
        "date_arg",
        target_day(F.col("date_arg"), F.col("logical_date")).alias("target_day"),
    )
    return resolved.select(
        "*",
        F.col("target_day").isNotNull().alias("valid"),
        raw_partition(F.col("target_day")).alias("raw_partition"),
        metrics_partition(F.col("target_day")).alias("metrics_partition"),
    )


def requests_per_day(runs: DataFrame) -> DataFrame:
    """Valid runs counted per target day: ``process_date, requests``."""
    return (
        target_days(runs)
        .where(F.col("valid"))
        .groupBy(F.col("target_day").alias("process_date"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def malformed_runs(runs: DataFrame) -> DataFrame:
    """Runs whose day argument could not be read."""
    return target_days(runs).where(~F.col("valid")).select("run_id", "logical_date", "date_arg")
