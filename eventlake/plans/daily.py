"""The daily metrics job and its variants, as checked, rerunnable Spark jobs.

Every job follows the same order and stops at the first failed step:

1. compute: one partition-pruned scan of the requested days and one
   grouping-sets aggregation, checkpointed to the shared folder (a few rows
   per day);
2. gate: read each day's row count from its total row (only per-day counts
   reach the driver, one row per day); fail before any write if required;
3. write: replace exactly the ready days' partitions of the metrics table;
4. audit: list the written partitions and check each holds non-empty
   Parquet output.

Rows of a day are selected on the lake's partition columns (so only that
day's directories are listed and read) and on ``event_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.calendar import calendar
from eventlake.functions.values import date_value
from eventlake.operators.checks import output_audit
from eventlake.operators.metrics import daily_metrics
from eventlake.operators.runs import malformed_runs, requests_per_day
from eventlake.schemas import METRICS_SCHEMA
from eventlake.session import checkpoint_root
from eventlake.sinks.metrics import write_metrics
from eventlake.sources.lake import day_filter, read_metrics
from eventlake.sources.listing import list_metrics_days


class NotReadyError(RuntimeError):
    """Some requested days have no raw events; nothing was written."""

    def __init__(self, days: list[dt.date]):
        self.days = days
        super().__init__("no raw events for " + ", ".join(day.isoformat() for day in days))


class AuditError(RuntimeError):
    """The metrics output of some days is missing or empty after the write."""

    def __init__(self, days: list[dt.date]):
        self.days = days
        super().__init__("metrics output failed the audit for " + ", ".join(day.isoformat() for day in days))


def default_day(run_date: dt.date | str | None = None) -> dt.date:
    """The day a run processes when none is given: the day before the run date (UTC today)."""
    today = date_value(run_date) if run_date is not None else dt.datetime.now(dt.timezone.utc).date()
    return today - dt.timedelta(days=1)


def select_days(lake: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Rows whose event_date is one of ``days``.

    The partition predicate keeps the days' own partitions plus any partition
    with a NULL part (in a lake written by the ingest, only the undated one),
    so a row whose partition columns were lost is still found; Parquet
    statistics skip the undated partition's row groups, whose event dates
    are all NULL. The exact match is on event_date.
    """
    wanted = sorted(set(days))
    partitions = day_filter(wanted) | F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull()
    return lake.where(partitions & F.col("event_date").isin(wanted))


def audit_days(spark: SparkSession, metrics_path: str, days: Iterable[dt.date]) -> list[dt.date]:
    """Days among ``days`` whose metrics partition fails the output audit.

    Only the days' own directories are listed (one glob over their
    ``process_date=`` names), however many other days the table holds.
    """
    wanted = sorted(set(days))
    listing = list_metrics_days(spark, metrics_path, wanted)
    report = output_audit(spark, listing, metrics_path, wanted)
    return sorted(row.process_date for row in report.where(~F.col("passed")).select("process_date").collect())


def _empty_metrics(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], METRICS_SCHEMA)


@dataclass
class DayMetrics:
    """Metrics of some days, computed once and kept in the shared checkpoint folder.

    ``metrics`` has the metrics columns plus ``is_total``; ``counts`` maps
    each day with rows to its number of rows (from its total row).
    """

    metrics: DataFrame
    counts: dict[dt.date, int]


def compute_days(
    spark: SparkSession,
    lake: DataFrame,
    days: Iterable[dt.date | str],
    processed_at: Column | dt.datetime | str | None = None,
) -> DayMetrics:
    """Compute the metrics of ``days`` in one scan and checkpoint them (a few rows per day).

    The per-day row counts come from the total rows, found by ``grouping()``
    rather than by label, so the gate needs no second scan.
    """
    wanted = sorted({date_value(day) for day in days})
    checkpoint_root(spark)
    computed = daily_metrics(select_days(lake, wanted), processed_at, with_total_flag=True).checkpoint()
    totals = computed.where(F.col("is_total")).select("process_date", "event_count")
    return DayMetrics(computed, {row.process_date: row.event_count for row in totals.collect()})


def run_days(
    spark: SparkSession,
    lake: DataFrame,
    metrics_path: str,
    days: Iterable[dt.date | str],
    processed_at: Column | dt.datetime | str | None = None,
    mode: str = "replace",
    require_all: bool = True,
    precomputed: DayMetrics | None = None,
) -> DataFrame:
    """Compute, write and audit the metrics of ``days``; return the written rows read back.

    With ``require_all`` (the scheduled job), any day without raw events
    raises :class:`NotReadyError` naming every such day before anything is
    written. Without it, days without rows are skipped: neither written nor
    cleared, and if no day has rows the result is empty and nothing is
    written. ``mode`` is ``replace`` (rerun-safe) or ``append`` (every run
    adds its rows). The lake is scanned once (:func:`compute_days`): the
    gate reads each day's total row and the write reads the checkpoint.
    ``precomputed`` passes metrics the caller already computed for these
    days (or more).
    """
    wanted = sorted({date_value(day) for day in days})
    computed = precomputed or compute_days(spark, lake, wanted, processed_at)
    counts = computed.counts
    missing = [day for day in wanted if counts.get(day, 0) == 0]
    if missing and require_all:
        raise NotReadyError(missing)
    present = [day for day in wanted if counts.get(day, 0) > 0]
    if not present:
        return _empty_metrics(spark)
    write_metrics(computed.metrics.where(F.col("process_date").isin(present)), metrics_path, mode)
    failed = audit_days(spark, metrics_path, present)
    if failed:
        raise AuditError(failed)
    return read_metrics(spark, metrics_path).where(F.col("process_date").isin(present))


def run_daily(
    spark: SparkSession,
    lake: DataFrame,
    metrics_path: str,
    day: dt.date | str | None = None,
    run_date: dt.date | str | None = None,
    processed_at: Column | dt.datetime | str | None = None,
) -> DataFrame:
    """The daily job for one day (default: the day before ``run_date``)."""
    target = date_value(day) if day is not None else default_day(run_date)
    return run_days(spark, lake, metrics_path, [target], processed_at)


@dataclass
class ScheduleResult:
    """Outcome of serving the scheduler's runs.

    ``days``: one row per target day (``process_date, requests, event_count,
    ready``); ``malformed``: runs whose day argument could not be read.
    """

    days: DataFrame
    malformed: DataFrame


def serve_runs(
    spark: SparkSession,
    runs: DataFrame,
    lake: DataFrame,
    metrics_path: str,
    processed_at: Column | dt.datetime | str | None = None,
) -> ScheduleResult:
    """Compute metrics once per ready target day of the scheduler's runs.

    Runs are resolved to target days and counted per day, so a day asked
    for by hundreds of runs is computed once. All target days are computed
    together in one scan; ready days replace their partitions, not-ready
    days write nothing. Runs with a malformed day argument are returned,
    not run.
    """
    requests = requests_per_day(runs)
    # A calendar of distinct target days is bounded by the schedule's span.
    days = sorted(row.process_date for row in requests.select("process_date").collect())
    computed = compute_days(spark, lake, days, processed_at)
    counts = computed.counts
    ready = [day for day in days if counts.get(day, 0) > 0]
    if ready:
        run_days(spark, lake, metrics_path, ready, processed_at, precomputed=computed)
    facts = spark.createDataFrame(
        [(day, counts.get(day, 0)) for day in days], "process_date date, event_count bigint"
    )
    report = (
        calendar(spark, days)
        .join(F.broadcast(requests), "process_date", "left")
        .join(F.broadcast(facts), "process_date", "left")
        .select(
            "process_date",
            F.col("requests").cast("bigint").alias("requests"),
            F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
        )
        .withColumn("ready", F.col("event_count") > 0)
    )
    return ScheduleResult(days=report, malformed=malformed_runs(runs))
