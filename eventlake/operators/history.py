"""Repairing a metrics table that earlier runs appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.metrics import daily_metrics
from eventlake.schemas import METRICS_COLUMNS, TOTAL_LABEL


def latest_run(metrics: DataFrame) -> DataFrame:
    """Keep, per process_date, the rows of the latest run (greatest processed_at).

    Rows of the kept run are neither merged nor deduplicated. The window is
    partitioned by day, and a day holds only a few rows per run.
    """
    by_day = Window.partitionBy("process_date")
    return (
        metrics.withColumn("_latest", F.max("processed_at").over(by_day))
        .where(F.col("processed_at") == F.col("_latest"))
        .select(*METRICS_COLUMNS)
    )


def value_audit(metrics: DataFrame) -> DataFrame:
    """Check the values of each run, that is of each ``process_date, processed_at``.

    Counts total rows, event types on several rows, and rows with impossible
    counts. ``events_match``: the total's events are the sum over the types.
    ``users_match``: its users are at least the largest and at most the sum of
    the types' users. Both are false without exactly one total row and a type row.
    """
    is_total = F.col("event_type").eqNullSafe(TOTAL_LABEL)
    events, users = F.col("event_count"), F.col("unique_users")
    types = metrics.groupBy("process_date", "processed_at", "event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((events < 1) | (users < 0) | (users > events)).alias("bad"),
        F.sum(events).alias("events"),
        F.sum(users).alias("users"),
        F.max(users).alias("most_users"),
    )
    runs = types.groupBy("process_date", "processed_at").agg(
        F.sum(F.when(is_total, F.col("n")).otherwise(0)).alias("total_rows"),
        F.count_if(~is_total & (F.col("n") > 1)).alias("repeated_types"),
        F.sum("bad").alias("bad_rows"),
        F.max(F.when(is_total, F.struct("events", "users"))).alias("total"),
        F.sum(F.when(~is_total, F.col("events"))).alias("events"),
        F.sum(F.when(~is_total, F.col("users"))).alias("users"),
        F.max(F.when(~is_total, F.col("most_users"))).alias("most_users"),
    )

    def holds(condition: str):
        return F.expr(f"total_rows = 1 AND coalesce({condition}, false)")

    return runs.select(
        "process_date",
        "processed_at",
        "total_rows",
        "repeated_types",
        "bad_rows",
        holds("total.events = events").alias("events_match"),
        holds("total.users BETWEEN most_users AND users").alias("users_match"),
    ).withColumn("passed", F.expr("total_rows = 1 AND repeated_types = 0 AND bad_rows = 0 AND events_match AND users_match"))


def rerun_changes(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """What rerunning the stored days would change, per day and event type.

    Compares the latest run of every day in ``metrics`` with the day's
    metrics recomputed over ``events`` (only the stored days are read, via a
    semi-join on a per-day list). Returns ``process_date, event_type,
    stored_count, lake_count, stored_users, lake_users, change`` where
    ``change`` is ``same``, ``changed``, ``only_stored`` (the lake no longer
    has that type that day, e.g. after retention) or ``only_lake``.
    Event types match as exact text, NULL equal to NULL.
    """
    stored = latest_run(metrics).select(
        "process_date",
        "event_type",
        F.col("event_count").alias("stored_count"),
        F.col("unique_users").alias("stored_users"),
    )
    days = metrics.select(F.col("process_date").alias("event_date")).distinct()
    # One row per stored day: bounded by the metrics table's calendar.
    rows = events.join(F.broadcast(days), "event_date", "left_semi")
    recomputed = daily_metrics(rows).select(
        F.col("process_date").alias("lake_date"),
        F.col("event_type").alias("lake_type"),
        F.col("event_count").alias("lake_count"),
        F.col("unique_users").alias("lake_users"),
    )
    joined = stored.join(
        recomputed,
        (F.col("process_date") == F.col("lake_date")) & F.col("event_type").eqNullSafe(F.col("lake_type")),
        "full_outer",
    )
    change = (
        F.when(F.col("lake_date").isNull(), F.lit("only_stored"))
        .when(F.col("process_date").isNull(), F.lit("only_lake"))
        .when(
            (F.col("stored_count") == F.col("lake_count")) & (F.col("stored_users") == F.col("lake_users")),
            F.lit("same"),
        )
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        F.coalesce("process_date", "lake_date").alias("process_date"),
        F.when(F.col("lake_date").isNull(), F.col("event_type")).otherwise(F.col("lake_type")).alias("event_type"),
        "stored_count",
        "lake_count",
        "stored_users",
        "lake_users",
        change.alias("change"),
    )
