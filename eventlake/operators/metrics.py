"""Daily metrics: event counts and distinct users per event type and per day.

Event types are compared as exact text (case, blanks and Unicode form all
matter) and a NULL type is a group of its own. Identical rows are separate
events. Distinct counts ignore NULL users and sessions.

All per-type and per-day numbers of a set of days come from one scan and one
aggregation over ``GROUPING SETS ((event_date, event_type), (event_date))``;
``grouping()`` tells the total row apart from a NULL event type. The distinct
count is planned by Spark as a partial aggregation on (day, type, user), so
a hot user or a hot type is collapsed map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.values import date_value, timestamp_value
from eventlake.schemas import METRICS_COLUMNS, TOTAL_LABEL

# Precision of HyperLogLog sketches: 2^14 registers, about 0.8% standard error.
SKETCH_LG_K = 14


def dated(events: DataFrame) -> DataFrame:
    """Rows with an event date; undated rows belong to no day."""
    return events.where(F.col("event_date").isNotNull())


def on_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows whose event date is ``day``."""
    return events.where(F.col("event_date") == F.lit(date_value(day)))


def day_event_count(events: DataFrame, day: dt.date | str) -> DataFrame:
    """One row ``process_date, event_count`` with all rows of ``day``; 0 for an empty day."""
    day = date_value(day)
    return on_day(events, day).agg(F.count(F.lit(1)).alias("event_count")).select(
        F.lit(day).alias("process_date"), "event_count"
    )


def events_by_type(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Events of ``day`` per event type: ``event_type, event_count, process_date``."""
    day = date_value(day)
    return (
        on_day(events, day)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select("event_type", "event_count", F.lit(day).alias("process_date"))
    )


def unique_users_by_type(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Exact distinct non-NULL users of ``day`` per event type."""
    day = date_value(day)
    return (
        on_day(events, day)
        .groupBy("event_type")
        .agg(F.count_distinct("user_id").alias("unique_users"))
        .select("event_type", "unique_users", F.lit(day).alias("process_date"))
    )


def type_metrics(events: DataFrame) -> DataFrame:
    """Per exact event type: ``event_type, event_count, unique_users`` in one aggregation."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def daily_totals(events: DataFrame, total_label: str = TOTAL_LABEL) -> DataFrame:
    """One labelled total row per event date: all events and exact distinct users."""
    return (
        dated(events)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("unique_users"))
        .select(
            F.lit(total_label).alias("event_type"),
            "event_count",
            "unique_users",
            F.col("event_date").alias("process_date"),
        )
    )


def daily_sessions(events: DataFrame) -> DataFrame:
    """Exact distinct non-NULL session labels per event date."""
    return (
        dated(events)
        .groupBy(F.col("event_date").alias("process_date"))
        .agg(F.count_distinct("session_id").alias("unique_sessions"))
    )


def combine_metrics(
    by_type: DataFrame,
    totals: DataFrame,
    processed_at: Column | dt.datetime | str | None = None,
) -> DataFrame:
    """Per-type rows followed by total rows, in the metrics table's five-column shape.

    ``by_type`` holds ``event_type, event_count, unique_users, process_date``
    and so does ``totals``; duplicates are kept.
    """
    stamp = timestamp_value(processed_at).alias("processed_at")
    columns = ["event_type", "event_count", "unique_users", "process_date"]
    return by_type.select(*columns).unionByName(totals.select(*columns)).select(*columns, stamp)


def daily_metrics(
    events: DataFrame,
    processed_at: Column | dt.datetime | str | None = None,
    include_sessions: bool = False,
    total_label: str = TOTAL_LABEL,
    with_total_flag: bool = False,
) -> DataFrame:
    """Per-type and total metrics of every event date in ``events``.

    Returns the metrics table's columns (plus ``unique_sessions`` on request):
    per day one row per distinct event type and one ``total_label`` row,
    whose distinct users are counted over the day, not summed from types.
    Undated rows are left out; there is no total across days. An empty
    input gives an empty, typed result. ``with_total_flag`` adds a boolean
    ``is_total`` column, which tells the total row apart even from an event
    type spelled like the label.
    """
    aggregates = [
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
    ]
    if include_sessions:
        aggregates.append(F.count_distinct("session_id").alias("unique_sessions"))
    grouped = dated(events).groupingSets(
        [[F.col("event_date"), F.col("event_type")], [F.col("event_date")]],
        F.col("event_date"),
        F.col("event_type"),
    ).agg(*aggregates, F.grouping("event_type").alias("total_group"))
    columns = [
        F.when(F.col("total_group") == 1, F.lit(total_label)).otherwise(F.col("event_type")).alias("event_type"),
        "event_count",
        "unique_users",
        F.col("event_date").alias("process_date"),
        timestamp_value(processed_at).alias("processed_at"),
    ]
    if include_sessions:
        columns.append("unique_sessions")
    if with_total_flag:
        columns.append((F.col("total_group") == 1).alias("is_total"))
    return grouped.select(*columns)


def _with_total(grouped: DataFrame, users: str) -> DataFrame:
    """Period rows with a total row of zeros if there was nothing to count."""
    total = grouped.sparkSession.range(1).select(F.lit(1).alias("wanted"))
    rows = grouped.join(total, F.col("total_flag") == F.col("wanted"), "full")
    return rows.select(
        "event_type",
        F.col("wanted").isNotNull().alias("is_total"),
        *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("event_count", users)),
    )


def period_metrics(events: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Counts and exact distinct users per type over a whole period, plus a total row.

    Rows with event date in ``start..end`` count once for the period, so a
    user active on many days is one user. The total row has a NULL
    ``event_type`` and ``is_total`` true.
    """
    period = events.where(F.col("event_date").between(F.lit(date_value(start)), F.lit(date_value(end))))
    grouped = period.groupingSets([[F.col("event_type")], []], F.col("event_type")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.grouping("event_type").alias("total_flag"),
    )
    return _with_total(grouped, "unique_users")


def _estimate(column: str):
    """Estimated distinct non-NULL values of ``column`` from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))


def approx_daily_metrics(
    events: DataFrame,
    processed_at: Column | dt.datetime | str | None = None,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Daily metrics with distinct users estimated by HyperLogLog sketches.

    Same rows as :func:`daily_metrics`, from one scan and one grouping-sets
    aggregation. Map tasks send one partial sketch (a few kilobytes) per
    group instead of every (day, type, user), so the shuffle does not grow
    with the number of users however large a day is.
    """
    grouped = dated(events).groupingSets(
        [[F.col("event_date"), F.col("event_type")], [F.col("event_date")]],
        F.col("event_date"),
        F.col("event_type"),
    ).agg(
        F.count(F.lit(1)).alias("event_count"),
        _estimate("user_id").alias("unique_users"),
        F.grouping("event_type").alias("is_total"),
    )
    return grouped.select(
        F.when(F.col("is_total") == 1, F.lit(total_label)).otherwise(F.col("event_type")).alias("event_type"),
        "event_count",
        "unique_users",
        F.col("event_date").alias("process_date"),
        timestamp_value(processed_at).alias("processed_at"),
    )


def approx_daily_sessions(events: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL session labels per event date."""
    return (
        dated(events)
        .groupBy(F.col("event_date").alias("process_date"))
        .agg(_estimate("session_id").alias("approx_sessions"))
    )


def approx_period_users(events: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per-type and total counts over a period with estimated distinct users (one aggregation)."""
    period = events.where(F.col("event_date").between(F.lit(date_value(start)), F.lit(date_value(end))))
    grouped = period.groupingSets([[F.col("event_type")], []], F.col("event_type")).agg(
        F.count(F.lit(1)).alias("event_count"),
        _estimate("user_id").alias("approx_users"),
        F.grouping("event_type").alias("total_flag"),
    )
    return _with_total(grouped, "approx_users")


__all__ = [
    "METRICS_COLUMNS",
    "approx_daily_metrics",
    "approx_daily_sessions",
    "approx_period_users",
    "combine_metrics",
    "daily_metrics",
    "daily_sessions",
    "daily_totals",
    "dated",
    "day_event_count",
    "events_by_type",
    "on_day",
    "period_metrics",
    "type_metrics",
    "unique_users_by_type",
]
