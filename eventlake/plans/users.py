"""Users of any period from what is stored per day, without reading the lake again.

Two summaries of a day's users can be merged with those of other days:

- a HyperLogLog sketch per event type: a few kilobytes, however many users there are, and an estimate;
- bitmaps of the user ids: exact, a bit for each id up to the highest one.

Merging is idempotent: a user or a row counted twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.values import timestamp_value
from eventlake.operators.metrics import SKETCH_LG_K, dated
from eventlake.sources.lake import read_or_empty

SKETCHED_SCHEMA = "event_type string, is_total boolean, event_count bigint, users binary, processed_at timestamp, process_date date"
BITMAP_SCHEMA = "bucket bigint, users binary, event_date date"


def write_sketched_metrics(events: DataFrame, metrics_path: str, processed_at: Column | dt.datetime | str | None = None) -> None:
    """Write each day's metrics with a sketch of its users; the days of ``events`` are replaced, others stay."""
    grouped = dated(events).groupingSets([[F.col("event_date"), F.col("event_type")], [F.col("event_date")]], F.col("event_date"), F.col("event_type"))
    metrics = grouped.agg(
        (F.grouping("event_type") == 1).alias("is_total"),
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("users"),
    )
    metrics = metrics.withColumnRenamed("event_date", "process_date").withColumn("processed_at", timestamp_value(processed_at))
    writer = metrics.hint("rebalance", "process_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("process_date").parquet(metrics_path)


def period_users(spark: SparkSession, metrics_path: str, period: str) -> DataFrame:
    """Events and estimated users per ``period`` (week, month, quarter or year) and event type, from the stored metrics.

    Weeks begin on Monday. The row with ``is_total`` counts all types together.
    """
    metrics = read_or_empty(spark, metrics_path, SKETCHED_SCHEMA)
    first = F.to_date(F.date_trunc(period, F.col("process_date").cast("timestamp_ntz")))
    grouped = metrics.groupBy(F.lit(period).alias("period"), first.alias("first_day"), "event_type", "is_total")
    users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return grouped.agg(F.sum("event_count").alias("event_count"), users.alias("approx_users"))


def add_daily_users(events: DataFrame, users_path: str) -> None:
    """Add the users of ``events`` to the stored bitmaps of their days.

    Rows are only appended, so a repeated run does no harm, and a late event costs what an early one does.
    """
    days = dated(events).groupBy("event_date", F.bitmap_bucket_number("user_id").alias("bucket"))
    days = days.agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))
    days.select("bucket", "users", "event_date").hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(users_path)


def active_users(spark: SparkSession, users_path: str, week_days: int = 7, month_days: int = 30) -> DataFrame:
    """Exact distinct users of each stored day, and of the 7 and 30 days that end on it.

    A day whose events have no user has 0 users of its own.
    """
    stored = read_or_empty(spark, users_path, BITMAP_SCHEMA)
    stored = stored.groupBy("event_date", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(month_days - 1))).alias("ahead")
    reached = stored.select(F.col("event_date").alias("day"), "bucket", "users", ahead).select(F.date_add("day", F.col("ahead")).alias("event_date"), "bucket", "users", "ahead")
    reached = reached.join(stored.select("event_date").distinct(), "event_date", "left_semi")
    spans = {"day_users": 1, "week_users": week_days, "month_users": month_days}
    merged = reached.groupBy("event_date", "bucket")
    merged = merged.agg(*(F.bitmap_count(F.bitmap_or_agg(F.when(F.col("ahead") < days, F.col("users")))).alias(name) for name, days in spans.items()))
    return merged.groupBy("event_date").agg(*(F.sum(name).alias(name) for name in spans))
