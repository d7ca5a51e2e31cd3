"""Data quality reports over the topic and the lake.

All of them are single-pass aggregations: one scan, map-side partial
aggregation, and a shuffle of already-reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.calendar import utc_date
from eventlake.operators.ingest import ingest_events
from eventlake.schemas import RAW_COLUMNS

_FIELDS = ["user_id", "event_type", "event_timestamp", "page_id", "product_id", "session_id"]

# Kinds of parse failure, in report order.
PARSE_KINDS = ["tombstone", "unreadable", "no_timestamp", "bad_timestamp", "no_user", "no_type", "ok"]


def _all_fields_null():
    condition = F.lit(True)
    for name in _FIELDS:
        condition = condition & F.col(name).isNull()
    return condition


def undated_events(events: DataFrame) -> DataFrame:
    """Lake rows without an event date, with the reason.

    ``unreadable``: all six event fields are NULL; ``no_timestamp``: the time
    text is missing; ``bad_timestamp``: the text is present but rejected.
    """
    reason = (
        F.when(_all_fields_null(), F.lit("unreadable"))
        .when(F.col("event_timestamp").isNull(), F.lit("no_timestamp"))
        .otherwise(F.lit("bad_timestamp"))
    )
    return events.where(F.col("event_date").isNull()).select(*RAW_COLUMNS, reason.alias("reason"))


def partition_mismatches(events: DataFrame) -> DataFrame:
    """Lake rows whose partition columns or event time disagree with their event date.

    Jobs find a day's rows through the day's partition (and the undated
    one), so a row filed under the wrong partition would be counted on the
    wrong day or missed. ``problem`` is ``date_without_partition`` (a date
    but a NULL partition part), ``partition_without_date`` (partition parts
    but no date), ``partition_differs`` (both set, different days) or
    ``time_differs`` (the UTC date of event_ts is not event_date). Rows
    without any of these problems are left out.
    """
    date = F.col("event_date")
    parts = [F.col("year"), F.col("month"), F.col("day")]
    any_part_null = parts[0].isNull() | parts[1].isNull() | parts[2].isNull()
    all_parts_null = parts[0].isNull() & parts[1].isNull() & parts[2].isNull()
    same_day = (
        (parts[0] == F.year(date)) & (parts[1] == F.month(date)) & (parts[2] == F.dayofmonth(date))
    )
    problem = (
        F.when(date.isNotNull() & any_part_null, F.lit("date_without_partition"))
        .when(date.isNull() & ~all_parts_null, F.lit("partition_without_date"))
        .when(date.isNotNull() & ~same_day, F.lit("partition_differs"))
        .when(~utc_date(F.col("event_ts")).eqNullSafe(date), F.lit("time_differs"))
    )
    return events.select(*RAW_COLUMNS, problem.alias("problem")).where(F.col("problem").isNotNull())


def parse_failure_summary(records: DataFrame) -> DataFrame:
    """Topic records per kind of parse failure: ``kind, records``, all seven kinds present.

    ``tombstone``: no value; ``unreadable``: a value but no event field;
    then, among the rest, ``no_timestamp``, ``bad_timestamp``, ``no_user`` and
    ``no_type`` (a record may count in several); ``ok``: none of these.
    """
    rows = ingest_events(records, ["value"])
    tombstone = F.col("value").isNull()
    unreadable = ~tombstone & _all_fields_null()
    rest = ~tombstone & ~unreadable
    no_timestamp = rest & F.col("event_timestamp").isNull()
    bad_timestamp = rest & F.col("event_timestamp").isNotNull() & F.col("event_ts").isNull()
    no_user = rest & F.col("user_id").isNull()
    no_type = rest & F.col("event_type").isNull()
    ok = rest & ~(no_timestamp | bad_timestamp | no_user | no_type)
    kinds = [tombstone, unreadable, no_timestamp, bad_timestamp, no_user, no_type, ok]
    totals = rows.agg(
        *[F.count(F.when(flag, F.lit(1))).alias(name) for name, flag in zip(PARSE_KINDS, kinds)]
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name in PARSE_KINDS)
    return totals.selectExpr(f"stack({len(PARSE_KINDS)}, {pairs}) AS (kind, records)")


def _digest(column: str):
    """SHA-256 of a binary column as 32 bytes; NULL stays NULL."""
    return F.unhex(F.sha2(F.col(column), 256))


def redelivery_report(records: DataFrame) -> DataFrame:
    """Repeated delivery on the topic, as one row.

    ``records``: all rows; ``distinct_messages``: distinct (key, value)
    pairs, NULL equal to NULL; ``repeated``: the difference;
    ``duplicate_rows``: rows minus distinct (topic, partition, offset).

    Pairs are compared by their SHA-256 digests, so the shuffle carries 64
    bytes per message instead of values of up to tens of kilobytes. Both
    distinct counts come from one scan; a struct key keeps NULL equal to NULL.
    """
    message = F.struct(_digest("key").alias("key"), _digest("value").alias("value"))
    position = F.struct("topic", "kafka_partition", "kafka_offset")
    counts = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(message).alias("distinct_messages"),
        F.count_distinct(position).alias("distinct_positions"),
    )
    return counts.select(
        "records",
        "distinct_messages",
        (F.col("records") - F.col("distinct_messages")).alias("repeated"),
        (F.col("records") - F.col("distinct_positions")).alias("duplicate_rows"),
    )


def event_type_profile(events: DataFrame) -> DataFrame:
    """Per exact event type: ``events, users, first_day, last_day``."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
    )


def busiest_user_share(events: DataFrame) -> DataFrame:
    """Per event date: events, users, the busiest user and that user's share of the events.

    Two aggregations, no window: events per (day, user) with map-side
    combining (a hot user becomes one row per task), then per day the
    largest of (events, user id), so ties go to the larger user id. Rows
    without a user count as events but never as the busiest user.
    """
    per_user = (
        events.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_user.groupBy("event_date").agg(
        F.sum("n").alias("events"),
        F.count("user_id").alias("users"),
        F.max(F.when(F.col("user_id").isNotNull(), F.struct("n", "user_id"))).alias("top"),
    )
    return per_day.select(
        F.col("event_date").alias("process_date"),
        F.col("events").cast("bigint").alias("events"),
        "users",
        F.col("top.user_id").alias("busiest_user"),
        F.col("top.n").alias("busiest_events"),
        (F.col("top.n") / F.col("events")).alias("busiest_share"),
    )


def ingest_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: records read, offset range and send-time range."""
    return records.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.min("kafka_timestamp").alias("first_sent"),
        F.max("kafka_timestamp").alias("last_sent"),
    )


def late_event_counts(records: DataFrame) -> DataFrame:
    """Per event date: events, events sent on a later UTC day, and the largest delay in days."""
    rows = ingest_events(records, ["kafka_timestamp"]).where(F.col("event_date").isNotNull())
    delay = F.datediff(utc_date(F.col("kafka_timestamp")), F.col("event_date"))
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay > 0, F.lit(1))).alias("late_events"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
