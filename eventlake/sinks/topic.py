"""Publishing events as keyed messages.

Ordering per user is what matters to consumers: all messages of one key go
to one topic partition, in event-time order.

To a broker, order within a partition is the order of arrival, so every key
is sent by exactly one task: rows are hash-partitioned on the key and sorted
by key and event time inside each task. Many tasks write in parallel, each
owning a disjoint set of keys; a key that holds a large share of the rows
is necessarily sent by one task.

To a topic folder, order is carried by the offset column instead, so even a
very hot key is split: rows are range-partitioned on (key, event time), each
task holds a contiguous slice of one or more keys' timelines, and offsets
(the task number in the high bits) increase along the global order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.messages import encode_key, encode_value


def to_messages(events: DataFrame) -> DataFrame:
    """Encode raw events as ``key, value`` messages plus the ``event_ts`` used for ordering."""
    return events.select(
        encode_key(F.col("user_id")).alias("key"),
        encode_value(
            F.col("user_id"),
            F.col("event_type"),
            F.col("event_timestamp"),
            F.col("page_id"),
            F.col("product_id"),
            F.col("session_id"),
        ).alias("value"),
        "event_ts",
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Raw events as ``key, value`` messages: the inverse of parsing a message.

    The key is the user id as UTF-8 decimal text (NULL for no user); the
    value a compact JSON object of the six event fields, NULL fields left out.
    """
    return to_messages(events).select("key", "value")


def _ordered(messages: DataFrame, tasks: int | None) -> DataFrame:
    spread = messages.repartition(tasks, "key") if tasks else messages.repartition("key")
    return spread.sortWithinPartitions(F.col("key"), F.col("event_ts").asc_nulls_last())


def publish_kafka(
    events: DataFrame,
    bootstrap_servers: str,
    topic: str,
    tasks: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Send every raw event to a Kafka topic, keyed by user, in event-time order per key.

    Needs the Spark Kafka connector. The broker's default partitioner maps
    equal keys to one partition; idempotent producers keep each task's
    order. ``tasks`` sets the number of writing tasks. Delivery is
    at-least-once: a retried task sends its records again, and events carry
    no id to deduplicate on downstream.
    """
    writer = (
        _ordered(to_messages(events), tasks)
        .select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.enable.idempotence", "true")
    )
    for name, value in (options or {}).items():
        writer = writer.option(name, value)
    writer.save()


def publish_to_folder(
    events: DataFrame,
    path: str,
    topic: str,
    partitions: int,
    tasks: int | None = None,
) -> None:
    """Write every raw event as a topic record into a folder of Parquet files.

    The folder is a topic that :func:`eventlake.sources.topic_file_stream`
    can read: ``kafka_partition`` is a hash of the key modulo
    ``partitions`` (equal keys share a partition), and ``kafka_offset``
    increases with (key, event time, NULL times last), so reading a key's
    records in offset order gives event-time order even when the key was
    written by several tasks. ``kafka_timestamp`` is the write time.
    """
    order = [F.col("key"), F.col("event_ts").asc_nulls_last()]
    messages = to_messages(events)
    spread = messages.repartitionByRange(tasks, *order) if tasks else messages.repartitionByRange(*order)
    ordered = spread.sortWithinPartitions(*order)
    records = ordered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.when(F.col("key").isNull(), F.lit(0))
        .otherwise(F.pmod(F.hash(F.col("key")), F.lit(partitions)))
        .alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("kafka_timestamp"),
        F.lit(0).alias("kafka_timestamp_type"),
    )
    records.write.mode("append").parquet(path)
