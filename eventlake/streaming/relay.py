"""Relay: publish a topic's events to a second topic while they arrive.

Every record becomes exactly one message. Readable events go on in the
standard form (see :func:`eventlake.sinks.topic.encode_events`); records
without any readable field go unchanged to a dead-letter topic for repair.

Nothing is shuffled or sorted: each task passes on its source partition in
order, so the records of one key from one source partition stay in order, and
a key with very many records costs no more than its source partition does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.functions.messages import encode_key, encode_value
from eventlake.operators.ingest import parse_events
from eventlake.streaming.ingest import DEFAULT_TRIGGER

_FIELDS = ["user_id", "event_type", "event_timestamp", "page_id", "product_id", "session_id"]
_SOURCE = ["kafka_partition", "kafka_offset", "kafka_timestamp", "kafka_timestamp_type"]


def relay_messages(records: DataFrame, events_topic: str = "events", dead_letters_topic: str = "dead_letters") -> DataFrame:
    """Topic records to ``topic, key, value`` messages, with the source position of each."""
    received = records.select(F.col("key"), F.col("value"), F.struct("key", "value").alias("received"), *_SOURCE)
    events = parse_events(received, ["received", *_SOURCE])
    unreadable = F.coalesce(*(F.col(name).cast("string") for name in _FIELDS)).isNull()
    return events.select(
        F.when(unreadable, dead_letters_topic).otherwise(events_topic).alias("topic"),
        F.when(unreadable, F.col("received.key")).otherwise(encode_key(F.col("user_id"))).alias("key"),
        F.when(unreadable, F.col("received.value")).otherwise(encode_value(*map(F.col, _FIELDS))).alias("value"),
        *_SOURCE,
    )


def _start(writer: DataStreamWriter, checkpoint_path: str, processing_time: str, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.outputMode("append").option("checkpointLocation", checkpoint_path).trigger(**trigger).start()


def start_relay_to_kafka(
    records: DataFrame,
    bootstrap_servers: str,
    checkpoint_path: str,
    events_topic: str = "events",
    dead_letters_topic: str = "dead_letters",
    processing_time: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Relay a stream of topic records to Kafka topics.

    Needs the Spark Kafka connector. The broker's default partitioner keeps a
    key in one topic partition. Read the source without ``min_partitions``,
    which would split a source partition over tasks. Delivery is at least once:
    a batch that is repeated after a failure sends its records again.
    """
    messages = relay_messages(records, events_topic, dead_letters_topic).select("topic", "key", "value")
    writer = messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    return _start(writer.option("kafka.enable.idempotence", "true"), checkpoint_path, processing_time, available_now)


def start_relay_to_folder(
    records: DataFrame,
    path: str,
    checkpoint_path: str,
    partitions: int,
    source_partitions: int = 1024,
    processing_time: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Relay a stream of topic records, each exactly once, to a folder of topic files.

    A hash of the key picks one of ``partitions`` topic partitions. Offsets follow from
    the source's (offset times ``source_partitions``, which must exceed its highest
    partition number, plus the partition), so they grow with them and never clash.
    """
    partition = F.coalesce(F.pmod(F.hash("key"), F.lit(partitions)), F.lit(0))
    offset = F.col("kafka_offset") * source_partitions + F.col("kafka_partition")
    messages = relay_messages(records).withColumns({"kafka_partition": partition, "kafka_offset": offset})
    return _start(messages.writeStream.format("parquet").option("path", path), checkpoint_path, processing_time, available_now)
