"""Schemas and fixed labels of the clickstream data model.

Every read in the library passes one of these schemas explicitly, so a table
never changes shape because of what one file footer happens to say.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Label of the per-day total row in the metrics table.
TOTAL_LABEL = "_DAILY_TOTAL_"

# Fields of the JSON object carried in a message value.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("page_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("session_id", T.StringType()),
    ]
)

# One record of the event topic, as a stream source or a topic dump returns it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("kafka_timestamp_type", T.IntegerType()),
    ]
)

# Columns derived from the event time text.
TIME_COLUMNS = ["event_ts", "event_date", "year", "month", "day"]

# Partition columns of the raw event lake.
LAKE_PARTITIONS = ["year", "month", "day"]

# The raw event lake: parsed events plus event time and partition columns.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("page_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The daily metrics table, partitioned by process_date.
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("process_date", T.DateType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]
METRICS_PARTITION = "process_date"

# A listing of files under the lake, one row per file.
FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
    ]
)

# Runs of the daily metrics job as the scheduler recorded them.
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("queued_at", T.TimestampType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("date_arg", T.StringType()),
    ]
)
