"""Readers: the event topic (Kafka or files), the raw lake, the metrics table, file listings."""

from eventlake.sources.lake import has_sink_log, open_lake, read_days, read_lake, read_lake_days, read_metrics
from eventlake.sources.listing import list_files, list_metrics_days
from eventlake.sources.tables import (
    read_file_listing,
    read_lake_table,
    read_metrics_table,
    read_runs,
    read_topic_table,
    table_path,
)
from eventlake.sources.topic import kafka_source, topic_file_stream

__all__ = [
    "kafka_source",
    "list_files",
    "list_metrics_days",
    "read_days",
    "read_file_listing",
    "has_sink_log",
    "open_lake",
    "read_lake",
    "read_lake_days",
    "read_lake_table",
    "read_metrics",
    "read_metrics_table",
    "read_runs",
    "read_topic_table",
    "table_path",
    "topic_file_stream",
]
