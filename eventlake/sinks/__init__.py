"""Writers: the raw lake, the metrics table, and the event topic."""

from eventlake.sinks.lake import append_lake, write_lake
from eventlake.sinks.metrics import write_metrics
from eventlake.sinks.topic import encode_events, publish_kafka, publish_to_folder, to_messages

__all__ = [
    "append_lake",
    "encode_events",
    "publish_kafka",
    "publish_to_folder",
    "to_messages",
    "write_lake",
    "write_metrics",
]
