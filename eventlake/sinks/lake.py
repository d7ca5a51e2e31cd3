"""Writing raw events into a lake partitioned by year, month and day.

Rows are rebalanced on the partition columns before writing: adaptive query
execution then splits a day that holds a large share of the rows into
several tasks and merges small days, so each task writes a few files of
reasonable size into one or few day directories, and no single task has to
write a hot day alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlake.schemas import LAKE_PARTITIONS, RAW_COLUMNS
from eventlake.sources.lake import has_sink_log


def write_lake(events: DataFrame, lake_path: str, mode: str = "append") -> None:
    """Write raw events to ``lake_path`` as Snappy Parquet partitioned by year, month, day.

    Undated rows go to the ``__HIVE_DEFAULT_PARTITION__`` directories.
    ``mode`` is a Spark save mode; the default appends.
    """
    (
        events.select(*RAW_COLUMNS)
        .hint("rebalance", *LAKE_PARTITIONS)
        .write.mode(mode)
        .option("compression", "snappy")
        .partitionBy(*LAKE_PARTITIONS)
        .parquet(lake_path)
    )


def append_lake(events: DataFrame, lake_path: str) -> None:
    """Append raw events to the lake (a batch backfill).

    Refuses a lake that a stream writes: readers follow the stream's log of
    files and would never see the appended ones. Send such rows through the stream.
    """
    if has_sink_log(events.sparkSession, lake_path):
        raise ValueError(f"{lake_path} is written by a stream; append to its topic instead")
    write_lake(events, lake_path, mode="append")
