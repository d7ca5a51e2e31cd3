"""Stream ingest: the event topic into the raw lake, partitioned by event date.

The stream is stateless: each micro-batch is one narrow stage (decode, parse,
derive time columns) and a partitioned Parquet append. Progress lives in the
checkpoint; the file sink's commit log makes each batch's files visible
exactly once, so a restart resumes from the recorded offsets and never
rewrites or duplicates committed rows. There is no watermark: a late event
goes to its own day's partition whenever it arrives, and an undated one to
the NULL partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.ingest import ingest_events, spread_stream
from eventlake.schemas import LAKE_PARTITIONS

DEFAULT_TRIGGER = "10 seconds"


def start_ingest(
    records: DataFrame,
    lake_path: str,
    checkpoint_path: str,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Start ingesting a stream of topic records into the lake at ``lake_path``.

    By default a micro-batch runs every 10 seconds until the query is
    stopped; ``available_now`` instead processes what the source holds and
    stops. Keep one checkpoint per lake folder. ``parallelism`` spreads each
    micro-batch over that many tasks before parsing, for sources that arrive
    in fewer partitions than there are cores (a Kafka source can use
    ``min_partitions`` instead, without a shuffle).
    """
    writer = (
        ingest_events(spread_stream(records, parallelism))
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*LAKE_PARTITIONS)
        .option("path", lake_path)
        .option("checkpointLocation", checkpoint_path)
        .option("compression", "snappy")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish; re-raise its failure if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
