"""Running aggregates over the topic stream.

Each trigger emits only the groups it changed (update mode), each with its
full current value. The sink appends them to a table of changes with the id of their
batch; the current value of a group is the one of its latest batch. Nothing is
ever overwritten, so a crash loses no group, and a batch replayed after a
failure only repeats its own rows. :func:`current_state` reads the table; writing its
result to a new place compacts it.

No watermark is set: counts must include late rows whenever they arrive.
The state holds one small row per (day, type) or one sketch per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.ingest import ingest_events, spread_stream
from eventlake.sources.lake import read_or_empty

BATCH_COLUMN = "batch_id"

#: Groups and columns of the running event counts.
COUNT_KEYS = ["event_date", "event_type"]
COUNT_SCHEMA = "event_date date, event_type string, event_count bigint"

# Relative standard deviation of the streaming distinct-user estimate.
APPROX_RSD = 0.01


def _changes_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    return write


def _start(
    aggregated: DataFrame,
    table_path: str,
    checkpoint_path: str,
    processing_time: str | None,
    available_now: bool,
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_changes_writer(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_event_counts(
    records: DataFrame,
    table_path: str,
    checkpoint_path: str,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Keep ``event_date, event_type, event_count`` over dated events of the topic stream.

    ``parallelism`` spreads each micro-batch before parsing (see ``start_ingest``).
    """
    counts = (
        ingest_events(spread_stream(records, parallelism))
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return _start(counts, table_path, checkpoint_path, processing_time, available_now)


def start_approx_daily_users(
    records: DataFrame,
    table_path: str,
    checkpoint_path: str,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Keep ``event_date, event_count, approx_users`` per day over the topic stream.

    Exact distinct counts need every user id in state; a HyperLogLog++
    estimate keeps a fixed-size register array per day instead.
    """
    per_day = (
        ingest_events(spread_stream(records, parallelism))
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.approx_count_distinct("user_id", APPROX_RSD).alias("approx_users"),
        )
    )
    return _start(per_day, table_path, checkpoint_path, processing_time, available_now)


def current_state(spark: SparkSession, table_path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current row of every group in a table of changes written by a running aggregate.

    ``schema`` is the DDL of the emitted columns.
    """
    changes = read_or_empty(spark, table_path, f"{schema}, {BATCH_COLUMN} bigint")
    names = [field.strip().split()[0] for field in schema.split(",")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*names), BATCH_COLUMN).alias("latest"))
    return latest.select("latest.*")


def lost_event_counts(spark: SparkSession, table_path: str, checkpoint_path: str) -> DataFrame:
    """Groups whose count in the stream's checkpoint differs from the newest one in the table of changes.

    Returns ``event_date, event_type, counted, published``; ``published`` is NULL for groups that the table lacks. The
    checkpoint is only read. The stream must have stopped, or a count may be ahead of its publication.
    """
    state = spark.read.format("statestore").load(checkpoint_path)
    counted = state.select("key.event_date", "key.event_type", F.col("value.count").alias("counted"))
    published = current_state(spark, table_path, COUNT_KEYS, COUNT_SCHEMA).withColumnRenamed("event_count", "published")
    same = counted["event_date"].eqNullSafe(published["event_date"]) & counted["event_type"].eqNullSafe(published["event_type"])
    found = counted.join(published.select(*COUNT_KEYS, "published"), same, "left").where(~F.col("counted").eqNullSafe(F.col("published")))
    return found.select(counted["event_date"], counted["event_type"], "counted", "published")


def publish_lost_counts(lost: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Publish the counts that :func:`lost_event_counts` found, as the checkpoint's last batch would have done."""
    spark = lost.sparkSession
    batch = spark.read.format("state-metadata").load(checkpoint_path).agg(F.max("maxBatchId")).first()[0]
    _changes_writer(table_path)(lost.select(*COUNT_KEYS, F.col("counted").alias("event_count")), batch)
