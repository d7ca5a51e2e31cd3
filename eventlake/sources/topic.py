"""The event topic as a streaming source: Kafka, or files of topic records.

Both return the same columns, named as in :data:`eventlake.schemas.TOPIC_SCHEMA`,
so the ingest transform cannot tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schemas import TOPIC_SCHEMA


def kafka_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of topic records.

    Starts from the earliest offset on a new checkpoint; with
    ``fail_on_data_loss=False`` a range the broker has already deleted is
    skipped instead of failing the query. ``min_partitions`` splits the
    offset ranges of a topic with few partitions over at least that many
    tasks, without a shuffle. Needs the Spark Kafka connector package on the
    classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions is not None:
        reader = reader.option("minPartitions", str(min_partitions))
    for name, value in (options or {}).items():
        reader = reader.option(name, value)
    return reader.load().select(
        "key",
        "value",
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("timestampType").alias("kafka_timestamp_type"),
    )


def topic_file_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Stream Parquet files of topic records from a folder, oldest files first.

    New files dropped into the folder are picked up by later triggers, which
    makes a folder behave like a topic whose segments are files. ``glob``
    restricts the folder to matching file names. A segment deleted by
    retention after a batch was planned is dropped when the batch is
    re-planned on restart; with ``fail_on_data_loss=False`` a segment
    deleted between listing and reading within a run is skipped as well,
    instead of failing the batch.
    """
    # By default Spark ignores files a week older than the newest one seen, such as restored segments.
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", "36500d")
    if not fail_on_data_loss:
        reader = reader.option("ignoreMissingFiles", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
