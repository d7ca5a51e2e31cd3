"""Which offsets a stream has read, and which it never got.

An ingest that outlives its source's retention skips deleted records without a word. This stream notes the ranges of
offsets that arrive, next to the ingest. Missing ranges are worked out from the notes whenever they are asked for,
so records that come late close their gap, and a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.sources.lake import read_or_empty

RANGES_SCHEMA = "topic string, kafka_partition int, first_offset bigint, last_offset bigint"
#: Ranges end at multiples of this, so that the offsets of one partition can be handled by many tasks.
STRETCH = 1_000_000

_PARTITION = ["topic", "kafka_partition"]


def offset_ranges(records: DataFrame) -> DataFrame:
    """The runs of consecutive offsets among topic records, cut at every :data:`STRETCH` offsets."""
    stretch = F.floor(F.col("kafka_offset") / STRETCH).alias("stretch")
    offsets = records.select(*_PARTITION, stretch, "kafka_offset").distinct()
    number = F.row_number().over(Window.partitionBy(*_PARTITION, "stretch").orderBy("kafka_offset"))
    runs = offsets.withColumn("run", F.col("kafka_offset") - number).groupBy(*_PARTITION, "stretch", "run")
    return runs.agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset")).drop("stretch", "run")


def start_offset_notes(
    records: DataFrame, ranges_path: str, checkpoint_path: str, processing_time: str | None = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Note the offsets of a stream of topic records in a table of ranges."""

    def write(batch: DataFrame, _: int) -> None:
        offset_ranges(batch).write.mode("append").parquet(ranges_path)

    writer = records.select(*_PARTITION, "kafka_offset").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def offset_gaps(spark: SparkSession, ranges_path: str) -> DataFrame:
    """Ranges of offsets that were never read although earlier and later ones of their partition were."""
    ranges = read_or_empty(spark, ranges_path, RANGES_SCHEMA).withColumn("stretch", F.floor(F.col("first_offset") / STRETCH))
    earlier = Window.partitionBy(*_PARTITION, "stretch").orderBy("first_offset").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.withColumn("before", F.max("last_offset").over(earlier))
    ends = ranges.groupBy(*_PARTITION, "stretch").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    between = ends.withColumn("before", F.lag("last_offset").over(Window.partitionBy(*_PARTITION).orderBy("stretch")))
    columns = [*_PARTITION, "before", "first_offset"]
    gaps = inside.select(*columns).union(between.select(*columns)).where(F.col("first_offset") > F.col("before") + 1)
    first, last = F.col("before") + 1, F.col("first_offset") - 1
    return gaps.select(*_PARTITION, first.alias("first_offset"), last.alias("last_offset"), (last - first + 1).alias("missing"))
