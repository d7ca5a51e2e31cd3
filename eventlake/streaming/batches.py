"""A lake that a stream writes batch by batch, and that can be compacted while the stream goes on.

Spark's own file sink keeps a log of all files it ever wrote, which only that sink may change. Here each micro-batch
writes a folder of its own instead, named by its number: ``batches=<first>-<last>``, with the day partitions below. Compaction merges
neighbouring folders into one that is named by all their numbers. Readers list these names and take the widest
folders, so that merged ones are no longer opened.

A folder counts from the moment Spark marks it as complete, in one step. A run that fails partway therefore leaves a lake
that reads as before, and a repeated micro-batch or compaction writes the same folder again. Nothing is deleted:
:func:`superseded_folders` names what storage may drop once no reader uses it any more.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from eventlake.operators.ingest import ingest_events, spread_stream
from eventlake.schemas import RAW_COLUMNS, RAW_SCHEMA
from eventlake.sinks.lake import write_lake

Span = tuple[int, int]

# Spark shares the files of one read out by size, and makes the shares larger the more files there are. Each batch has one
# large file, for its own day, and small ones for late events: read all at once, the large files would meet in few tasks.
MOST_READS = 16


def _folder(lake_path: str, span: Span) -> str:
    return f"{lake_path.rstrip('/')}/batches={span[0]:012d}-{span[1]:012d}"


def _complete(spark: SparkSession, lake_path: str) -> list[Span]:
    """First and last batch of every complete folder: wider ones before those inside them."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{lake_path.rstrip('/')}/batches=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = [re.search(r"batches=(\d+)-(\d+)/_SUCCESS$", status.getPath().toString()) for status in found or []]
    return sorted(((int(name[1]), int(name[2])) for name in names if name), key=lambda span: (span[0], -span[1]))


def batch_folders(spark: SparkSession, lake_path: str) -> list[Span]:
    """The folders that readers open, as first and last batch, in order."""
    current: list[Span] = []
    for span in _complete(spark, lake_path):
        if not current or span[0] > current[-1][1]:
            current.append(span)
    return current


def superseded_folders(spark: SparkSession, lake_path: str) -> list[str]:
    """Complete folders that readers no longer open, as their rows are in a wider one."""
    current = set(batch_folders(spark, lake_path))
    return [_folder(lake_path, span) for span in _complete(spark, lake_path) if span not in current]


def read_batches(spark: SparkSession, lake_path: str, after: int = -1, through: int | None = None) -> DataFrame:
    """The lake's rows, or those of the batches after ``after`` up to ``through``.

    A compacted folder is read whole if any of its batches is asked for.
    """
    spans = [s for s in batch_folders(spark, lake_path) if s[1] > after and (through is None or s[0] <= through)]
    if not spans:
        return spark.createDataFrame([], RAW_SCHEMA)
    schema = type(RAW_SCHEMA)([*RAW_SCHEMA.fields]).add("batches", StringType())
    reader = spark.read.schema(schema).option("basePath", lake_path)
    parts = [spans[first::MOST_READS] for first in range(min(MOST_READS, len(spans)))]
    files = reduce(DataFrame.union, (reader.parquet(*(_folder(lake_path, span) for span in part)) for part in parts))
    return files.select(*RAW_COLUMNS)


def start_batch_ingest(
    records: DataFrame,
    lake_path: str,
    checkpoint_path: str,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Ingest a stream of topic records into batch folders (see :func:`eventlake.streaming.start_ingest` for the arguments).

    A micro-batch that is repeated after a crash is skipped if the lake has it already. Keep one checkpoint per lake: a new
    one counts its batches from 0 again.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if not any(first <= number <= last for first, last in batch_folders(spark, lake_path)):
            write_lake(batch, _folder(lake_path, (number, number)), mode="overwrite")

    writer = ingest_events(spread_stream(records, parallelism)).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def compact_batches(spark: SparkSession, lake_path: str, through: int | None = None, everything: bool = False) -> list[Span]:
    """Merge the folders of single micro-batches into one with few, large files per day; return the folders then read.

    Folders compacted earlier stay as they are, so that each row is rewritten once, however old the lake is; with
    ``everything`` they are merged too. ``through`` leaves later batches alone. The stream may run meanwhile.
    """
    spans = [s for s in batch_folders(spark, lake_path) if through is None or s[1] <= through]
    if not everything:
        merged = [i for i, (first, last) in enumerate(spans) if last > first]
        spans = spans[merged[-1] + 1 :] if merged else spans
    if len(spans) > 1:
        whole = (spans[0][0], spans[-1][1])
        write_lake(read_batches(spark, lake_path, whole[0] - 1, whole[1]), _folder(lake_path, whole), mode="overwrite")
    return batch_folders(spark, lake_path)


def days_in_batches(spark: SparkSession, lake_path: str, after: int, through: int) -> list:
    """Event dates with rows in the given batches. Only partition values are read; there is one date per day of events."""
    rows = read_batches(spark, lake_path, after, through).select(F.make_date("year", "month", "day").alias("day"))
    return sorted(row.day for row in rows.where("day IS NOT NULL").distinct().collect())
