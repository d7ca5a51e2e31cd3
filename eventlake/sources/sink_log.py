"""The commit log of a lake that Spark's file sink writes: which micro-batch added which file.

The sink writes one log file per micro-batch, a JSON line for each data file. Every few batches it writes all lines
so far into one file instead and later deletes the single ones. The batch of a file is then no longer known, so
read the log before that (``spark.sql.streaming.fileSink.log.cleanupDelay``) and keep the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(log: tuple[str, str]) -> list[tuple[int, str]]:
    """The lines of a log file, with the batch that its name tells."""
    name = log[0].rsplit("/", 1)[1].removesuffix(".compact")
    return [(int(name), line) for line in log[1].splitlines() if line.startswith("{")] if name.isdigit() else []


def _one_form(path: str) -> Column:
    """A file's URI with a single slash behind its scheme; the log and the file metadata differ in that."""
    return F.regexp_replace(path, r"^([^/:]+):/+", "$1:/")


def committed_files(spark: SparkSession, lake_path: str) -> DataFrame:
    """One row per data file of the lake: the micro-batch that added it, its path and its size in bytes."""
    # Spark's table readers skip folders of this name, so the log is read as plain text files.
    logs = spark.sparkContext.wholeTextFiles(f"{lake_path.rstrip('/')}/_spark_metadata/[0-9]*")
    lines = spark.createDataFrame(logs.flatMap(_lines), "batch_id bigint, line string")
    found = lines.select("batch_id", F.from_json("line", "path string, size bigint").alias("file")).where("file.path IS NOT NULL")
    files = found.groupBy("file.path").agg(F.min("batch_id").alias("batch_id"), F.first("file.size").alias("bytes"))
    return files.select("batch_id", "path", "bytes")


def ingest_batches(spark: SparkSession, lake: DataFrame, lake_path: str) -> DataFrame:
    """Per micro-batch: files, rows and day partitions that it committed (the undated partition is one).

    ``lake`` is the lake at ``lake_path``, read at its root. Rows are counted from Parquet footers. A batch without rows has no file and no row here.
    """
    rows = lake.groupBy(_one_form("_metadata.file_path").alias("path"), "year", "month", "day").agg(F.count("*").alias("rows"))
    per_file = committed_files(spark, lake_path).withColumn("path", _one_form("path")).join(rows, "path", "left")
    partition = F.when(F.col("rows").isNotNull(), F.struct("year", "month", "day"))
    return per_file.groupBy("batch_id").agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.size(F.collect_set(partition)).cast("bigint").alias("partitions"),
    )
