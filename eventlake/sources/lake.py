"""Reading the partitioned raw event lake and the metrics table.

Both tables are addressed by their root folder. Reading the root (never a
leaf directory) lets Spark use a stream sink's commit log, so files left by
failed micro-batches are not counted, and lets a filter on the partition
columns prune directories before any file is opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schemas import METRICS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


def _missing(error: Exception) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the relation, which lists the root
        return df
    except Exception as error:  # a missing root reads as an empty table
        if _missing(error):
            return spark.createDataFrame([], schema)
        raise


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """All rows of a raw lake partitioned by year, month and day; empty if the root is missing."""
    return read_or_empty(spark, lake_path, RAW_SCHEMA).select(*RAW_COLUMNS)


def day_filter(days: Iterable[dt.date]) -> Column:
    """Predicate on the lake's partition columns selecting the given days.

    It names only ``year``, ``month`` and ``day``, so Spark applies it as a
    partition filter: no file of another day is opened. (A path-based
    relation still lists the whole root when it is created; see
    :func:`read_lake_days` to list only some days.)
    """
    keys = [day.year * 10_000 + day.month * 100 + day.day for day in sorted(set(days))]
    return (F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")).isin(keys)


_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def read_lake_days(spark: SparkSession, lake_path: str, days: Iterable[dt.date]) -> DataFrame:
    """Rows of a batch-written lake under the given days' directories and the undated ones.

    Only those directories are listed (one glob per partition level, with
    ``basePath`` keeping the partition columns), instead of every file under
    the root, so a daily job's planning does not grow with the lake's
    history. The glob may match a few extra directories (the cross product
    of the days' years, months and days); callers still filter on the days.
    Use :func:`read_lake` for a lake written by a stream sink: its commit
    log is only honoured when the root is read.
    """
    wanted = sorted(set(days))
    root = lake_path.rstrip("/")
    if not wanted:
        return spark.createDataFrame([], RAW_SCHEMA)

    def level(values) -> str:
        return "{" + ",".join([*sorted({str(value) for value in values}), _NULL_PART]) + "}"

    pattern = (
        f"{root}/year={level(d.year for d in wanted)}"
        f"/month={level(d.month for d in wanted)}/day={level(d.day for d in wanted)}"
    )
    try:
        frame = spark.read.schema(RAW_SCHEMA).option("basePath", root).parquet(pattern)
        frame.schema
    except Exception as error:  # no directory matched: nothing to read
        if _missing(error):
            return spark.createDataFrame([], RAW_SCHEMA)
        raise
    return frame.select(*RAW_COLUMNS)


def has_sink_log(spark: SparkSession, lake_path: str) -> bool:
    """True when the lake was written by a stream sink (it holds a ``_spark_metadata`` log)."""
    try:
        spark.read.format("binaryFile").load(f"{lake_path.rstrip('/')}/_spark_metadata").schema
        return True
    except Exception as error:  # no log folder: a batch-written lake or no lake
        if _missing(error):
            return False
        raise


def open_lake(spark: SparkSession, lake_path: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """The lake for jobs about ``days``, read the cheapest correct way.

    A stream-written lake is read at its root (its commit log lists the
    committed files, no directory walk); a batch-written lake lists only the
    days' directories (:func:`read_lake_days`). Without days, the whole lake.
    """
    if days is None or has_sink_log(spark, lake_path):
        return read_lake(spark, lake_path)
    return read_lake_days(spark, lake_path, days)


def read_days(lake: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The rows of the given days, selected on the partition columns.

    ``lake`` is a lake read with :func:`read_lake` (then the filter prunes
    partitions) or any frame with the raw columns (then it is pushed into the
    scan). Undated rows never match. A day without rows gives no rows.
    """
    return lake.where(day_filter(days))


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """All rows of a metrics table partitioned by process_date; empty if the root is missing."""
    return read_or_empty(spark, metrics_path, METRICS_SCHEMA).select(*METRICS_SCHEMA.fieldNames())
