"""Listing the files under a table folder as a DataFrame.

The listing is done by Spark's file index (in parallel for many
directories) through the ``binaryFile`` source with the ``content`` column
never selected, so no file is opened. Hidden entries (names starting with
``.`` or ``_``, such as ``_temporary`` or ``.crc`` side files) are skipped,
like every Spark reader skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schemas import FILE_LISTING_SCHEMA


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Files under ``root`` at any depth as ``path, modification_time, length``.

    A missing root lists as empty. Zero-byte files are not returned by the
    ``binaryFile`` source; checks that judge a folder by its total size are
    unaffected by that.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        listing = reader.load(root)
        listing.schema
    except Exception as error:  # a missing root lists as empty
        text = str(error)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            return spark.createDataFrame([], FILE_LISTING_SCHEMA)
        raise
    return listing.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
    )


def list_metrics_days(spark: SparkSession, metrics_path: str, days) -> DataFrame:
    """Files under the ``process_date=`` directories of ``days`` only (one brace glob).

    However many other days the metrics table holds, only these directories
    are listed. Days without a directory simply contribute no files.
    """
    names = ",".join(sorted({day.isoformat() for day in days}))
    return list_files(spark, f"{metrics_path.rstrip('/')}/process_date={{{names}}}")
