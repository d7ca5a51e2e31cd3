"""Data checks: is a day's input ready, and is its metrics output there?

Each check returns one report row per requested day, for any number of days,
instead of probing one directory at a time. Facts are aggregated first (per
day), so the join onto the calendar only ever sees one row per day on each
side; the aggregated side has at most one row per requested day, which bounds
what is broadcast.

Checks on a file listing take the listing as a DataFrame (``path``,
``modification_time``, ``length``): a stored listing table or a live one
from :func:`eventlake.sources.list_files`. File contents are never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.calendar import calendar
from eventlake.functions.days import metrics_partition, raw_partition


def _under(root: str) -> str:
    """Regex prefix matching paths under ``root``, followed by '/'.

    A root with a scheme and host matches only these (``file:/a`` and
    ``file:///a`` are the same). A bare path such as ``/data/metrics`` matches
    any, so also the listed ``file:/data/metrics``.
    """
    parsed = urlparse(root)
    if not parsed.scheme:
        return r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\Q" + root.rstrip("/") + r"\E/"
    host = rf"//\Q{parsed.netloc}\E" if parsed.netloc else "(?://)?"
    return rf"^\Q{parsed.scheme}\E:{host}\Q{parsed.path.rstrip('/')}\E/"


def day_counts(events: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Rows per event date among the requested days: ``process_date, event_count``."""
    wanted = sorted(set(days))
    return (
        events.where(F.col("event_date").isin(wanted))
        .groupBy(F.col("event_date").alias("process_date"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def input_readiness(spark: SparkSession, events: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Per requested day: ``process_date, raw_partition, event_count, ready``.

    A day is ready when the lake holds at least one row with that event
    date. Days without rows (or an empty lake) are reported as not ready.
    """
    wanted = sorted(set(days))
    counts = day_counts(events, wanted)
    return (
        calendar(spark, wanted)
        .join(F.broadcast(counts), "process_date", "left")
        .select(
            "process_date",
            raw_partition(F.col("process_date")).alias("raw_partition"),
            F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
        )
        .withColumn("ready", F.col("event_count") > 0)
    )


def input_readiness_listing(
    spark: SparkSession, listing: DataFrame, raw_root: str, days: Iterable[dt.date]
) -> DataFrame:
    """Per requested day: is its raw directory present and not empty, judged by the listing.

    ``entries`` counts every listed file at any depth under
    ``raw_root/year=Y/month=M/day=D/``, hidden and temporary files included.
    Returns ``process_date, path, entries, ready``.
    """
    wanted = sorted(set(days))
    root = raw_root.rstrip("/")
    directory = F.regexp_extract("path", _under(root) + r"(year=[^/]*/month=[^/]*/day=[^/]*)/", 1)
    entries = (
        listing.select(directory.alias("partition"))
        .where(F.col("partition") != "")
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    days_df = calendar(spark, wanted).withColumn("partition", raw_partition(F.col("process_date")))
    return (
        days_df.join(entries, "partition", "left")
        .select(
            "process_date",
            F.concat(F.lit(root + "/"), F.col("partition")).alias("path"),
            F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        )
        .withColumn("ready", F.col("entries") > 0)
    )


def metrics_files(listing: DataFrame, metrics_root: str) -> DataFrame:
    """Per metrics partition directory: files under it, and Parquet files directly in it.

    Returns ``partition, files, parquet_files, total_bytes``: ``files``
    counts everything at any depth; ``parquet_files`` and ``total_bytes``
    count only names ending in ``.parquet`` lying directly in the directory.
    """
    pattern = _under(metrics_root) + r"(process_date=[^/]*)/(.*)$"
    parts = listing.select(
        F.regexp_extract("path", pattern, 1).alias("partition"),
        F.regexp_extract("path", pattern, 2).alias("name"),
        "length",
    ).where(F.col("partition") != "")
    direct_parquet = ~F.col("name").contains("/") & F.col("name").endswith(".parquet")
    return parts.groupBy("partition").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(direct_parquet, F.lit(1))).alias("parquet_files"),
        F.coalesce(F.sum(F.when(direct_parquet, F.col("length"))), F.lit(0)).alias("total_bytes"),
    )


def output_audit(spark: SparkSession, listing: DataFrame, metrics_root: str, days: Iterable[dt.date]) -> DataFrame:
    """Per requested day: ``process_date, present, parquet_files, total_bytes, passed``.

    ``passed`` needs the day's directory to exist, hold at least one Parquet
    file directly, and those files to total more than zero bytes; a
    zero-byte file beside a non-empty one still passes.
    """
    wanted = sorted(set(days))
    files = metrics_files(listing, metrics_root)
    days_df = calendar(spark, wanted).withColumn("partition", metrics_partition(F.col("process_date")))
    return (
        days_df.join(files, "partition", "left")
        .select(
            "process_date",
            F.coalesce(F.col("files") > 0, F.lit(False)).alias("present"),
            F.coalesce(F.col("parquet_files"), F.lit(0)).cast("bigint").alias("parquet_files"),
            F.coalesce(F.col("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
        .withColumn(
            "passed",
            F.col("present") & (F.col("parquet_files") > 0) & (F.col("total_bytes") > 0),
        )
    )


def missing_metric_days(events: DataFrame, listing: DataFrame, metrics_root: str) -> DataFrame:
    """Days with raw events but no passing metrics output: ``process_date, event_count, reason``.

    ``reason`` is ``missing`` (nothing under the day's directory),
    ``no_parquet`` (no Parquet file directly in it) or ``empty`` (those files
    total zero bytes). Days whose output passes are left out.
    """
    counts = (
        events.where(F.col("event_date").isNotNull())
        .groupBy(F.col("event_date").alias("process_date"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .withColumn("partition", metrics_partition(F.col("process_date")))
    )
    files = metrics_files(listing, metrics_root)
    reason = (
        F.when(F.col("files").isNull(), F.lit("missing"))
        .when(F.col("parquet_files") == 0, F.lit("no_parquet"))
        .when(F.col("total_bytes") == 0, F.lit("empty"))
    )
    return (
        counts.join(files, "partition", "left")
        .select("process_date", "event_count", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def raw_partition_files(listing: DataFrame, raw_root: str) -> DataFrame:
    """Per raw lake partition: data files, bytes and zero-byte files from a listing.

    Counts names ending in ``.parquet`` lying directly in a
    ``year=Y/month=M/day=D`` directory (not under ``_temporary`` or the sink
    log). Returns ``year, month, day, files, bytes, empty_files``; the undated
    partition has NULL parts.
    """
    pattern = _under(raw_root) + r"year=([^/]*)/month=([^/]*)/day=([^/]*)/([^/]*)$"
    parts = listing.select(
        F.regexp_extract("path", pattern, 1).alias("y"),
        F.regexp_extract("path", pattern, 2).alias("m"),
        F.regexp_extract("path", pattern, 3).alias("d"),
        F.regexp_extract("path", pattern, 4).alias("name"),
        "length",
    ).where((F.col("y") != "") & F.col("name").endswith(".parquet"))
    return parts.groupBy(
        F.col("y").try_cast("int").alias("year"),
        F.col("m").try_cast("int").alias("month"),
        F.col("d").try_cast("int").alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count(F.when(F.col("length") == 0, F.lit(1))).alias("empty_files"),
    )
