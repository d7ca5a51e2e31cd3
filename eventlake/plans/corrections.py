"""Corrections of rows that already lie in the lake: erase users' events, and give undated events their day.

Both replace whole day partitions, those that change and no others. The new contents are first written to the shared
work area; then one job puts them in place. A run that fails before that leaves the lake as it was. If a run fails while
it replaces partitions, their whole contents are still in the work area, at the path that the error names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import any_event_time
from eventlake.schemas import LAKE_PARTITIONS, RAW_COLUMNS, RAW_SCHEMA
from eventlake.session import work_area
from eventlake.sinks.lake import write_lake
from eventlake.sources.lake import has_sink_log, read_lake


def _partition_key() -> Column:
    """A number for each day partition, those with NULL parts included; Spark prunes partitions by it."""
    year, month, day = (F.coalesce(F.col(part), F.lit(-1)).cast("bigint") for part in LAKE_PARTITIONS)
    return year * 10_000 + month * 100 + day


def _partitions(rows: DataFrame) -> dict[int, tuple]:
    """Keys and values of the partitions that ``rows`` lie in: at most one for each day of events."""
    found = rows.select(*LAKE_PARTITIONS).distinct().select(_partition_key().alias("key"), *LAKE_PARTITIONS)
    return {row.key: tuple(row)[1:] for row in found.collect()}


def _replace_partitions(spark: SparkSession, lake_path: str, rows: DataFrame, touched: dict[int, tuple]) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions of the lake that they come from."""
    area = work_area(spark, "replaced-partitions")
    write_lake(rows, area)
    staged = read_lake(spark, area)
    left = _partitions(staged)
    try:
        empty = spark.createDataFrame([], RAW_SCHEMA).drop(*LAKE_PARTITIONS)
        if left:
            writer = staged.hint("rebalance", *LAKE_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.option("compression", "snappy").partitionBy(*LAKE_PARTITIONS).parquet(lake_path)
        for key, values in touched.items():
            if key not in left:  # no row is left, so the job above did not write there
                names = ("__HIVE_DEFAULT_PARTITION__" if value is None else value for value in values)
                folder = "/".join(f"{part}={name}" for part, name in zip(LAKE_PARTITIONS, names, strict=True))
                empty.write.mode("overwrite").parquet(f"{lake_path.rstrip('/')}/{folder}")
    except Exception as error:
        error.add_note(f"The new contents of the partitions are whole in {area}")
        raise


def _batch_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    if has_sink_log(spark, lake_path):
        raise ValueError(f"{lake_path} is written by Spark's file sink, whose log names its files; correct a copy of it instead")
    return read_lake(spark, lake_path)


def erase_users(spark: SparkSession, lake_path: str, users: Iterable[int]) -> DataFrame:
    """Erase all events of ``users`` from the lake; return the lake.

    An event belongs to a user by its ``user_id`` or by its message key, as unreadable messages have only the key.
    Afterwards no file of the lake holds any of their rows. Partitions without such rows are not
    touched, so erasing the same users again changes nothing.
    """
    lake, users = _batch_lake(spark, lake_path), sorted(set(users))
    theirs = F.coalesce(F.col("user_id").isin(users), F.lit(False)) | F.coalesce(F.col("key").isin([str(user) for user in users]), F.lit(False))
    touched = _partitions(lake.where(theirs))
    if touched:
        _replace_partitions(spark, lake_path, lake.where(_partition_key().isin(list(touched))).where(~theirs), touched)
    return read_lake(spark, lake_path)


def date_undated_events(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the timestamps of undated events in the other forms that clients send, and move the events to their days; return the lake.

    The days that get events are rewritten, as is the undated partition, by one job: an event is never in both places.
    Their metrics need a new run. Events whose timestamp stays unreadable stay undated; other columns do not change.
    """
    lake = _batch_lake(spark, lake_path)
    time = any_event_time(F.col("event_timestamp"))
    found = lake.where("event_date IS NULL").withColumn("event_ts", time).where("event_ts IS NOT NULL")
    gone = _partitions(found)
    touched = gone | _partitions(_with_parts(found))
    if gone:
        rows = lake.where(_partition_key().isin(list(touched)))
        moved = rows.where("event_date IS NULL").withColumn("event_ts", time)
        rows = rows.where("event_date IS NOT NULL").union(_with_parts(moved).select(*RAW_COLUMNS))
        _replace_partitions(spark, lake_path, rows, touched)
    return read_lake(spark, lake_path)


def _with_parts(events: DataFrame) -> DataFrame:
    """Events with date and partition columns from ``event_ts``, in UTC whatever the session's time zone; without a time they keep theirs."""
    date = F.date_from_unix_date(F.floor(F.unix_seconds("event_ts") / 86_400).cast("int"))
    events = events.withColumn("event_date", date)
    parts = {"year": F.year("event_date"), "month": F.month("event_date"), "day": F.dayofmonth("event_date")}
    return events.withColumns({name: F.coalesce(part, F.col(name)) for name, part in parts.items()})
