"""Calendars: a small DataFrame with one row per requested day.

Reports such as input readiness must show every requested day, including
days the data has never seen, so they start from a calendar and left-join
the (already aggregated) facts onto it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.values import date_value


def day_span(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """Days ``start`` through ``end`` inclusive."""
    first, last = date_value(start), date_value(end)
    return [first + dt.timedelta(days=offset) for offset in range((last - first).days + 1)]


def calendar(spark: SparkSession, days: Iterable[dt.date | str], name: str = "process_date") -> DataFrame:
    """One row per distinct requested day, in a DATE column called ``name``."""
    values = sorted({date_value(day) for day in days})
    schema = T.StructType([T.StructField(name, T.DateType(), False)])
    return spark.createDataFrame([(day,) for day in values], schema)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
