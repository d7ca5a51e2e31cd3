"""Turning Python values into literal columns without time zone surprises."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_value(value: Column | dt.datetime | str | None) -> Column:
    """A TIMESTAMP column for a run time.

    ``None`` means the time of the query (``current_timestamp``, one value
    for all rows). A naive ``datetime`` or an ISO text is read as UTC.
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def date_value(value: dt.date | str) -> dt.date:
    """A ``datetime.date`` from a date or an ISO ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
