"""Event time: strict parsing of the message timestamp text.

An event time is accepted only when the whole text is ``yyyy-MM-dd'T'HH:mm:ss``
with every field zero-padded and the fields naming a real UTC time from year 1 on. Anything
else (a zone suffix, fractions, a space separator, unpadded fields, 2026-02-30,
a bare date, junk) gives NULL and never fails the job.

The check is a regular expression plus a cast of the date part, and the time is
counted from the date in UTC, so the result depends neither on the session time zone
nor on the datetime parser policy, and it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape: four-digit year, then two digits for every other field.
# Hours stop at 23, minutes and seconds at 59, so that ":60" is rejected rather than rolled over.
# Year 0 is rejected too: Spark has it, but Python dates and SQL do not.
_SHAPE = r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _event_date(text: Column) -> Column:
    """The UTC date of a text that is an event time, or NULL.

    All event time columns are functions of this one. As it has no conditions, Spark evaluates it once per row for all of them.
    """
    return F.regexp_extract(text, _SHAPE, 1).try_cast("date")


def event_time(text: Column) -> Column:
    """TIMESTAMP of a ``yyyy-MM-dd'T'HH:mm:ss`` UTC text, or NULL if it does not match exactly."""
    hour, minute, second = (F.substring(text, start, 2).try_cast("bigint") for start in (12, 15, 18))
    return F.timestamp_seconds(F.unix_date(_event_date(text)) * F.lit(86_400).cast("bigint") + hour * 3600 + minute * 60 + second)


def event_time_columns(text: Column) -> dict[str, Column]:
    """Columns ``event_ts``, ``event_date``, ``year``, ``month``, ``day`` from a timestamp text.

    All five are NULL together. The date and its parts are the UTC calendar day of the event.
    """
    date = _event_date(text)
    return {"event_ts": event_time(text), "event_date": date, "year": F.year(date), "month": F.month(date), "day": F.day(date)}


# Other forms that clients send: unpadded parts, a blank instead of T, a fraction, and a zone of at most 18 hours.
_LOOSE_SHAPE = (
    r"^(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])(\.[0-9]{1,6})?"
    r"(?:Z|([+-])(0[0-9]|1[0-7]|18(?=:00)):([0-5][0-9]))?\z"
)


def any_event_time(text: Column) -> Column:
    """TIMESTAMP of a text in any form that clients send, or NULL; without an offset it is in UTC.

    Times that the offset moves out of the years 1 to 9999 are NULL too.
    """

    def part(group: int) -> Column:
        return F.regexp_extract(text, _LOOSE_SHAPE, group)

    numbers = [part(group).try_cast("int") for group in range(1, 6)]
    seconds = F.concat(part(6), part(7)).try_cast("decimal(8,6)")
    offset = (part(9).try_cast("int") * 60 + part(10).try_cast("int")) * F.when(part(8) == "-", -60).otherwise(60)
    local = F.try_make_timestamp(*numbers, seconds, F.lit("UTC"))
    micros = F.unix_micros(local) - F.coalesce(offset, F.lit(0)).cast("bigint") * 1_000_000
    in_range = micros.between(-62_135_596_800_000_000, 253_402_300_799_999_999)
    return F.when(text.rlike(_LOOSE_SHAPE) & in_range, F.timestamp_micros(micros))
