"""Calendar days: which day a run processes and where that day's data lives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day argument: four-digit year, one- or two-digit month and day, joined by '-'.
_DAY_ARG_SHAPE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def day_arg_date(text: Column) -> Column:
    """DATE named by a ``YYYY-M-D`` argument, or NULL when malformed or not a real date.

    Nothing may surround the date: blanks, other separators, other field
    orders, words and impossible dates such as 2026-02-29 all give NULL.
    The date is built from its parts, so no datetime parser policy applies.
    """
    parts = [F.regexp_extract(text, _DAY_ARG_SHAPE, group).cast("int") for group in (1, 2, 3)]
    midnight = F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(_DAY_ARG_SHAPE), midnight.cast("date"))


def target_day(date_arg: Column, run_date: Column) -> Column:
    """The day a run processes: its explicit day argument, else the day before its run date.

    A NULL or empty argument means "no argument". A malformed argument gives
    NULL, so the caller can report the run instead of processing a wrong day.
    """
    no_arg = date_arg.isNull() | (date_arg == F.lit(""))
    return F.when(no_arg, F.date_sub(run_date, 1)).otherwise(day_arg_date(date_arg))


def raw_partition(day: Column) -> Column:
    """Relative raw lake directory of a day: ``year=Y/month=M/day=D``, not zero-padded."""
    return F.when(
        day.isNotNull(),
        F.format_string("year=%d/month=%d/day=%d", F.year(day), F.month(day), F.dayofmonth(day)),
    )


def metrics_partition(day: Column) -> Column:
    """Relative metrics table directory of a day: ``process_date=YYYY-MM-DD``."""
    return F.when(day.isNotNull(), F.concat(F.lit("process_date="), F.date_format(day, "yyyy-MM-dd")))
