"""Column functions: event time, calendar days and partition paths, message encoding."""

from eventlake.functions.calendar import calendar, day_span, utc_date
from eventlake.functions.days import (
    day_arg_date,
    metrics_partition,
    raw_partition,
    target_day,
)
from eventlake.functions.messages import decode_text, encode_key, encode_value, event_struct
from eventlake.functions.time import event_time, event_time_columns

__all__ = [
    "calendar",
    "day_span",
    "day_arg_date",
    "decode_text",
    "encode_key",
    "encode_value",
    "event_struct",
    "event_time",
    "event_time_columns",
    "metrics_partition",
    "raw_partition",
    "target_day",
    "utc_date",
]
