"""eventlake: clickstream event analytics on Spark.

Ingest keyed JSON events from a topic into a date-partitioned Parquet lake,
compute daily event counts and distinct users per event type and per day,
write them rerun-safely, and check input readiness and output presence.
"""

from eventlake.operators.ingest import decode_messages, ingest_events, parse_events, with_event_time
from eventlake.operators.metrics import (
    approx_daily_metrics,
    combine_metrics,
    daily_metrics,
    daily_sessions,
    daily_totals,
    events_by_type,
    period_metrics,
    unique_users_by_type,
)
from eventlake.plans.daily import AuditError, NotReadyError, run_daily, run_days, serve_runs
from eventlake.schemas import TOTAL_LABEL
from eventlake.sinks.topic import encode_events
from eventlake.session import configure

__all__ = [
    "AuditError",
    "NotReadyError",
    "TOTAL_LABEL",
    "approx_daily_metrics",
    "combine_metrics",
    "configure",
    "daily_metrics",
    "daily_sessions",
    "daily_totals",
    "decode_messages",
    "encode_events",
    "events_by_type",
    "ingest_events",
    "parse_events",
    "period_metrics",
    "run_daily",
    "run_days",
    "serve_runs",
    "unique_users_by_type",
    "with_event_time",
]
