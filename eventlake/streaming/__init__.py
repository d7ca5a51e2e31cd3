"""Structured Streaming jobs: lake ingest, running counts and relay of the topic."""

from eventlake.streaming.counts import (
    current_state,
    start_approx_daily_users,
    start_event_counts,
)
from eventlake.streaming.ingest import run_until_caught_up, start_ingest
from eventlake.streaming.relay import relay_messages, start_relay_to_folder, start_relay_to_kafka

__all__ = [
    "current_state",
    "relay_messages",
    "run_until_caught_up",
    "start_approx_daily_users",
    "start_event_counts",
    "start_ingest",
    "start_relay_to_folder",
    "start_relay_to_kafka",
]
