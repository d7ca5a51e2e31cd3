"""The ingest transform: topic records to raw lake rows.

One chain of narrow projections, shared by the stream ingest and the batch
backfill, so both produce the same rows. Every record gives exactly one row:
nothing is filtered, deduplicated or dropped for bad content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.messages import decode_text, event_struct
from eventlake.functions.time import event_time_columns
from eventlake.schemas import RAW_COLUMNS


def spread_stream(records: DataFrame, parallelism: int | None) -> DataFrame:
    """Spread each micro-batch of a stream round-robin over ``parallelism`` tasks (None: as it is)."""
    return records.repartition(parallelism) if parallelism else records


def _parsed_once(json_text):
    """The parsed event struct as column ``event``, evaluated exactly once per record.

    The struct is emitted by a one-element ``explode``: a filter on event
    fields (say, on the event date) cannot be pushed below a generator's
    output, so the optimizer never copies the JSON parse into a pushed-down
    predicate. A NULL struct still gives its row.
    """
    return F.explode(F.array(event_struct(json_text))).alias("event")


def decode_messages(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Topic records to ``key, json_value`` text, dropping broker metadata (except ``keep``)."""
    return records.select(
        *keep,
        decode_text(F.col("key")).alias("key"),
        decode_text(F.col("value")).alias("json_value"),
    )


def parse_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded messages to the seven flat event columns (after the ``keep`` columns).

    The JSON ``timestamp`` field becomes ``event_timestamp`` with its text
    kept exactly as received.
    """
    parsed = messages.select(*keep, "key", _parsed_once(F.col("json_value")))
    return parsed.select(
        *keep,
        "key",
        F.col("event.user_id").alias("user_id"),
        F.col("event.event_type").alias("event_type"),
        F.col("event.timestamp").alias("event_timestamp"),
        F.col("event.page_id").alias("page_id"),
        F.col("event.product_id").alias("product_id"),
        F.col("event.session_id").alias("session_id"),
    )


def parse_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Topic records to the seven flat event columns (decode, then parse)."""
    return parse_messages(decode_messages(records, keep), keep)


def with_event_time(events: DataFrame, text_column: str = "event_timestamp") -> DataFrame:
    """Add ``event_ts``, ``event_date``, ``year``, ``month``, ``day`` from the timestamp text."""
    return events.withColumns(event_time_columns(F.col(text_column)))


def ingest_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Topic records to the twelve raw lake columns, one row per record.

    ``keep`` names record columns (such as the send time) to carry in
    front of the event columns, for reports that need them.
    """
    return with_event_time(parse_events(records, keep)).select(*keep, *RAW_COLUMNS)


__all__ = [
    "decode_messages",
    "ingest_events",
    "parse_events",
    "parse_messages",
    "spread_stream",
    "with_event_time",
]
