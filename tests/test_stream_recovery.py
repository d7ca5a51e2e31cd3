"""What a stream missed or lost: gaps in the offsets it read, and running counts that were never published."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlake.sources.topic import topic_file_stream
from eventlake.streaming import offsets
from eventlake.streaming.counts import COUNT_KEYS, COUNT_SCHEMA, current_state, lost_event_counts, publish_lost_counts, start_event_counts
from eventlake.streaming.ingest import run_until_caught_up
from tests.test_jobs import records


def _read(spark, area, found):
    """Append records with the given (partition, offset) pairs to the topic and let the notes catch up; return the gaps."""
    rows = records(spark, [(1, "click", "2026-02-01T10:00:00")]).drop("kafka_partition", "kafka_offset")
    places = spark.createDataFrame(found, "kafka_partition int, kafka_offset long")
    rows.crossJoin(places).select(*records(spark, [(1, "x", "y")]).columns).write.mode("append").parquet(f"{area}/topic")
    stream = topic_file_stream(spark, f"{area}/topic")
    run_until_caught_up(offsets.start_offset_notes(stream, f"{area}/ranges", f"{area}/checkpoint", available_now=True))
    return sorted((r.kafka_partition, r.first_offset, r.last_offset) for r in offsets.offset_gaps(spark, f"{area}/ranges").collect())


@pytest.mark.parametrize("stretch", [4, 1_000_000])
def test_gaps_close_when_their_records_come(spark, scratch, monkeypatch, stretch):
    monkeypatch.setattr(offsets, "STRETCH", stretch)
    assert offsets.offset_gaps(spark, f"{scratch}/ranges").count() == 0
    assert _read(spark, scratch, [(0, 3), (0, 4), (0, 4), (0, 9), (1, 5)]) == [(0, 5, 8)]
    assert _read(spark, scratch, [(0, 30), (1, 6)]) == [(0, 5, 8), (0, 10, 29)]
    assert _read(spark, scratch, [(0, 7), (0, 4), (0, 1)]) == [(0, 2, 2), (0, 5, 6), (0, 8, 8), (0, 10, 29)]
    assert _read(spark, scratch, [(0, n) for n in range(30)]) == []


def test_gaps_equal_a_plain_search(spark, monkeypatch, scratch):
    monkeypatch.setattr(offsets, "STRETCH", 10)
    rng = random.Random(2)
    found = [(rng.randrange(3), rng.randrange(200)) for _ in range(150)]
    expected = []
    for part in range(3):
        own = sorted({n for p, n in found if p == part})
        expected += [(part, a + 1, b - 1) for a, b in zip(own, own[1:], strict=False) if b > a + 1]
    assert _read(spark, scratch, found) == expected


def test_lost_counts_are_found_and_published(spark, scratch):
    events = [[(1, "click", "2026-02-01T10:00:00"), (2, None, "2026-02-01T11:00:00")], [(1, "click", "2026-02-01T12:00:00"), (3, "view", "2026-02-02T00:00:00"), (4, "view", "no")]]
    table, checkpoint = f"{scratch}/changes", f"{scratch}/checkpoint"

    def count(rows, target):
        records(spark, rows).write.mode("append").parquet(f"{scratch}/topic")
        run_until_caught_up(start_event_counts(topic_file_stream(spark, f"{scratch}/topic"), target, checkpoint, available_now=True))

    count(events[0], table)
    assert lost_event_counts(spark, table, checkpoint).isEmpty()
    count(events[1], f"{scratch}/lost")  # as if all that this run published had been lost
    lost = lost_event_counts(spark, table, checkpoint)
    assert sorted((str(r.event_date), r.event_type, r.counted, r.published) for r in lost.collect()) == [("2026-02-01", "click", 2, 1), ("2026-02-02", "view", 1, None)]
    publish_lost_counts(lost, table, checkpoint)
    assert lost_event_counts(spark, table, checkpoint).isEmpty()
    count(events[1][:1], table)  # the stream goes on
    newest = current_state(spark, table, COUNT_KEYS, COUNT_SCHEMA).where(F.col("event_type") == "click").first()
    assert newest.event_count == 3 and lost_event_counts(spark, table, checkpoint).isEmpty()
