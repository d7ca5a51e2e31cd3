"""Streams from a folder of topic files, run with availableNow."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlake.operators.ingest import ingest_events
from eventlake.sources.lake import read_lake
from eventlake.sources.topic import topic_file_stream
from eventlake.streaming.counts import current_state, start_approx_daily_users, start_event_counts
from eventlake.streaming.ingest import run_until_caught_up, start_ingest
from tests.test_jobs import records


def _ingest(spark, area):
    stream = topic_file_stream(spark, f"{area}/topic")
    run_until_caught_up(start_ingest(stream, f"{area}/lake", f"{area}/checkpoint", available_now=True))
    return read_lake(spark, f"{area}/lake")


def test_restart_adds_nothing_and_late_events_land_in_their_day(spark, scratch):
    first = [(1, "click", "2026-02-01T10:00:00"), (1, "click", "2026-02-01T10:00:00"), (2, "view", "nope")]
    records(spark, first).write.mode("append").parquet(f"{scratch}/topic")
    assert _ingest(spark, scratch).count() == 3
    assert _ingest(spark, scratch).count() == 3
    late = [(3, "view", "2026-01-05T08:00:00"), (4, "view", "2099-12-31T23:59:59")]
    records(spark, late).write.mode("append").parquet(f"{scratch}/topic")
    lake = _ingest(spark, scratch)
    counts = {(r.year, r.month, r.day): r["count"] for r in lake.groupBy("year", "month", "day").count().collect()}
    assert counts == {(2026, 2, 1): 2, (2026, 1, 5): 1, (2099, 12, 31): 1, (None, None, None): 1}
    assert [f for f in os.listdir(f"{scratch}/lake") if f.startswith("year=")] != []


def test_stream_equals_batch_on_the_topic_table(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    stream = topic_file_stream(spark, tables, glob="event_messages.parquet")
    run_until_caught_up(start_ingest(stream, f"{scratch}/lake", f"{scratch}/cp", available_now=True))
    streamed = read_lake(spark, f"{scratch}/lake")
    batch = ingest_events(spark.read.parquet(f"{tables}/event_messages.parquet"))
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_running_counts_match_batch_counts_across_triggers(spark, scratch):
    topic = f"{scratch}/topic"
    batches = [
        [(1, "click", "2026-02-01T10:00:00"), (2, None, "2026-02-01T11:00:00"), (3, "view", "bad")],
        [(1, "click", "2026-02-01T12:00:00"), (5, "view", "2026-01-05T00:00:00")],
    ]
    for number, batch in enumerate(batches):
        records(spark, batch).write.mode("append").parquet(topic)
        query = start_event_counts(
            topic_file_stream(spark, topic), f"{scratch}/changes", f"{scratch}/cp", available_now=True
        )
        run_until_caught_up(query)
    state = current_state(spark, f"{scratch}/changes", ["event_date", "event_type"],
                          "event_date date, event_type string, event_count bigint")
    rows = state.collect()
    got = {(r.event_date, r.event_type): r.event_count for r in rows}
    assert len(rows) == len(got)  # one row per group, however many triggers touched it
    assert got == {
        (dt.date(2026, 2, 1), "click"): 2,
        (dt.date(2026, 2, 1), None): 1,
        (dt.date(2026, 1, 5), "view"): 1,
    }


def test_streamed_user_estimates_are_close(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    stream = topic_file_stream(spark, tables, glob="event_messages.parquet")
    run_until_caught_up(start_approx_daily_users(stream, f"{scratch}/c", f"{scratch}/cp", available_now=True))
    state = {r.event_date: r for r in current_state(
        spark, f"{scratch}/c", ["event_date"], "event_date date, event_count bigint, approx_users bigint").collect()}
    exact = ingest_events(spark.read.parquet(f"{tables}/event_messages.parquet")).where(F.col("event_date").isNotNull())
    truth = {r.event_date: r for r in exact.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")).collect()}
    assert state.keys() == truth.keys()
    for day, row in truth.items():
        assert state[day].event_count == row.n
        assert abs(state[day].approx_users - row.u) <= max(2, 0.10 * row.u)


def test_a_segment_lost_to_retention_is_skipped(spark, scratch):
    topic = f"{scratch}/topic"
    records(spark, [(1, "click", "2026-02-01T10:00:00")]).write.mode("append").parquet(topic)
    assert _ingest(spark, scratch).count() == 1
    before = set(os.listdir(topic))
    records(spark, [(2, "click", "2026-02-02T10:00:00")]).write.mode("append").parquet(topic)
    lost = set(os.listdir(topic)) - before
    records(spark, [(3, "click", "2026-02-03T10:00:00")]).write.mode("append").parquet(topic)
    for name in lost:
        os.remove(f"{topic}/{name}")
    users = sorted(r.user_id for r in _ingest(spark, scratch).collect())
    assert users == [1, 3]


def test_restart_skips_segments_deleted_after_the_batch_was_planned(spark, scratch):
    topic = f"{scratch}/topic"
    records(spark, [(1, "click", "2026-02-01T10:00:00")]).write.mode("append").parquet(topic)
    assert _ingest(spark, scratch).count() == 1
    before = set(os.listdir(topic))
    records(spark, [(2, "click", "2026-02-02T10:00:00")]).write.mode("append").parquet(topic)
    planned = set(os.listdir(topic)) - before
    # A made-up unreadable segment: the next batch is logged, then fails on it.
    with open(f"{topic}/part-99999-broken.parquet", "wb") as broken:
        broken.write(b"not a parquet file")
    planned.add("part-99999-broken.parquet")
    with pytest.raises(Exception):
        _ingest(spark, scratch)
    assert os.listdir(f"{scratch}/checkpoint/offsets")
    for name in planned:
        os.remove(f"{topic}/{name}")
    records(spark, [(3, "click", "2026-02-03T10:00:00")]).write.mode("append").parquet(topic)
    users = sorted(r.user_id for r in _ingest(spark, scratch).collect())
    assert users == [1, 3]


def test_estimated_users_keep_state_across_restarts(spark, scratch):
    topic = f"{scratch}/topic"
    batches = [
        [(1, "click", "2026-02-01T10:00:00"), (2, "view", "2026-02-01T11:00:00")],
        [(2, "click", "2026-02-01T12:00:00"), (3, "view", "2026-02-01T13:00:00"), (4, "view", "2026-02-02T13:00:00")],
    ]
    for batch in batches:
        records(spark, batch).write.mode("append").parquet(topic)
        query = start_approx_daily_users(
            topic_file_stream(spark, topic), f"{scratch}/state", f"{scratch}/cp", available_now=True
        )
        run_until_caught_up(query)
    state = current_state(spark, f"{scratch}/state", ["event_date"], "event_date date, event_count bigint, approx_users bigint")
    got = sorted((r.event_date, r.event_count, r.approx_users) for r in state.collect())
    assert got == [(dt.date(2026, 2, 1), 4, 3), (dt.date(2026, 2, 2), 1, 1)]
