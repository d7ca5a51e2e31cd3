"""The lake of batch folders, the nightly job over it, and the file sink's commit log."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlake.operators.ingest import with_event_time
from eventlake.plans import nightly
from eventlake.schemas import RAW_SCHEMA
from eventlake.sinks.lake import write_lake
from eventlake.sources.lake import read_lake
from eventlake.sources.sink_log import committed_files, ingest_batches
from eventlake.sources.topic import topic_file_stream
from eventlake.streaming.batches import batch_folders, compact_batches, read_batches, start_batch_ingest, superseded_folders
from eventlake.streaming.ingest import run_until_caught_up, start_ingest
from tests.test_jobs import records

#: Made-up events of five batches: a hot day, late events, and one without a readable time.
BATCHES = [
    [(1, "click", "2026-02-01T10:00:00"), (1, "click", "2026-02-01T10:00:00")],
    [(2, "view", "2026-02-01T11:00:00"), (3, None, "not a time")],
    [(3, "view", "2026-02-02T00:00:00"), (None, "view", "2026-01-05T08:00:00")],
    [(4, "click", "2026-02-01T12:00:00")],
    [(5, "click", "2026-02-03T12:00:00")],
]


def _send(spark, area, number):
    records(spark, BATCHES[number]).coalesce(1).write.mode("append").parquet(f"{area}/topic")


def _ingest(spark, area):
    run_until_caught_up(start_batch_ingest(topic_file_stream(spark, f"{area}/topic"), f"{area}/lake", f"{area}/checkpoint", available_now=True))


def _users(frame):
    return sorted((row.user_id or 0, str(row.event_date)) for row in frame.collect())


def test_a_stream_goes_on_after_compaction(spark, scratch):
    for number in range(3):
        _send(spark, scratch, number)
        _ingest(spark, scratch)
    lake = f"{scratch}/lake"
    before, files = _users(read_batches(spark, lake)), len(read_batches(spark, lake).inputFiles())
    assert compact_batches(spark, lake) == [(0, 2)]
    assert _users(read_batches(spark, lake)) == before and len(read_batches(spark, lake).inputFiles()) < files
    assert len(superseded_folders(spark, lake)) == 3
    for number in (3, 4):
        _send(spark, scratch, number)
        _ingest(spark, scratch)
    assert batch_folders(spark, lake) == [(0, 2), (3, 3), (4, 4)]
    assert compact_batches(spark, lake, through=3) == [(0, 2), (3, 3), (4, 4)]
    assert compact_batches(spark, lake) == [(0, 2), (3, 4)]
    assert compact_batches(spark, lake, everything=True) == compact_batches(spark, lake) == [(0, 4)]
    assert read_batches(spark, lake).count() == sum(map(len, BATCHES))


def test_an_unfinished_compaction_is_not_read(spark, scratch):
    for number in range(2):
        _send(spark, scratch, number)
        _ingest(spark, scratch)
    lake = f"{scratch}/lake"
    before = _users(read_batches(spark, lake))
    compact_batches(spark, lake)
    (folder,) = [name for name in os.listdir(lake) if name.endswith("000000000000-000000000001")]
    os.rename(f"{lake}/{folder}/_SUCCESS", f"{scratch}/mark")  # as if the run had failed before its last step
    assert batch_folders(spark, lake) == [(0, 0), (1, 1)] and _users(read_batches(spark, lake)) == before
    assert compact_batches(spark, lake) == [(0, 1)] and _users(read_batches(spark, lake)) == before


def test_an_empty_lake_has_no_rows(spark, scratch):
    assert read_batches(spark, f"{scratch}/none").count() == 0
    assert compact_batches(spark, f"{scratch}/none") == []


def test_large_files_of_many_batches_do_not_meet_in_one_task(spark, scratch):
    """Made-up events of 12 batches: a thousand of each batch's own day, and one of each of eight earlier days."""
    for number in range(12):
        rows = spark.range(1008).selectExpr("if(id < 1000, 20, id - 999) AS day", "id")
        text = F.format_string("2026-02-%02dT10:00:00", "day")
        made = with_event_time(rows.select(text.alias("event_timestamp"), F.col("id").cast("int").alias("user_id")))
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name not in made.columns]
        write_lake(made.select("*", *others), f"{scratch}/batches={number:012d}-{number:012d}")
    lake = read_batches(spark, scratch)
    shares = [row["count"] for row in lake.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 12 * 1008 and max(shares) < 2 * 1008


def _run(spark, area, day):
    stream = topic_file_stream(spark, f"{area}/topic")
    at = dt.datetime(2026, 2, day, 2, tzinfo=dt.timezone.utc)
    found = nightly.run_nightly(spark, stream, f"{area}/lake", f"{area}/checkpoint", f"{area}/metrics", f"{area}/ledger", at)
    found = found.selectExpr("process_date", "event_type", "event_count", "unique_users", "unix_seconds(processed_at) AS at").collect()
    return sorted((str(r.process_date), r.event_type or "", r.event_count, r.unique_users, dt.datetime.fromtimestamp(r.at, dt.timezone.utc).day) for r in found)


@pytest.mark.parametrize("fails_after_writing", [False, True])
def test_a_nightly_run_is_repeated_after_a_failure(spark, scratch, monkeypatch, fails_after_writing):
    _send(spark, scratch, 0)
    _send(spark, scratch, 1)
    first = _run(spark, scratch, 3)
    assert [row for row in first if row[1] == "_DAILY_TOTAL_"] == [("2026-02-01", "_DAILY_TOTAL_", 3, 2, 3)]
    _send(spark, scratch, 2)
    work = nightly.run_days

    def fail(*arguments):
        if fails_after_writing:
            work(*arguments)
        raise OSError("made up for this test")

    monkeypatch.setattr(nightly, "run_days", fail)
    with pytest.raises(OSError, match="made up"):
        _run(spark, scratch, 4)
    monkeypatch.setattr(nightly, "run_days", work)
    _send(spark, scratch, 3)  # sent after the failed run: the next one's
    second = _run(spark, scratch, 4)
    assert second == _run(spark, scratch, 4)
    totals = [(day, count, at) for day, kind, count, _, at in second if kind == "_DAILY_TOTAL_"]
    assert totals == [("2026-01-05", 1, 4), ("2026-02-01", 3, 3), ("2026-02-02", 1, 4)]
    totals = [(day, count, at) for day, kind, count, _, at in _run(spark, scratch, 5) if kind == "_DAILY_TOTAL_"]
    assert totals == [("2026-01-05", 1, 4), ("2026-02-01", 4, 5), ("2026-02-02", 1, 4)]


def test_files_belong_to_the_batch_that_added_them(spark, scratch):
    """The sink merges its log every second batch here, so later log files list earlier batches again."""
    spark.conf.set("spark.sql.streaming.fileSink.log.compactInterval", "2")
    try:
        for number in range(5):
            _send(spark, scratch, number)
            run_until_caught_up(start_ingest(topic_file_stream(spark, f"{scratch}/topic"), f"{scratch}/lake", f"{scratch}/cp", available_now=True))
    finally:
        spark.conf.unset("spark.sql.streaming.fileSink.log.compactInterval")
    lake = read_lake(spark, f"{scratch}/lake")
    found = {r.batch_id: (r.rows, r.partitions) for r in ingest_batches(spark, lake, f"{scratch}/lake").collect()}
    assert found == {0: (2, 1), 1: (2, 2), 2: (2, 2), 3: (1, 1), 4: (1, 1)}
    assert committed_files(spark, f"{scratch}/lake").count() == len(lake.inputFiles())
