"""Storage scenarios: rerun safety, empty days, gates, audits, backfill and late data."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from eventlake.functions.calendar import day_span
from eventlake.operators.checks import output_audit
from eventlake.operators.ingest import ingest_events
from eventlake.plans.daily import NotReadyError, run_daily, run_days, serve_runs
from eventlake.plans.maintenance import backfill, compact_lake, recompute_late_days
from eventlake.schemas import FILE_LISTING_SCHEMA, RUNS_SCHEMA, TOPIC_SCHEMA
from eventlake.sinks.lake import append_lake
from eventlake.sources.lake import read_days, read_lake, read_metrics
from eventlake.sources.listing import list_files

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 3, 7, 2, tzinfo=UTC)
D1, D2, D3 = dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)


def records(spark, events):
    """Topic records from (user_id, event_type, timestamp text) tuples; made up for the tests."""
    rows = []
    for offset, (user, kind, ts) in enumerate(events):
        body = {"user_id": user, "event_type": kind, "timestamp": ts, "session_id": f"s{user}"}
        value = "{" + ",".join(f'"{k}":{v!r}'.replace("'", '"') for k, v in body.items() if v is not None) + "}"
        rows.append((str(user).encode(), value.encode(), "t", 0, offset, dt.datetime(2026, 3, 1, tzinfo=UTC), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


@pytest.fixture()
def lake_path(spark, scratch):
    events = [(1, "click", "2026-02-01T10:00:00"), (2, "view", "2026-02-01T11:00:00"),
              (1, "view", "2026-02-02T09:00:00"), (3, "click", "2026-02-02T23:59:59"),
              (3, "click", "2026-02-02T23:59:59"), (4, None, "2026-02-03T00:00:00"),
              (5, "view", "garbage")]
    path = f"{scratch}/lake"
    append_lake(ingest_events(records(spark, events)), path)
    return path


def _table(spark, path):
    return sorted((r.event_type or "", r.event_count, r.unique_users, r.process_date) for r in read_metrics(spark, path).collect())


def test_rerun_replaces_and_append_duplicates(spark, scratch, lake_path):
    lake = read_lake(spark, lake_path)
    metrics_path = f"{scratch}/metrics"
    run_days(spark, lake, metrics_path, [D1, D2], RUN)
    first = _table(spark, metrics_path)
    run_days(spark, lake, metrics_path, [D2], RUN)
    assert _table(spark, metrics_path) == first
    run_days(spark, lake, f"{scratch}/legacy", [D2], RUN, mode="append")
    run_days(spark, lake, f"{scratch}/legacy", [D2], RUN, mode="append")
    legacy = _table(spark, f"{scratch}/legacy")
    assert len(legacy) == 2 * len([r for r in first if r[3] == D2])


def test_empty_day_writes_nothing(spark, scratch, lake_path):
    lake = read_lake(spark, lake_path)
    metrics_path = f"{scratch}/metrics"
    run_days(spark, lake, metrics_path, [D1], RUN)
    before = _table(spark, metrics_path)
    written = run_days(spark, lake, metrics_path, [dt.date(2026, 2, 9)], RUN, require_all=False)
    assert written.count() == 0
    assert _table(spark, metrics_path) == before
    assert not os.path.exists(f"{metrics_path}/process_date=2026-02-09")


def test_gate_names_every_unready_day_and_writes_nothing(spark, scratch, lake_path):
    metrics_path = f"{scratch}/metrics"
    with pytest.raises(NotReadyError) as failure:
        run_days(spark, read_lake(spark, lake_path), metrics_path, day_span(D1, dt.date(2026, 2, 5)), RUN)
    assert failure.value.days == [dt.date(2026, 2, 4), dt.date(2026, 2, 5)]
    assert not os.path.exists(metrics_path)
    with pytest.raises(NotReadyError):
        run_daily(spark, read_lake(spark, f"{scratch}/no-lake"), metrics_path, day=D1)


def test_daily_run_defaults_to_the_day_before(spark, scratch, lake_path):
    out = run_daily(spark, read_lake(spark, lake_path), f"{scratch}/m", run_date=D3, processed_at=RUN)
    rows = {r.event_type: (r.event_count, r.unique_users) for r in out.collect()}
    assert rows == {"view": (1, 1), "click": (2, 1), "_DAILY_TOTAL_": (3, 2)}


def test_scan_reads_only_the_day_partition(spark, lake_path):
    rows = read_days(read_lake(spark, lake_path), [D2])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year#", plan), plan
    assert rows.count() == 3
    assert read_days(read_lake(spark, lake_path), [dt.date(2026, 2, 9)]).count() == 0


def test_uncommitted_files_of_a_stream_lake_are_not_read(spark, scratch):
    from eventlake.streaming.ingest import run_until_caught_up, start_ingest
    from eventlake.sources.topic import topic_file_stream

    source, lake_path = f"{scratch}/topic", f"{scratch}/lake"
    records(spark, [(1, "click", "2026-02-01T10:00:00")]).write.parquet(source)
    run_until_caught_up(start_ingest(topic_file_stream(spark, source), lake_path, f"{scratch}/cp", available_now=True))
    stray = records(spark, [(9, "view", "2026-02-01T12:00:00")])
    ingest_events(stray).drop("year", "month", "day").write.mode("append").parquet(f"{lake_path}/year=2026/month=2/day=1")
    assert read_lake(spark, lake_path).count() == 1


def _listing(spark, rows):
    return spark.createDataFrame(
        [(path, dt.datetime(2026, 1, 1, tzinfo=UTC), length) for path, length in rows], FILE_LISTING_SCHEMA
    )


def test_output_audit_verdicts(spark):
    root = "file:/m"
    listing = _listing(spark, [
        (f"{root}/process_date=2026-01-01/part-0.parquet", 100),
        (f"{root}/process_date=2026-01-01/part-1.parquet", 0),
        (f"{root}/process_date=2026-01-02/notes.txt", 10),
        (f"{root}/process_date=2026-01-03/part-0.parquet", 0),
        (f"{root}/process_date=2026-01-04/_temporary/0/part-0.parquet", 50),
        (f"{root}/process_date=2026-01-04/.part-0.parquet.crc", 12),
    ])
    days = day_span("2026-01-01", "2026-01-05")
    report = {r.process_date: (r.present, r.parquet_files, r.total_bytes, r.passed)
              for r in output_audit(spark, listing, root, days).collect()}
    assert report == {
        dt.date(2026, 1, 1): (True, 2, 100, True),
        dt.date(2026, 1, 2): (True, 0, 0, False),
        dt.date(2026, 1, 3): (True, 1, 0, False),
        dt.date(2026, 1, 4): (True, 0, 0, False),
        dt.date(2026, 1, 5): (False, 0, 0, False),
    }


def test_live_listing_audits_written_metrics(spark, scratch, lake_path):
    metrics_path = f"{scratch}/metrics"
    run_days(spark, read_lake(spark, lake_path), metrics_path, [D1], RUN)
    os.makedirs(f"{metrics_path}/process_date=2026-02-02")
    with open(f"{metrics_path}/process_date=2026-02-02/part-x.parquet", "wb"):
        pass
    report = {r.process_date: r.passed for r in output_audit(spark, list_files(spark, metrics_path), metrics_path, [D1, D2, D3]).collect()}
    assert report == {D1: True, D2: False, D3: False}
    assert list_files(spark, f"{scratch}/missing").count() == 0


def test_backfill_writes_only_failing_days(spark, scratch, lake_path):
    listing = _listing(spark, [("file:/m/process_date=2026-02-01/part-0.parquet", 10)])
    out = backfill(spark, read_lake(spark, lake_path), listing, "file:/m", f"{scratch}/metrics", RUN)
    assert sorted({r.process_date for r in out.collect()}) == [D2, D3]


def test_late_rows_recompute_their_own_days(spark, scratch, lake_path):
    new = ingest_events(records(spark, [(7, "view", "2026-02-01T05:00:00"), (8, "click", "1970-01-01T00:00:00")]))
    out = recompute_late_days(spark, new, lake_path, f"{scratch}/metrics", RUN)
    totals = {r.process_date: (r.event_count, r.unique_users) for r in out.collect() if r.event_type == "_DAILY_TOTAL_"}
    assert totals == {D1: (3, 3), dt.date(1970, 1, 1): (1, 1)}


def test_serving_runs_computes_each_day_once(spark, scratch, lake_path):
    runs = spark.createDataFrame(
        [(1, dt.date(2026, 2, 2), None, "scheduled", None),
         (2, dt.date(2026, 2, 2), None, "scheduled", None),
         (3, dt.date(2026, 2, 10), None, "manual", "2026-2-2"),
         (4, dt.date(2026, 2, 10), None, "manual", "2026-02-30"),
         (5, dt.date(2026, 2, 10), None, "manual", "2026-02-08")],
        RUNS_SCHEMA,
    )
    metrics_path = f"{scratch}/metrics"
    result = serve_runs(spark, runs, read_lake(spark, lake_path), metrics_path, RUN)
    days = {r.process_date: (r.requests, r.event_count, r.ready) for r in result.days.collect()}
    assert days == {D1: (2, 2, True), D2: (1, 3, True), dt.date(2026, 2, 8): (1, 0, False)}
    assert [r.run_id for r in result.malformed.collect()] == [4]
    assert {r.process_date for r in read_metrics(spark, metrics_path).collect()} == {D1, D2}


def test_compaction_keeps_rows_and_reduces_files(spark, scratch, lake_path):
    small = f"{scratch}/small"
    read_lake(spark, lake_path).repartition(6).write.partitionBy("year", "month", "day").parquet(small)
    before = read_lake(spark, small)
    after = compact_lake(spark, small, f"{scratch}/compacted")
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    files = [f for _, _, names in os.walk(f"{scratch}/compacted") for f in names if f.endswith(".parquet")]
    assert len(files) < len(before.inputFiles())
    assert after.where(F.col("year").isNull()).count() == 1


def test_audit_lists_only_the_written_days(spark, scratch, lake_path):
    from eventlake.plans.daily import audit_days

    metrics_path = f"{scratch}/metrics"
    run_days(spark, read_lake(spark, lake_path), metrics_path, [D1, D2], RUN)
    assert audit_days(spark, metrics_path, [D1, D2]) == []
    assert audit_days(spark, metrics_path, [D2, D3]) == [D3]
    assert audit_days(spark, metrics_path, [dt.date(2026, 3, 1)]) == [dt.date(2026, 3, 1)]
    assert audit_days(spark, f"{scratch}/none", [D1]) == [D1]


def test_a_hot_day_is_written_by_several_tasks(spark, data_dir, scratch):
    from eventlake.schemas import RAW_SCHEMA
    from eventlake.sources.tables import read_lake_table

    # Every row of the lake moved to one day, stored as many input files.
    one_day = {"year": F.lit(2026), "month": F.lit(2), "day": F.lit(12)}
    read_lake_table(spark, f"{data_dir}/sf0.01").withColumns(one_day).repartition(8).write.parquet(f"{scratch}/in")
    hot = spark.read.schema(RAW_SCHEMA).parquet(f"{scratch}/in")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        append_lake(hot, f"{scratch}/lake")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    day = f"{scratch}/lake/year=2026/month=2/day=12"
    assert len([name for name in os.listdir(day) if name.endswith(".parquet")]) > 1
    assert read_lake(spark, f"{scratch}/lake").count() == hot.count()


def test_reading_only_some_days_lists_only_their_directories(spark, scratch, lake_path):
    from eventlake.plans.daily import select_days
    from eventlake.sources.lake import read_lake_days

    some = read_lake_days(spark, lake_path, [D2])
    files = some.inputFiles()
    assert files and all("day=2/" in f or "__HIVE_DEFAULT_PARTITION__" in f for f in files)
    everything = read_lake(spark, lake_path)
    assert select_days(some, [D2]).exceptAll(select_days(everything, [D2])).isEmpty()
    assert select_days(everything, [D2]).exceptAll(select_days(some, [D2])).isEmpty()
    assert read_lake_days(spark, lake_path, [dt.date(2030, 5, 5)]).where(F.col("event_date").isNotNull()).count() == 0
    assert read_lake_days(spark, f"{scratch}/no-lake", [D2]).count() == 0


def test_open_lake_picks_the_reader(spark, scratch, lake_path):
    from eventlake.sources.lake import has_sink_log, open_lake
    from eventlake.sources.topic import topic_file_stream
    from eventlake.streaming.ingest import run_until_caught_up, start_ingest

    assert not has_sink_log(spark, lake_path)
    assert all("day=1/" in f or "__HIVE" in f for f in open_lake(spark, lake_path, [D1]).inputFiles())
    records(spark, [(1, "click", "2026-02-01T10:00:00")]).write.parquet(f"{scratch}/topic")
    stream = topic_file_stream(spark, f"{scratch}/topic")
    run_until_caught_up(start_ingest(stream, f"{scratch}/streamed", f"{scratch}/cp", available_now=True))
    assert has_sink_log(spark, f"{scratch}/streamed")
    assert open_lake(spark, f"{scratch}/streamed", [D1]).count() == 1


def test_ten_years_of_days_can_be_read(spark, lake_path):
    days = [D1 + dt.timedelta(days=i) for i in range(-1800, 1800)]
    rows = read_days(read_lake(spark, lake_path), days)
    assert rows.count() == read_lake(spark, lake_path).where("year IS NOT NULL").count()


def test_late_rows_of_a_stream_lake_come_through_the_stream(spark, scratch):
    from eventlake.schemas import TOPIC_SCHEMA
    from eventlake.sources.topic import topic_file_stream
    from eventlake.streaming.ingest import run_until_caught_up, start_ingest

    def send(events, age_days=0):
        before = {f for f in os.listdir(f"{scratch}/topic")} if os.path.exists(f"{scratch}/topic") else set()
        rows = records(spark, events)
        spark.createDataFrame(rows.rdd, rows.schema).select(*[F.col(n) if n in rows.columns else F.lit(None).cast(t).alias(n) for n, t in ((f.name, f.dataType) for f in TOPIC_SCHEMA)]).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        for name in set(os.listdir(f"{scratch}/topic")) - before:
            stamp = os.stat(f"{scratch}/topic/{name}").st_mtime - age_days * 86_400
            os.utime(f"{scratch}/topic/{name}", (stamp, stamp))
        run_until_caught_up(start_ingest(topic_file_stream(spark, f"{scratch}/topic"), f"{scratch}/stream", f"{scratch}/cp", available_now=True))
        return ingest_events(rows)

    send([(1, "view", "2026-02-01T01:00:00")])
    late = send([(2, "view", "2026-02-01T02:00:00"), (3, "view", "0000-01-01T00:00:00")], age_days=10)  # a restored old segment
    for _ in range(2):  # a rerun changes nothing
        out = recompute_late_days(spark, late, f"{scratch}/stream", f"{scratch}/m", RUN)
        assert {r.event_type: r.event_count for r in out.collect()} == {"view": 2, "_DAILY_TOTAL_": 2}
    with pytest.raises(ValueError, match="stream"):
        append_lake(late, f"{scratch}/stream")
