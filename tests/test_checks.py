"""Readiness and file-listing reports on small hand-made listings."""

from __future__ import annotations

import datetime as dt

from eventlake.functions.calendar import day_span
from eventlake.operators.checks import (
    input_readiness,
    input_readiness_listing,
    missing_metric_days,
    raw_partition_files,
)
from eventlake.schemas import RAW_SCHEMA
from eventlake.sources.lake import read_lake
from tests.test_jobs import _listing

RAW = "file:/lake/raw/web"


def test_readiness_of_a_missing_or_empty_lake(spark, scratch):
    days = day_span("2026-02-01", "2026-02-03")
    for lake in (read_lake(spark, f"{scratch}/none"), spark.createDataFrame([], RAW_SCHEMA)):
        rows = input_readiness(spark, lake, days).collect()
        assert [(r.process_date, r.event_count, r.ready) for r in rows] == [(d, 0, False) for d in days]
        assert rows[0].raw_partition == "year=2026/month=2/day=1"


def test_listing_readiness_counts_everything_under_the_day(spark):
    listing = _listing(spark, [
        (f"{RAW}/year=2026/month=2/day=1/part-0.parquet", 10),
        (f"{RAW}/year=2026/month=2/day=1/.part-0.parquet.crc", 1),
        (f"{RAW}/year=2026/month=2/day=2/_temporary/0/part-0.parquet", 0),
        (f"{RAW}/year=2026/month=2/day=22/part-0.parquet", 5),
        (f"{RAW}/year=2026/month=02/day=3/part-0.parquet", 5),
        (f"{RAW}/_spark_metadata/0", 5),
    ])
    rows = input_readiness_listing(spark, listing, RAW, day_span("2026-02-01", "2026-02-03")).collect()
    assert [(r.path, r.entries, r.ready) for r in rows] == [
        (f"{RAW}/year=2026/month=2/day=1", 2, True),
        (f"{RAW}/year=2026/month=2/day=2", 1, True),
        (f"{RAW}/year=2026/month=2/day=3", 0, False),
    ]


def test_raw_partition_files_counts_direct_parquet_files(spark):
    listing = _listing(spark, [
        (f"{RAW}/year=2026/month=2/day=1/part-0.parquet", 10),
        (f"{RAW}/year=2026/month=2/day=1/part-1.parquet", 0),
        (f"{RAW}/year=2026/month=2/day=1/_temporary/part-2.parquet", 7),
        (f"{RAW}/year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__/day=__HIVE_DEFAULT_PARTITION__/p.parquet", 3),
        (f"{RAW}/year=2026/month=2/day=2/notes.txt", 3),
    ])
    rows = {(r.year, r.month, r.day): (r.files, r.bytes, r.empty_files) for r in raw_partition_files(listing, RAW).collect()}
    assert rows == {(2026, 2, 1): (2, 10, 1), (None, None, None): (1, 3, 0)}


def test_missing_metric_days_reasons(spark):
    day = dt.date(2026, 2, 1)
    events = spark.createDataFrame(
        [(None, 1, "a", None, None, None, None, None, day + dt.timedelta(days=k), 2026, 2, 1 + k) for k in range(4)],
        RAW_SCHEMA,
    )
    listing = _listing(spark, [
        ("file:/m/process_date=2026-02-02/x.txt", 5),
        ("file:/m/process_date=2026-02-03/part-0.parquet", 0),
        ("file:/m/process_date=2026-02-04/part-0.parquet", 9),
    ])
    rows = {r.process_date: (r.event_count, r.reason) for r in missing_metric_days(events, listing, "file:/m").collect()}
    assert rows == {
        dt.date(2026, 2, 1): (1, "missing"),
        dt.date(2026, 2, 2): (1, "no_parquet"),
        dt.date(2026, 2, 3): (1, "empty"),
    }


def test_parse_failure_kinds(spark):
    from eventlake.operators.quality import parse_failure_summary
    from eventlake.schemas import TOPIC_SCHEMA

    # Made-up topic records, one per kind, plus one with two problems at once.
    values = [
        None,
        b"not json",
        b'{"user_id":1,"event_type":"click"}',
        b'{"user_id":1,"event_type":"click","timestamp":"2026-02-01 10:00:00"}',
        b'{"event_type":"click","timestamp":"2026-02-01T10:00:00"}',
        b'{"user_id":1,"timestamp":"2026-02-01T10:00:00"}',
        b'{"user_id":1,"event_type":"click","timestamp":"2026-02-01T10:00:00"}',
        b'{"timestamp":"nope"}',
    ]
    sent = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(b"k", value, "t", 0, offset, sent, 0) for offset, value in enumerate(values)], TOPIC_SCHEMA
    )
    kinds = {r.kind: r.records for r in parse_failure_summary(records).collect()}
    assert kinds == {
        "tombstone": 1,
        "unreadable": 1,
        "no_timestamp": 1,
        "bad_timestamp": 2,
        "no_user": 2,
        "no_type": 2,
        "ok": 1,
    }


def test_redelivery_counts_null_pairs_as_equal(spark):
    from eventlake.operators.quality import redelivery_report
    from eventlake.schemas import TOPIC_SCHEMA

    sent = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        (None, b"v", 0, 1),
        (None, b"v", 0, 2),  # redelivered: same key and value, later offset
        (b"k", None, 0, 3),
        (b"k", None, 0, 3),  # the same record read twice
        (None, None, 1, 1),
        (b"k", b"v", 1, 2),
    ]
    records = spark.createDataFrame([(k, v, "t", p, o, sent, 0) for k, v, p, o in rows], TOPIC_SCHEMA)
    report = redelivery_report(records).first()
    assert (report.records, report.distinct_messages, report.repeated, report.duplicate_rows) == (6, 4, 2, 1)


def test_other_file_systems_do_not_count(spark):
    import datetime as dt

    from eventlake.operators.checks import output_audit

    day, rows = dt.date(2026, 1, 1), ["s3a://other/m/process_date=2026-01-01/part-0.parquet"]
    listing = spark.createDataFrame([(p, None, 5) for p in rows], "path string, modification_time timestamp, length long")
    passed = {root: output_audit(spark, listing, root, [day]).first().passed for root in ("file:/m", "s3a://mine/m", "s3a://other/m", "/m")}
    assert passed == {"file:/m": False, "s3a://mine/m": False, "s3a://other/m": True, "/m": True}


def test_an_empty_period_has_a_total_row(spark):
    from eventlake.operators.metrics import period_metrics
    from eventlake.schemas import RAW_SCHEMA

    assert [tuple(r) for r in period_metrics(spark.createDataFrame([], RAW_SCHEMA), "2026-01-01", "2026-01-02").collect()] == [(None, True, 0, 0)]
