"""Encoding and publishing: parsing undoes encoding, and each key keeps event-time order."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlake.operators.ingest import ingest_events
from eventlake.schemas import RAW_SCHEMA
from eventlake.sinks.topic import publish_to_folder, to_messages
from eventlake.sources.tables import read_lake_table

FIELDS = ["user_id", "event_type", "event_timestamp", "page_id", "product_id", "session_id"]


def test_encoding_round_trips_through_parsing(spark, data_dir):
    for scale in ["sf0.01", "odd"]:
        lake = read_lake_table(spark, f"{data_dir}/{scale}")
        original = lake.select(F.col("user_id").cast("string").alias("key"), *FIELDS)
        decoded = ingest_events(to_messages(lake).select("key", "value")).select("key", *FIELDS)
        assert original.exceptAll(decoded).isEmpty()
        assert decoded.exceptAll(original).isEmpty()


def test_encoded_value_leaves_out_nulls(spark):
    # Made-up rows: one full event and one whose fields are all NULL.
    rows = [
        ("7", 7, "view", "2024-01-01T00:06:29", 30, None, 'sess_"q"é', None, None, None, None, None),
        (None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    messages = to_messages(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert messages[0].key == b"7"
    assert json.loads(messages[0].value.decode()) == {
        "user_id": 7,
        "event_type": "view",
        "timestamp": "2024-01-01T00:06:29",
        "page_id": 30,
        "session_id": 'sess_"q"é',
    }
    assert messages[1].key is None
    assert json.loads(messages[1].value.decode()) == {}


def test_published_keys_share_a_partition_in_event_time_order(spark, scratch):
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = []
    steps = {user: (5, 1, 3, None, 2) for user in range(40)}
    # A hot key with many more rows than the others, spread over several tasks.
    steps[99] = tuple(range(300, 0, -1)) + (None,)
    for user, user_steps in steps.items():
        for step in user_steps:
            ts = None if step is None else base + dt.timedelta(minutes=step * 7 + user)
            text = None if ts is None else ts.strftime("%Y-%m-%dT%H:%M:%S")
            rows.append((str(user), user, "view", text, None, None, "s", ts, None, None, None, None))
    events = spark.createDataFrame(rows, RAW_SCHEMA).repartition(7)
    path = f"{scratch}/topic"
    publish_to_folder(events, path, "t", partitions=5, tasks=4)
    hot = spark.read.parquet(path).where(F.col("key") == b"99")
    writers = hot.select(F.shiftright("kafka_offset", 33).alias("task")).distinct()
    assert writers.count() >= 2
    records = spark.read.parquet(path).collect()
    assert len(records) == len(rows)
    by_key = {}
    for record in records:
        by_key.setdefault(record.key, []).append(record)
    for key, group in by_key.items():
        assert len({r.kafka_partition for r in group}) == 1, key
        ordered = sorted(group, key=lambda r: r.kafka_offset)
        times = [json.loads(r.value.decode()).get("timestamp") for r in ordered]
        dated = [t for t in times if t is not None]
        assert dated == sorted(dated)
        assert times[-1] is None


def test_published_records_are_the_encoded_events(spark, data_dir):
    from collections import Counter

    from eventlake import reports

    def as_json(rows):
        return Counter((row.key, json.dumps(json.loads(row.value.decode()), sort_keys=True)) for row in rows)

    tables = f"{data_dir}/sf0.01"
    published = reports.publish_events(spark, tables).collect()
    encoded = reports.encode_events(spark, tables).collect()
    assert as_json(published) == as_json(encoded)
    assert len(published) == spark.read.parquet(f"{tables}/lake_events.parquet").count()


def test_round_trip_holds_for_arbitrary_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from eventlake.schemas import RAW_SCHEMA

    text = st.one_of(st.none(), st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=40))
    number = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
    row = st.tuples(number, text, text, number, number, text)

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(row, min_size=1, max_size=40))
    def check(rows):
        # Made-up event rows with arbitrary text in every string field.
        full = [(None, u, t, ts, p, q, s, None, None, None, None, None) for u, t, ts, p, q, s in rows]
        events = spark.createDataFrame(full, RAW_SCHEMA)
        decoded = ingest_events(to_messages(events).select("key", "value")).collect()
        got = sorted(((r.key, *(r[name] for name in FIELDS)) for r in decoded), key=repr)
        expected = sorted(((None if r[0] is None else str(r[0]), *r) for r in rows), key=repr)
        assert got == expected

    check()
