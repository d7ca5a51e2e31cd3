"""Corrections of the stored lake, times in other forms, and users of any period from stored summaries."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlake.functions.time import any_event_time
from eventlake.operators.ingest import ingest_events
from eventlake.operators.metrics import dated
from eventlake.plans import corrections, users
from eventlake.sinks.lake import append_lake
from eventlake.sources.lake import read_lake
from eventlake.sources.tables import read_lake_table
from tests.test_jobs import records

EVENTS = [
    (1, "click", "2026-02-01T10:00:00"), (2, "view", "2026-02-01T11:00:00"), (1, "view", "2026-02-02T09:00:00"), (3, "click", "2026-02-03T23:59:59"),
    (1, "view", "unreadable"), (4, "view", "2026-2-3 23:30:00.5-01:00"), (4, "view", "2026-02-05 01:02:03Z"),
]  # made up for the test


@pytest.fixture()
def lake(spark, scratch):
    append_lake(ingest_events(records(spark, EVENTS)), f"{scratch}/lake")
    return f"{scratch}/lake"


def _files(lake):
    return {os.path.join(folder, name) for folder, _, names in os.walk(lake) for name in names if name.endswith(".parquet")}


def test_erased_users_leave_no_row_in_any_file(spark, lake):
    before = _files(lake)
    rest = corrections.erase_users(spark, lake, [1])
    assert sorted(row.user_id for row in rest.collect()) == [2, 3, 4, 4]
    assert spark.read.parquet(*_files(lake)).where("user_id = 1 OR key = '1'").isEmpty()
    untouched = {name for name in before if "day=3" in name}
    assert untouched and untouched <= _files(lake)
    after = _files(lake)
    assert corrections.erase_users(spark, lake, [1, 77]).count() == 4 and _files(lake) == after


def test_undated_events_move_to_their_day_once(spark, lake):
    before = _files(lake)
    for _ in range(2):
        found = corrections.date_undated_events(spark, lake)
        rows = sorted((r.user_id, str(r.event_date), r.day, r.event_timestamp) for r in found.where("user_id = 4 OR event_date IS NULL").collect())
        assert rows == [(1, "None", None, "unreadable"), (4, "2026-02-04", 4, EVENTS[5][2]), (4, "2026-02-05", 5, EVENTS[6][2])]
        assert found.count() == len(EVENTS)
    assert {name for name in before if "day=1" in name} <= _files(lake)


def test_a_failed_correction_names_the_staged_rows(spark, lake, monkeypatch):
    monkeypatch.setattr(corrections, "RAW_SCHEMA", None)  # fails behind the staging step
    with pytest.raises(ValueError) as failure:
        corrections.erase_users(spark, lake, [1])
    area = failure.value.__notes__[0].rsplit(" ", 1)[1]
    assert read_lake(spark, lake).count() == len(EVENTS) and read_lake(spark, area).where("user_id = 1").isEmpty()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2026-02-12 23:30:00.5-01:00", "2026-02-13T00:30:00.500000"), ("2026-2-1T1:2:3", "2026-02-01T01:02:03"), ("2026-02-12T10:00:00+18:00", "2026-02-11T16:00:00"),
        ("2026-02-12T10:00:00.123456Z", "2026-02-12T10:00:00.123456"), ("2026-02-12", None), ("2026-02-30 10:00:00", None), ("2026-02-12T24:00:00", None),
        ("2026-02-12T10:00:60", None), ("2026-02-12T10:00:00+18:01", None), ("2026-02-12  10:00:00", None), ("0000-02-12T10:00:00", None), ("x2026-02-12T10:00:00", None),
        ("2026-02-12T10:00:00\n", None), ("0001-01-01T00:00:00+01:00", None), (None, None), ("", None),
    ],
)
def test_times_in_other_forms(spark, text, expected):
    micros = spark.createDataFrame([(text,)], "text string").select(F.unix_micros(any_event_time(F.col("text")))).first()[0]
    found = None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    assert found == (expected and dt.datetime.fromisoformat(expected))


def test_period_users_are_near_the_exact_ones(spark, data_dir, scratch):
    events = read_lake_table(spark, f"{data_dir}/sf0.1")
    users.write_sketched_metrics(events, f"{scratch}/metrics")
    users.write_sketched_metrics(events.where("day = 12"), f"{scratch}/metrics")  # a rerun of one day changes nothing
    found = {(r.first_day, r.event_type, r.is_total): (r.event_count, r.approx_users) for r in users.period_users(spark, f"{scratch}/metrics", "week").collect()}
    monday = F.date_sub("event_date", F.weekday("event_date")).alias("first_day")
    week = dated(events).select(monday, "event_type", "user_id")
    exact = week.groupingSets([[F.col("first_day"), F.col("event_type")], [F.col("first_day")]], "first_day", "event_type")
    exact = exact.agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("u"), (F.grouping("event_type") == 1).alias("total")).collect()
    assert {(r.first_day, r.event_type, r.total): r.n for r in exact} == {key: count for key, (count, _) in found.items()}
    assert all(abs(found[r.first_day, r.event_type, r.total][1] - r.u) <= max(2, r.u / 10) for r in exact)


def test_bitmaps_keep_odd_ids_and_repeats_apart(spark, scratch):
    days = [(0, "2026-02-01"), (-5, "2026-02-01"), (2**31 - 1, "2026-02-02"), (0, "2026-02-09"), (None, "2026-03-20"), (7, None)]
    events = spark.createDataFrame(days, "user_id int, day string").selectExpr("user_id", "CAST(day AS date) AS event_date")
    for _ in range(2):
        users.add_daily_users(events, f"{scratch}/users")
    found = sorted((str(r.event_date)[5:], r.day_users, r.week_users, r.month_users) for r in users.active_users(spark, f"{scratch}/users").collect())
    assert found == [("02-01", 2, 2, 2), ("02-02", 1, 3, 3), ("02-09", 1, 1, 3), ("03-20", 0, 0, 0)]
