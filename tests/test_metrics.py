"""Daily metrics: NULL groups, laws, union form, estimates and the latest-run repair."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.operators import history, metrics
from eventlake.schemas import METRICS_SCHEMA, RAW_SCHEMA
from eventlake.sources.tables import read_lake_table

DAY = dt.date(2024, 1, 15)
RUN = dt.datetime(2024, 1, 16, 2, 0, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    """Raw rows from (user_id, event_type, session_id, event_date) tuples."""
    full = []
    for user, kind, session, day in rows:
        parts = (day.year, day.month, day.day) if day else (None, None, None)
        full.append((str(user), user, kind, None, None, None, session, None, day, *parts))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_null_type_user_and_session(spark):
    events = _events(
        spark,
        [
            (1, "click", "s1", DAY),
            (1, "click", "s1", DAY),
            (1, "view", "s2", DAY),
            (2, "view", "s3", DAY),
            (None, "view", "s3", DAY),
            (3, None, None, DAY),
            (4, "view", "s9", None),
        ],
    )
    rows = {
        (r.event_type, r.process_date): (r.event_count, r.unique_users, r.unique_sessions, r.processed_at)
        for r in metrics.daily_metrics(events, RUN, include_sessions=True).collect()
    }
    stamp = RUN.replace(tzinfo=None)
    assert rows == {
        ("click", DAY): (2, 1, 1, stamp),
        ("view", DAY): (3, 2, 2, stamp),
        (None, DAY): (1, 1, 0, stamp),
        ("_DAILY_TOTAL_", DAY): (6, 3, 3, stamp),
    }


def test_a_real_type_named_like_the_total_stays_separate(spark):
    events = _events(spark, [(1, "_DAILY_TOTAL_", "s", DAY), (2, "click", "s", DAY)])
    rows = sorted((r.event_type, r.event_count) for r in metrics.daily_metrics(events, RUN, total_label="TOTAL").collect())
    assert rows == [("TOTAL", 2), ("_DAILY_TOTAL_", 1), ("click", 1)]


def test_empty_input_gives_typed_empty_metrics(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    result = metrics.daily_metrics(empty, RUN)
    assert result.schema.fieldNames() == METRICS_SCHEMA.fieldNames()
    assert result.count() == 0


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    return read_lake_table(spark, f"{data_dir}/sf0.01")


def test_laws_per_day(lake):
    rows = metrics.daily_metrics(lake, RUN).collect()
    by_day = {}
    for row in rows:
        by_day.setdefault(row.process_date, []).append(row)
    assert by_day
    for day_rows in by_day.values():
        totals = [r for r in day_rows if r.event_type == "_DAILY_TOTAL_"]
        types = [r for r in day_rows if r.event_type != "_DAILY_TOTAL_"]
        assert len(totals) == 1
        assert sum(r.event_count for r in types) == totals[0].event_count
        assert all(r.unique_users <= totals[0].unique_users for r in types)
        assert totals[0].unique_users <= sum(r.unique_users for r in types)


def test_grouping_sets_equal_the_union_form(lake):
    fused = metrics.daily_metrics(lake, RUN)
    by_type = metrics.dated(lake).groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("unique_users")
    ).withColumnRenamed("event_date", "process_date")
    union = metrics.combine_metrics(by_type, metrics.daily_totals(lake), RUN)
    assert sorted(map(tuple, fused.collect()), key=repr) == sorted(map(tuple, union.collect()), key=repr)


def _within_bounds(pairs):
    """Estimate bounds: each within max(2, 10%), mean relative error at most 4% for counts >= 100."""
    large = []
    for estimate, exact in pairs:
        assert abs(estimate - exact) <= max(2, 0.10 * exact), (estimate, exact)
        if exact >= 100:
            large.append(abs(estimate - exact) / exact)
    assert not large or sum(large) / len(large) <= 0.04


def test_approx_daily_metrics_accuracy(lake):
    exact = {(r.event_type, r.process_date): r for r in metrics.daily_metrics(lake, RUN).collect()}
    approx = {(r.event_type, r.process_date): r for r in metrics.approx_daily_metrics(lake, RUN).collect()}
    assert exact.keys() == approx.keys()
    assert all(exact[k].event_count == approx[k].event_count for k in exact)
    _within_bounds((approx[k].unique_users, exact[k].unique_users) for k in exact)


def test_approx_sessions_and_period_accuracy(lake):
    exact = {r.process_date: r.unique_sessions for r in metrics.daily_sessions(lake).collect()}
    approx = {r.process_date: r.approx_sessions for r in metrics.approx_daily_sessions(lake).collect()}
    assert exact.keys() == approx.keys()
    _within_bounds((approx[k], exact[k]) for k in exact)
    start, end = dt.date(2026, 2, 1), dt.date(2026, 2, 20)
    exact_p = {(r.event_type, r.is_total): r for r in metrics.period_metrics(lake, start, end).collect()}
    approx_p = {(r.event_type, r.is_total): r for r in metrics.approx_period_users(lake, start, end).collect()}
    assert exact_p.keys() == approx_p.keys()
    assert all(exact_p[k].event_count == approx_p[k].event_count for k in exact_p)
    _within_bounds((approx_p[k].approx_users, exact_p[k].unique_users) for k in exact_p)


def test_latest_run_keeps_only_the_last_run_of_each_day(spark):
    early = dt.datetime(2026, 1, 2, 2, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 1, 2, 3, tzinfo=dt.timezone.utc)
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [
        ("click", 1, 1, day1, early),
        ("_DAILY_TOTAL_", 1, 1, day1, early),
        ("click", 2, 1, day1, late),
        ("click", 2, 1, day1, late),
        ("_DAILY_TOTAL_", 2, 1, day1, late),
        (None, 5, 0, day2, early),
    ]
    kept = history.latest_run(spark.createDataFrame(rows, METRICS_SCHEMA)).collect()
    assert sorted((r.event_type or "", r.event_count, r.process_date) for r in kept) == [
        ("", 5, day2),
        ("_DAILY_TOTAL_", 2, day1),
        ("click", 2, day1),
        ("click", 2, day1),
    ]


def test_rerun_changes_classifies_each_row(spark):
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    early = dt.datetime(2026, 1, 3, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 1, 3, 2, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [
            ("click", 9, 9, day1, early),  # an older run, ignored
            ("click", 2, 1, day1, late),
            (None, 1, 1, day1, late),
            ("view", 5, 5, day1, late),
            ("_DAILY_TOTAL_", 8, 3, day1, late),
            ("click", 4, 2, day2, late),
        ],
        METRICS_SCHEMA,
    )
    events = _events(spark, [(1, "click", "s", day1), (1, "click", "s", day1), (3, None, None, day1),
                             (4, "login", "s", day1), (7, "click", "s", dt.date(2026, 1, 9))])
    rows = {(r.process_date, r.event_type): r.change for r in history.rerun_changes(stored, events).collect()}
    assert rows == {
        (day1, "click"): "same",
        (day1, None): "same",
        (day1, "view"): "only_stored",
        (day1, "login"): "only_lake",
        (day1, "_DAILY_TOTAL_"): "changed",
        (day2, "click"): "only_stored",
    }
