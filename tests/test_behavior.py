"""Visits, retention and last pages on small made-up events."""

from __future__ import annotations

import datetime as dt

from eventlake.operators.behavior import login_funnel, page_flow, purchases_by_last_page, user_retention, user_visits

SCHEMA = "user_id int, event_type string, event_ts timestamp, event_date date, page_id int, product_id int"
START = dt.datetime(2026, 2, 1, 23, 50, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """Events from (user, type, seconds after START, page, product)."""
    out = []
    for user, kind, seconds, page, product in rows:
        time = None if seconds is None else START + dt.timedelta(seconds=seconds)
        out.append((user, kind, time, time and time.date(), page, product))
    return spark.createDataFrame(out, SCHEMA)


def test_a_visit_ends_after_more_than_the_gap(spark):
    rows = [(1, "view", s, s, None) for s in (0, 1800, 3601, 5401, 5401)] + [(None, "view", 0, 1, None), (2, "view", None, 1, None)]
    visits = user_visits(events(spark, rows)).orderBy("visit_start").collect()
    assert [(v.user_id, v.events, v.pages) for v in visits] == [(1, 2, 2), (1, 3, 2)]
    assert (visits[1].visit_end - visits[1].visit_start).total_seconds() == 1800


def test_retention_counts_users_once_a_day(spark):
    day = 86_400
    rows = [(u, "view", s, None, None) for u, s in ((1, 0), (1, 1), (1, 2 * day), (1, 2 * day), (2, 0), (3, day))]
    got = {(str(r.first_day), r.days_after): (r.users, r.cohort_users, r.share) for r in user_retention(events(spark, rows)).collect()}
    assert got == {("2026-02-01", 0): (2, 2, 1.0), ("2026-02-01", 2): (1, 2, 0.5), ("2026-02-02", 0): (1, 1, 1.0)}


def test_last_page_may_lie_hours_back_or_in_the_same_second(spark):
    rows = [
        (1, "view", 0, 7, None),
        (1, "click", 0, 9, None),
        (1, "purchase", 50_000, None, 1),  # hours later: the larger page of the same second
        (1, "click", 60_000, 5, None),
        (1, "purchase", 60_000, None, 2),
        (1, "purchase", 60_000, None, 2),
        (2, "purchase", 10, None, 3),
        (2, "view", 11, 4, None),
        (2, "View", 9, 4, None),
    ]
    got = {r.page_id: (r.purchases, r.buyers, r.products) for r in purchases_by_last_page(events(spark, rows)).collect()}
    assert got == {9: (1, 1, 1), 5: (2, 1, 1), None: (1, 1, 1)}


def test_moves_join_across_half_hours_and_funnel_steps_stay_in_order(spark):
    """Made-up user: moves across the half hour and midnight, a pause, and a purchase before the login."""
    rows = [
        ("purchase", "2026-02-01 09:00:00", None), ("login", "2026-02-01 10:00:00", None), ("view", "2026-02-01 10:29:59", 1), ("view", "2026-02-01 10:29:59", 1),
        ("click", "2026-02-01 10:59:59", 2), ("click", "2026-02-01 23:50:00", 2), ("view", "2026-02-02 00:20:00", 3), ("view", "2026-02-02 00:50:01", 3),
    ]
    events = spark.createDataFrame([(7, *row) for row in rows], "user_id int, event_type string, at string, page_id int")
    events = events.selectExpr("*", "CAST(at || 'Z' AS timestamp) AS event_ts")
    moves = {(r.from_page, r.to_page): (r.moves, r.users) for r in page_flow(events).collect()}
    assert moves == {(None, 1): (1, 1), (1, 2): (1, 1), (2, None): (1, 1), (None, 2): (1, 1), (2, 3): (1, 1), (3, None): (2, 1), (None, 3): (1, 1)}
    assert [tuple(r)[1:] for r in login_funnel(events).collect()] == [(1, 1, 0)]
    assert page_flow(events.limit(0)).count() == login_funnel(events.limit(0)).count() == 0
