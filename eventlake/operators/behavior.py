"""What users do over time: visits, retention, and the pages that lead to purchases.

One user may send a large share of all events, so no step orders a user's
events in one task. Each operator first reduces them to one row per stretch of
time, and only those rows, whose number follows the calendar, are ordered per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PURCHASE = "purchase"
PAGE_VISITS = ("click", "view")


def _stretch(seconds: int):
    """Number of the stretch of ``seconds`` that an event's time falls into."""
    return F.floor(F.unix_seconds("event_ts") / seconds)


def user_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: runs of a user's events with at most ``gap_minutes`` between neighbours.

    Events without a user or a time are left out. Returns ``user_id,
    visit_start, visit_end, events, pages`` (distinct pages). Events in one
    stretch as long as the gap always share a visit, so only whole stretches
    have to be joined up.
    """
    gap = gap_minutes * 60
    timed = events.where("user_id IS NOT NULL AND event_ts IS NOT NULL").withColumn("stretch", _stretch(gap))
    pages = timed.groupBy("user_id", "stretch", "page_id").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    since_last = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = (
        pages.groupBy("user_id", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("start", F.when(since_last.isNull() | (since_last > gap * 1_000_000), F.col("first")))
        .select("user_id", "stretch", F.max("start").over(in_order).alias("visit_start"))
    )
    return (
        pages.join(starts, ["user_id", "stretch"])
        .groupBy("user_id", "visit_start")
        .agg(
            F.max("last").alias("visit_end"),
            F.sum("n").alias("events"),
            F.count_distinct("page_id").alias("pages"),
        )
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Per first day of users and days since: how many of them were active again.

    Events without a user or a date are left out. Returns ``first_day,
    days_after, users, cohort_users, share``; days without an active user
    have no row.
    """
    active = events.where("user_id IS NOT NULL AND event_date IS NOT NULL").select("user_id", "event_date").distinct()
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    counts = (
        active.select(first_day.alias("first_day"), "event_date")
        .groupBy("first_day", F.date_diff("event_date", "first_day").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    # Every user is active on the first day, so that day's count is the whole cohort.
    cohort = F.max("users").over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_users", cohort).withColumn("share", F.col("users") / F.col("cohort_users"))


def purchases_by_last_page(events: DataFrame) -> DataFrame:
    """Purchases credited to the page that the buyer visited last before them.

    A visit at the time of the purchase counts; of several at one time the
    largest page wins. Events without a user or a time are left out. Returns
    ``page_id`` (NULL: no earlier visit), ``purchases``, ``buyers``, ``products``.
    """
    purchase = F.col("event_type") == PURCHASE
    visit = F.col("event_type").isin(*PAGE_VISITS) & F.col("page_id").isNotNull()
    steps = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & (purchase | visit)).select(
        "user_id",
        "event_ts",
        _stretch(3600).alias("hour"),
        F.when(purchase, F.col("product_id")).alias("product_id"),
        purchase.alias("purchase"),
        F.when(visit, F.struct("event_ts", "page_id")).alias("visit"),
    )
    # The greatest (time, page) so far is the last visit, within the hour and over earlier hours.
    earlier_hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        steps.groupBy("user_id", "hour")
        .agg(F.max("visit").alias("visit"))
        .select("user_id", "hour", F.max("visit").over(earlier_hours).alias("before"))
    )
    this_hour = Window.partitionBy("user_id", "hour").orderBy("event_ts")
    return (
        steps.withColumn("visit", F.max("visit").over(this_hour))
        .where("purchase")
        .join(before, ["user_id", "hour"])
        .groupBy(F.coalesce("visit", "before")["page_id"].alias("page_id"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def page_flow(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often users move from one page to another, and how many users do.

    A visit leads to the user's next one if that comes at most ``gap_minutes`` later. Otherwise the user leaves, and
    ``to_page`` is NULL; where a user enters, ``from_page`` is NULL. Visits at one time are ordered by
    page. Repeated events are one visit; those without a user, a time or a page are left out.
    """
    gap = gap_minutes * 60
    known = F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("page_id").isNotNull()
    visits = events.where(F.col("event_type").isin(*PAGE_VISITS) & known).select("user_id", "event_ts", "page_id").distinct()
    visits = visits.select("user_id", _stretch(gap).alias("stretch"), F.struct("event_ts", "page_id").alias("visit"))
    # Neighbours lie in the same stretch, or are the last and first visits of two stretches.
    inside, across = Window.partitionBy("user_id", "stretch").orderBy("visit"), Window.partitionBy("user_id").orderBy("stretch")
    ends = visits.groupBy("user_id", "stretch").agg(F.min("visit").alias("first"), F.max("visit").alias("last"))
    ends = ends.select("user_id", "stretch", F.lag("last").over(across).alias("before"), F.lead("first").over(across).alias("after"))
    visits = visits.withColumns({"earlier": F.lag("visit").over(inside), "later": F.lead("visit").over(inside)}).join(ends, ["user_id", "stretch"])

    def close(first, second):
        return F.unix_micros(second["event_ts"]) - F.unix_micros(first["event_ts"]) <= gap * 1_000_000

    visit, earlier, later = F.col("visit"), F.coalesce("earlier", "before"), F.coalesce("later", "after")
    page = visit["page_id"]
    onward = F.struct(page.alias("from_page"), F.when(close(visit, later), later["page_id"]).alias("to_page"))
    entry = F.when(~F.coalesce(close(earlier, visit), F.lit(False)), F.struct(F.lit(None).cast("int").alias("from_page"), page.alias("to_page")))
    moves = visits.select("user_id", F.explode(F.array_compact(F.array(onward, entry))).alias("move"))
    return moves.groupBy("move.from_page", "move.to_page").agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))


def login_funnel(events: DataFrame) -> DataFrame:
    """Per day: users who log in, those who then visit a page, and those who then buy.

    Returns ``day, logged_in, visited, bought`` for each day with a login. Steps at one time count as being in order. Events
    without a user or a time are left out.
    """
    kind = F.when(F.col("event_type") == "login", "login").when(F.col("event_type") == PURCHASE, PURCHASE)
    kind = kind.when(F.col("event_type").isin(*PAGE_VISITS) & F.col("page_id").isNotNull(), "visit")
    day = F.date_from_unix_date(_stretch(86_400).cast("int"))
    # A user's equal steps count once, so that a day of one user is no longer than its seconds, however many events it has.
    steps = events.where("user_id IS NOT NULL AND event_ts IS NOT NULL").select("user_id", day.alias("day"), kind.alias("kind"), "event_ts").distinct()
    so_far = Window.partitionBy("user_id", "day").orderBy("event_ts")  # steps at the same time included
    login = F.min(F.when(F.col("kind") == "login", F.col("event_ts"))).over(so_far)
    steps = steps.where("kind IS NOT NULL").withColumn("login", login)
    visited = (F.col("kind") == "visit") & F.col("login").isNotNull()
    steps = steps.withColumn("visited", visited).withColumn("bought", (F.col("kind") == PURCHASE) & F.max("visited").over(so_far))
    users = steps.groupBy("day", "user_id").agg(F.max("login").alias("login"), F.max("visited").alias("visited"), F.max("bought").alias("bought"))
    return users.where("login IS NOT NULL").groupBy("day").agg(F.count("*").alias("logged_in"), F.count_if("visited").alias("visited"), F.count_if("bought").alias("bought"))
