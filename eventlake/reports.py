"""Ready-made reports and jobs over a folder of the service's tables.

Each function takes a session and the folder holding the tables
(``event_messages``, ``lake_events``, ``metrics_history``, ``lake_files``,
``batch_runs``) and returns a DataFrame. Days, the run time and the lake's
root folders come from :class:`Settings`; pass your own to change them.
Jobs that write (ingest, publish) write under a new folder of the session's
shared work area and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.calendar import day_span
from eventlake.operators import behavior, checks, history, ingest, metrics, quality, runs
from eventlake.plans import users
from eventlake.schemas import TIME_COLUMNS
from eventlake.session import work_area
from eventlake.sinks.lake import append_lake
from eventlake.sinks import topic as topic_sink
from eventlake.sources.lake import read_lake
from eventlake.sources.tables import (
    TOPIC_TABLE,
    read_file_listing,
    read_lake_table,
    read_metrics_table,
    read_runs,
    read_topic_table,
    table_path,
)
from eventlake.sources.topic import topic_file_stream
from eventlake.streaming.counts import current_state, start_approx_daily_users, start_event_counts
from eventlake.streaming.ingest import run_until_caught_up, start_ingest
from eventlake.streaming.relay import start_relay_to_folder


@dataclass(frozen=True)
class Settings:
    """Parameters of one deployment of the service.

    ``raw_root`` and ``metrics_root`` are the lake folders as they appear in
    the file listing table; ``day`` is the processing day of single-day
    reports; ``run_time`` stamps ``processed_at``; the periods bound the
    readiness, audit and period reports.
    """

    raw_root: str = "file:/lake/raw/web_activity"
    metrics_root: str = "file:/lake/metrics/daily_metrics"
    topic: str = "web_activity"
    topic_partitions: int = 12
    day: dt.date = dt.date(2026, 2, 12)
    run_time: dt.datetime = dt.datetime(2026, 3, 7, 2, 0, tzinfo=dt.timezone.utc)
    readiness_days: tuple[dt.date, dt.date] = (dt.date(2026, 1, 31), dt.date(2026, 2, 21))
    audit_days: tuple[dt.date, dt.date] = (dt.date(2026, 1, 1), dt.date(2026, 1, 31))
    period: tuple[dt.date, dt.date] = (dt.date(2026, 2, 1), dt.date(2026, 2, 20))


DEFAULT = Settings()


# Topic records parsed as the ingest does, for the SQL statements of topic-based reports:
# a value is read only when it is a JSON object; INT fields only from JSON integers in range.
PARSED_TOPIC_SQL = """
WITH m AS (SELECT kafka_timestamp, decode(key) AS key, value, decode(value) AS v FROM event_messages),
j AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m),
f AS (
  SELECT kafka_timestamp, value, key,
    CASE WHEN json_type(o, '$.user_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(o, '$.user_id') AS INTEGER) END AS user_id,
    json_extract_string(o, '$.event_type') AS event_type,
    json_extract_string(o, '$.timestamp') AS event_timestamp,
    CASE WHEN json_type(o, '$.page_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(o, '$.page_id') AS INTEGER) END AS page_id,
    CASE WHEN json_type(o, '$.product_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(o, '$.product_id') AS INTEGER) END AS product_id,
    json_extract_string(o, '$.session_id') AS session_id
  FROM j),
t AS (
  SELECT *, CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                 THEN try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') END AS event_ts
  FROM f)
SELECT kafka_timestamp, value, key, user_id, event_type, event_timestamp, page_id, product_id, session_id,
       event_ts, CAST(event_ts AS DATE) AS event_date, CAST(year(event_ts) AS INTEGER) AS year,
       CAST(month(event_ts) AS INTEGER) AS month, CAST(day(event_ts) AS INTEGER) AS day
FROM t
"""


# Topic records -----------------------------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Topic records decoded to ``key, json_value`` text."""
    return ingest.decode_messages(read_topic_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what decode_messages returns.
DECODE_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS json_value FROM event_messages
"""


def parse_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Topic records parsed into the seven flat event columns."""
    return ingest.parse_events(read_topic_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what parse_events returns.
PARSE_EVENTS_SQL = f"""
SELECT key, user_id, event_type, event_timestamp, page_id, product_id, session_id
FROM ({PARSED_TOPIC_SQL})
"""


def event_time_columns(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per record: the timestamp text and the event time, date and date parts derived from it."""
    events = ingest.with_event_time(ingest.parse_events(read_topic_table(spark, tables_dir)))
    return events.select("event_timestamp", *TIME_COLUMNS)


# DuckDB SQL over the tables, stating what event_time_columns returns.
EVENT_TIME_COLUMNS_SQL = f"""
SELECT event_timestamp, event_ts, event_date, year, month, day FROM ({PARSED_TOPIC_SQL})
"""


def ingest_offsets(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per topic partition: records, offset range and send-time range."""
    return quality.ingest_offsets(read_topic_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what ingest_offsets returns.
INGEST_OFFSETS_SQL = """
SELECT kafka_partition, count(*) AS records, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, timezone('UTC', min(kafka_timestamp)) AS first_sent,
       timezone('UTC', max(kafka_timestamp)) AS last_sent
FROM event_messages GROUP BY kafka_partition
"""


def parse_failure_summary(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Topic records per kind of parse failure."""
    return quality.parse_failure_summary(read_topic_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what parse_failure_summary returns.
PARSE_FAILURE_SUMMARY_SQL = f"""
WITH p AS ({PARSED_TOPIC_SQL}),
f AS (
  SELECT value IS NULL AS tombstone,
         value IS NOT NULL AND user_id IS NULL AND event_type IS NULL AND event_timestamp IS NULL
           AND page_id IS NULL AND product_id IS NULL AND session_id IS NULL AS unreadable,
         * FROM p),
k AS (
  SELECT tombstone, unreadable,
         NOT tombstone AND NOT unreadable AND event_timestamp IS NULL AS no_timestamp,
         NOT tombstone AND NOT unreadable AND event_timestamp IS NOT NULL AND event_ts IS NULL AS bad_timestamp,
         NOT tombstone AND NOT unreadable AND user_id IS NULL AS no_user,
         NOT tombstone AND NOT unreadable AND event_type IS NULL AS no_type
  FROM f)
SELECT 'tombstone' AS kind, count(*) FILTER (WHERE tombstone) AS records FROM k
UNION ALL SELECT 'unreadable', count(*) FILTER (WHERE unreadable) FROM k
UNION ALL SELECT 'no_timestamp', count(*) FILTER (WHERE no_timestamp) FROM k
UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE bad_timestamp) FROM k
UNION ALL SELECT 'no_user', count(*) FILTER (WHERE no_user) FROM k
UNION ALL SELECT 'no_type', count(*) FILTER (WHERE no_type) FROM k
UNION ALL SELECT 'ok', count(*) FILTER (WHERE NOT (tombstone OR unreadable OR no_timestamp OR bad_timestamp
                                                 OR no_user OR no_type)) FROM k
"""


def redelivery_report(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Repeated messages and rows read twice on the topic."""
    return quality.redelivery_report(read_topic_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what redelivery_report returns.
REDELIVERY_REPORT_SQL = """
SELECT count(*) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT key, value FROM event_messages)) AS distinct_messages,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT key, value FROM event_messages)) AS repeated,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset
                                         FROM event_messages)) AS duplicate_rows
FROM event_messages
"""


def late_event_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per event date: events, late events and the largest delay in days."""
    return quality.late_event_counts(read_topic_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what late_event_counts returns.
LATE_EVENT_COUNTS_SQL = f"""
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE CAST(timezone('UTC', kafka_timestamp) AS DATE) > event_date) AS late_events,
       CAST(max(CAST(timezone('UTC', kafka_timestamp) AS DATE) - event_date) AS INTEGER) AS max_delay_days
FROM ({PARSED_TOPIC_SQL}) WHERE event_date IS NOT NULL GROUP BY event_date
"""


def message_daily_metrics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily metrics computed straight from the parsed topic, in one batch."""
    events = ingest.ingest_events(read_topic_table(spark, tables_dir))
    return metrics.daily_metrics(events, settings.run_time)


# DuckDB SQL over the tables, stating what message_daily_metrics returns.
MESSAGE_DAILY_METRICS_SQL = f"""
WITH e AS (SELECT * FROM ({PARSED_TOPIC_SQL}) WHERE event_date IS NOT NULL)
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       event_date AS process_date, TIMESTAMP '2026-03-07 02:00:00' AS processed_at FROM e GROUP BY event_date, event_type
UNION ALL
SELECT '_DAILY_TOTAL_', count(*), count(DISTINCT user_id), event_date, TIMESTAMP '2026-03-07 02:00:00' FROM e GROUP BY event_date
"""


# Lake reports ------------------------------------------------------------


def day_event_count(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """All raw events of the processing day."""
    return metrics.day_event_count(read_lake_table(spark, tables_dir), settings.day)


# DuckDB SQL over the tables, stating what day_event_count returns.
DAY_EVENT_COUNT_SQL = """
SELECT DATE '2026-02-12' AS process_date, count(*) AS event_count FROM lake_events WHERE event_date = DATE '2026-02-12'
"""


def events_by_type(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Events of the processing day per event type."""
    return metrics.events_by_type(read_lake_table(spark, tables_dir), settings.day)


# DuckDB SQL over the tables, stating what events_by_type returns.
EVENTS_BY_TYPE_SQL = """
SELECT event_type, count(*) AS event_count, DATE '2026-02-12' AS process_date
FROM lake_events WHERE event_date = DATE '2026-02-12' GROUP BY event_type
"""


def unique_users_by_type(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exact distinct users of the processing day per event type."""
    return metrics.unique_users_by_type(read_lake_table(spark, tables_dir), settings.day)


# DuckDB SQL over the tables, stating what unique_users_by_type returns.
UNIQUE_USERS_BY_TYPE_SQL = """
SELECT event_type, count(DISTINCT user_id) AS unique_users, DATE '2026-02-12' AS process_date
FROM lake_events WHERE event_date = DATE '2026-02-12' GROUP BY event_type
"""


def daily_totals(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One labelled total row per day of the lake."""
    return metrics.daily_totals(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what daily_totals returns.
DAILY_TOTALS_SQL = """
SELECT '_DAILY_TOTAL_' AS event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       event_date AS process_date
FROM lake_events WHERE event_date IS NOT NULL GROUP BY event_date
"""


def daily_sessions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exact distinct session labels per day of the lake."""
    return metrics.daily_sessions(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what daily_sessions returns.
DAILY_SESSIONS_SQL = """
SELECT event_date AS process_date, count(DISTINCT session_id) AS unique_sessions
FROM lake_events WHERE event_date IS NOT NULL GROUP BY event_date
"""


def combine_metrics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The processing day's per-type rows and total row in the metrics table's shape."""
    day_rows = metrics.on_day(read_lake_table(spark, tables_dir), settings.day)
    by_type = metrics.type_metrics(day_rows).withColumn("process_date", F.lit(settings.day))
    totals = metrics.daily_totals(day_rows)
    return metrics.combine_metrics(by_type, totals, settings.run_time)


# DuckDB SQL over the tables, stating what combine_metrics returns.
COMBINE_METRICS_SQL = """
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       DATE '2026-02-12' AS process_date, TIMESTAMP '2026-03-07 02:00:00' AS processed_at
FROM lake_events WHERE event_date = DATE '2026-02-12' GROUP BY event_type
UNION ALL
SELECT '_DAILY_TOTAL_', count(*), count(DISTINCT user_id), DATE '2026-02-12', TIMESTAMP '2026-03-07 02:00:00'
FROM lake_events WHERE event_date = DATE '2026-02-12' HAVING count(*) > 0
"""


def daily_metrics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-type and total metrics of every day in the lake."""
    return metrics.daily_metrics(read_lake_table(spark, tables_dir), settings.run_time)


# DuckDB SQL over the tables, stating what daily_metrics returns.
DAILY_METRICS_SQL = """
WITH e AS (SELECT * FROM lake_events WHERE event_date IS NOT NULL)
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       event_date AS process_date, TIMESTAMP '2026-03-07 02:00:00' AS processed_at FROM e GROUP BY event_date, event_type
UNION ALL
SELECT '_DAILY_TOTAL_', count(*), count(DISTINCT user_id), event_date, TIMESTAMP '2026-03-07 02:00:00' FROM e GROUP BY event_date
"""


def daily_metrics_with_sessions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily metrics with distinct sessions on every row."""
    return metrics.daily_metrics(read_lake_table(spark, tables_dir), settings.run_time, include_sessions=True)


# DuckDB SQL over the tables, stating what daily_metrics_with_sessions returns.
DAILY_METRICS_WITH_SESSIONS_SQL = """
WITH e AS (SELECT * FROM lake_events WHERE event_date IS NOT NULL)
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       event_date AS process_date, TIMESTAMP '2026-03-07 02:00:00' AS processed_at, count(DISTINCT session_id) AS unique_sessions
FROM e GROUP BY event_date, event_type
UNION ALL
SELECT '_DAILY_TOTAL_', count(*), count(DISTINCT user_id), event_date, TIMESTAMP '2026-03-07 02:00:00', count(DISTINCT session_id)
FROM e GROUP BY event_date
"""


def period_metrics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-type and total metrics over the reporting period, counted over the period."""
    return metrics.period_metrics(read_lake_table(spark, tables_dir), *settings.period)


# DuckDB SQL over the tables, stating what period_metrics returns.
PERIOD_METRICS_SQL = """
WITH e AS (SELECT * FROM lake_events WHERE event_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-20')
SELECT event_type, false AS is_total, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM e GROUP BY event_type
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT user_id) FROM e
"""


def approx_daily_metrics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily metrics with estimated distinct users."""
    return metrics.approx_daily_metrics(read_lake_table(spark, tables_dir), settings.run_time)


def approx_daily_sessions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Estimated distinct sessions per day."""
    return metrics.approx_daily_sessions(read_lake_table(spark, tables_dir))


def approx_period_users(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-type and total counts over the period with estimated distinct users."""
    return metrics.approx_period_users(read_lake_table(spark, tables_dir), *settings.period)


def event_type_profile(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Counts, users and first and last day of every exact event type spelling."""
    return quality.event_type_profile(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what event_type_profile returns.
EVENT_TYPE_PROFILE_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM lake_events GROUP BY event_type
"""


def undated_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lake rows without an event date, with the reason."""
    return quality.undated_events(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what undated_events returns.
UNDATED_EVENTS_SQL = """
SELECT key, user_id, event_type, event_timestamp, page_id, product_id, session_id,
       timezone('UTC', event_ts) AS event_ts, event_date, year, month, day,
       CASE WHEN user_id IS NULL AND event_type IS NULL AND event_timestamp IS NULL AND page_id IS NULL
                 AND product_id IS NULL AND session_id IS NULL THEN 'unreadable'
            WHEN event_timestamp IS NULL THEN 'no_timestamp'
            ELSE 'bad_timestamp' END AS reason
FROM lake_events WHERE event_date IS NULL
"""


def lake_partition_mismatches(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lake rows filed under a partition that does not match their event date."""
    return quality.partition_mismatches(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what lake_partition_mismatches returns.
LAKE_PARTITION_MISMATCHES_SQL = """
SELECT * FROM (
  SELECT key, user_id, event_type, event_timestamp, page_id, product_id, session_id,
         timezone('UTC', event_ts) AS event_ts, event_date, year, month, day,
         CASE WHEN event_date IS NOT NULL AND (year IS NULL OR month IS NULL OR day IS NULL)
                THEN 'date_without_partition'
              WHEN event_date IS NULL AND NOT (year IS NULL AND month IS NULL AND day IS NULL)
                THEN 'partition_without_date'
              WHEN event_date IS NOT NULL AND NOT (year = year(event_date) AND month = month(event_date)
                                                   AND day = day(event_date))
                THEN 'partition_differs'
              WHEN CAST(timezone('UTC', event_ts) AS DATE) IS DISTINCT FROM event_date THEN 'time_differs'
         END AS problem
  FROM lake_events)
WHERE problem IS NOT NULL"""


def busiest_user_share(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per day of the lake: events, users and the busiest user's share of the events."""
    return quality.busiest_user_share(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what busiest_user_share returns.
BUSIEST_USER_SHARE_SQL = """
WITH per_user AS (
  SELECT event_date, user_id, count(*) AS n FROM lake_events WHERE event_date IS NOT NULL GROUP BY ALL),
per_day AS (
  SELECT event_date, CAST(sum(n) AS BIGINT) AS events, count(user_id) AS users,
         max({'n': n, 'user_id': user_id}) FILTER (WHERE user_id IS NOT NULL) AS top
  FROM per_user GROUP BY event_date)
SELECT event_date AS process_date, events, users, top.user_id AS busiest_user, top.n AS busiest_events,
       top.n / events AS busiest_share
FROM per_day
"""


def metrics_rerun_changes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per stored day and type: stored metrics beside a recomputation over the lake."""
    return history.rerun_changes(read_metrics_table(spark, tables_dir), read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what metrics_rerun_changes returns.
METRICS_RERUN_CHANGES_SQL = """
WITH stored AS (
  SELECT process_date, event_type, event_count AS stored_count, unique_users AS stored_users
  FROM metrics_history m
  WHERE processed_at = (SELECT max(processed_at) FROM metrics_history h WHERE h.process_date = m.process_date)),
e AS (SELECT * FROM lake_events WHERE event_date IN (SELECT process_date FROM stored)),
lake AS (
  SELECT event_date AS lake_date, event_type AS lake_type, count(*) AS lake_count,
         count(DISTINCT user_id) AS lake_users
  FROM e GROUP BY event_date, event_type
  UNION ALL
  SELECT event_date, '_DAILY_TOTAL_', count(*), count(DISTINCT user_id) FROM e GROUP BY event_date)
SELECT coalesce(process_date, lake_date) AS process_date,
       CASE WHEN lake_date IS NULL THEN event_type ELSE lake_type END AS event_type,
       stored_count, lake_count, stored_users, lake_users,
       CASE WHEN lake_date IS NULL THEN 'only_stored'
            WHEN process_date IS NULL THEN 'only_lake'
            WHEN stored_count = lake_count AND stored_users = lake_users THEN 'same'
            ELSE 'changed' END AS change
FROM stored FULL OUTER JOIN lake
  ON stored.process_date = lake.lake_date AND stored.event_type IS NOT DISTINCT FROM lake.lake_type
"""


def encode_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lake rows encoded as keyed JSON messages."""
    return topic_sink.encode_events(read_lake_table(spark, tables_dir))


# Checks ------------------------------------------------------------------


def input_readiness(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per day of the readiness window: raw rows and whether the day is ready."""
    days = day_span(*settings.readiness_days)
    return checks.input_readiness(spark, read_lake_table(spark, tables_dir), days)


# DuckDB SQL over the tables, stating what input_readiness returns.
INPUT_READINESS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS process_date
  FROM generate_series(DATE '2026-01-31', DATE '2026-02-21', INTERVAL 1 DAY) AS t(d)),
counts AS (SELECT event_date, count(*) AS n FROM lake_events GROUP BY event_date)
SELECT process_date,
       printf('year=%d/month=%d/day=%d', year(process_date), month(process_date), day(process_date)) AS raw_partition,
       CAST(coalesce(n, 0) AS BIGINT) AS event_count, coalesce(n, 0) > 0 AS ready
FROM days LEFT JOIN counts ON counts.event_date = days.process_date
"""


def input_readiness_listing(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per day of the readiness window: is its raw directory present and not empty."""
    days = day_span(*settings.readiness_days)
    return checks.input_readiness_listing(spark, read_file_listing(spark, tables_dir), settings.raw_root, days)


# DuckDB SQL over the tables, stating what input_readiness_listing returns.
INPUT_READINESS_LISTING_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS process_date,
         printf('file:/lake/raw/web_activity/year=%d/month=%d/day=%d', year(d), month(d), day(d)) AS path
  FROM generate_series(DATE '2026-01-31', DATE '2026-02-21', INTERVAL 1 DAY) AS t(d))
SELECT process_date, days.path,
       CAST((SELECT count(*) FROM lake_files f WHERE starts_with(f.path, days.path || '/')) AS BIGINT) AS entries,
       (SELECT count(*) FROM lake_files f WHERE starts_with(f.path, days.path || '/')) > 0 AS ready
FROM days
"""


def output_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per day of the audit window: is its metrics output present and non-empty."""
    days = day_span(*settings.audit_days)
    return checks.output_audit(spark, read_file_listing(spark, tables_dir), settings.metrics_root, days)


# DuckDB SQL over the tables, stating what output_audit returns.
OUTPUT_AUDIT_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS process_date,
         'file:/lake/metrics/daily_metrics/process_date=' || strftime(d, '%Y-%m-%d') || '/' AS dir
  FROM generate_series(DATE '2026-01-01', DATE '2026-01-31', INTERVAL 1 DAY) AS t(d)),
facts AS (
  SELECT process_date,
         (SELECT count(*) FROM lake_files f WHERE starts_with(f.path, dir)) > 0 AS present,
         (SELECT count(*) FROM lake_files f WHERE starts_with(f.path, dir)
             AND NOT contains(substr(f.path, length(dir) + 1), '/') AND ends_with(f.path, '.parquet')) AS parquet_files,
         (SELECT coalesce(sum(length), 0) FROM lake_files f WHERE starts_with(f.path, dir)
             AND NOT contains(substr(f.path, length(dir) + 1), '/') AND ends_with(f.path, '.parquet')) AS total_bytes
  FROM days)
SELECT process_date, present, CAST(parquet_files AS BIGINT) AS parquet_files, CAST(total_bytes AS BIGINT) AS total_bytes,
       present AND parquet_files > 0 AND total_bytes > 0 AS passed
FROM facts
"""


def missing_metric_days(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Days with raw events whose metrics output fails the audit."""
    return checks.missing_metric_days(
        read_lake_table(spark, tables_dir), read_file_listing(spark, tables_dir), settings.metrics_root
    )


# DuckDB SQL over the tables, stating what missing_metric_days returns.
MISSING_METRIC_DAYS_SQL = """
WITH days AS (
  SELECT event_date AS process_date, count(*) AS event_count,
         'file:/lake/metrics/daily_metrics/process_date=' || strftime(event_date, '%Y-%m-%d') || '/' AS dir
  FROM lake_events WHERE event_date IS NOT NULL GROUP BY event_date),
facts AS (
  SELECT process_date, event_count,
         (SELECT count(*) FROM lake_files f WHERE starts_with(f.path, dir)) AS files,
         (SELECT count(*) FROM lake_files f WHERE starts_with(f.path, dir)
             AND NOT contains(substr(f.path, length(dir) + 1), '/') AND ends_with(f.path, '.parquet')) AS parquet_files,
         (SELECT coalesce(sum(length), 0) FROM lake_files f WHERE starts_with(f.path, dir)
             AND NOT contains(substr(f.path, length(dir) + 1), '/') AND ends_with(f.path, '.parquet')) AS total_bytes
  FROM days)
SELECT process_date, event_count,
       CASE WHEN files = 0 THEN 'missing' WHEN parquet_files = 0 THEN 'no_parquet' ELSE 'empty' END AS reason
FROM facts WHERE files = 0 OR parquet_files = 0 OR total_bytes = 0
"""


def raw_partition_files(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per raw partition: data files, bytes and empty files."""
    return checks.raw_partition_files(read_file_listing(spark, tables_dir), settings.raw_root)


# DuckDB SQL over the tables, stating what raw_partition_files returns.
RAW_PARTITION_FILES_SQL = """
WITH f AS (
  SELECT regexp_extract(path, '^file:/lake/raw/web_activity/year=([^/]*)/month=([^/]*)/day=([^/]*)/([^/]*)$',
                        ['y', 'm', 'd', 'name']) AS p, length
  FROM lake_files
  WHERE regexp_full_match(path, '^file:/lake/raw/web_activity/year=[^/]*/month=[^/]*/day=[^/]*/[^/]*[.]parquet$'))
SELECT TRY_CAST(p.y AS INTEGER) AS year, TRY_CAST(p.m AS INTEGER) AS month, TRY_CAST(p.d AS INTEGER) AS day,
       count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files
FROM f GROUP BY ALL
"""


def target_day_partitions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per scheduler run: target day, validity and partition paths."""
    return runs.target_days(read_runs(spark, tables_dir))


# DuckDB SQL over the tables, stating what target_day_partitions returns.
TARGET_DAY_PARTITIONS_SQL = """
WITH r AS (
  SELECT run_id, logical_date, date_arg,
         CASE WHEN date_arg IS NULL OR date_arg = '' THEN CAST(logical_date - INTERVAL 1 DAY AS DATE)
              WHEN regexp_full_match(date_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date_arg, '-', 1) AS INTEGER),
                                   CAST(split_part(date_arg, '-', 2) AS INTEGER),
                                   CAST(split_part(date_arg, '-', 3) AS INTEGER)) AS DATE)
         END AS target_day
  FROM batch_runs)
SELECT run_id, logical_date, date_arg, target_day, target_day IS NOT NULL AS valid,
       CASE WHEN target_day IS NOT NULL
            THEN printf('year=%d/month=%d/day=%d', year(target_day), month(target_day), day(target_day)) END
         AS raw_partition,
       CASE WHEN target_day IS NOT NULL THEN 'process_date=' || strftime(target_day, '%Y-%m-%d') END AS metrics_partition
FROM r
"""


def metrics_latest_run(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The metrics table reduced to the latest run of each day."""
    return history.latest_run(read_metrics_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what metrics_latest_run returns.
METRICS_LATEST_RUN_SQL = """
SELECT event_type, event_count, unique_users, process_date, timezone('UTC', processed_at) AS processed_at
FROM metrics_history m
WHERE processed_at = (SELECT max(processed_at) FROM metrics_history h WHERE h.process_date = m.process_date)
"""


def metrics_value_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per stored metrics run: do totals, types and counts agree."""
    return history.value_audit(read_metrics_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what metrics_value_audit returns.
METRICS_VALUE_AUDIT_SQL = """
WITH m AS (SELECT *, event_type IS NOT DISTINCT FROM '_DAILY_TOTAL_' AS total FROM metrics_history),
repeated AS (
  SELECT process_date, processed_at, count(*) AS types FROM (
    SELECT process_date, processed_at, event_type FROM m WHERE NOT total GROUP BY ALL HAVING count(*) > 1)
  GROUP BY ALL),
r AS (
  SELECT process_date, processed_at, count(*) FILTER (total) AS total_rows, count(*) FILTER (NOT total) AS type_rows,
         count(*) FILTER (event_count < 1 OR unique_users < 0 OR unique_users > event_count) AS bad_rows,
         sum(event_count) FILTER (total) = sum(event_count) FILTER (NOT total) AS events_equal,
         sum(unique_users) FILTER (total) BETWEEN max(unique_users) FILTER (NOT total)
           AND sum(unique_users) FILTER (NOT total) AS users_fit
  FROM m GROUP BY ALL),
c AS (
  SELECT process_date, processed_at, total_rows, coalesce(types, 0) AS repeated_types, bad_rows,
         total_rows = 1 AND type_rows > 0 AND events_equal AS events_match,
         total_rows = 1 AND type_rows > 0 AND users_fit AS users_match
  FROM r LEFT JOIN repeated USING (process_date, processed_at))
SELECT process_date, timezone('UTC', processed_at) AS processed_at, total_rows, repeated_types, bad_rows,
       events_match, users_match,
       total_rows = 1 AND repeated_types = 0 AND bad_rows = 0 AND events_match AND users_match AS passed
FROM c
"""


# User behaviour ----------------------------------------------------------


def user_visits(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each user's visits: runs of events at most half an hour apart."""
    return behavior.user_visits(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what user_visits returns.
USER_VISITS_SQL = """
WITH e AS (
  SELECT user_id, event_ts, page_id,
         epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
  FROM lake_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM e)
SELECT user_id, timezone('UTC', min(event_ts)) AS visit_start, timezone('UTC', max(event_ts)) AS visit_end,
       count(*) AS events, count(DISTINCT page_id) AS pages
FROM v GROUP BY user_id, visit
"""


def user_retention(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per first day of users and days since: how many of them were active again."""
    return behavior.user_retention(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what user_retention returns.
USER_RETENTION_SQL = """
WITH a AS (
  SELECT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS first_day
  FROM lake_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
c AS (SELECT first_day, count(DISTINCT user_id) AS cohort_users FROM a GROUP BY first_day),
d AS (
  SELECT first_day, CAST(event_date - first_day AS INTEGER) AS days_after, count(DISTINCT user_id) AS users
  FROM a GROUP BY ALL)
SELECT first_day, days_after, users, cohort_users, users / cohort_users AS share FROM d JOIN c USING (first_day)
"""


def purchases_by_last_page(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Purchases, buyers and products per page that the buyers visited last before."""
    return behavior.purchases_by_last_page(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what purchases_by_last_page returns.
PURCHASES_BY_LAST_PAGE_SQL = """
WITH e AS (SELECT * FROM lake_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
v AS (
  SELECT user_id, event_ts, max(page_id) AS page_id FROM e
  WHERE event_type IN ('click', 'view') AND page_id IS NOT NULL GROUP BY ALL),
p AS (SELECT user_id, event_ts, product_id FROM e WHERE event_type = 'purchase')
SELECT v.page_id, count(*) AS purchases, count(DISTINCT p.user_id) AS buyers, count(DISTINCT p.product_id) AS products
FROM p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.event_ts >= v.event_ts GROUP BY v.page_id
"""


def page_flow(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Moves from page to page, with the pages where users enter and leave."""
    return behavior.page_flow(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what page_flow returns.
PAGE_FLOW_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, event_ts, page_id FROM lake_events
  WHERE event_type IN ('click', 'view') AND user_id IS NOT NULL AND event_ts IS NOT NULL AND page_id IS NOT NULL),
n AS (
  SELECT *, lag(event_ts) OVER w AS earlier, lead(event_ts) OVER w AS later, lead(page_id) OVER w AS next_page
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, page_id)),
m AS (
  SELECT user_id, page_id AS from_page, CASE WHEN later - event_ts <= INTERVAL 30 MINUTES THEN next_page END AS to_page FROM n
  UNION ALL
  SELECT user_id, NULL, page_id FROM n WHERE earlier IS NULL OR event_ts - earlier > INTERVAL 30 MINUTES)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users FROM m GROUP BY ALL
"""


def login_to_purchase_funnel(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per day: users who log in, those who then visit a page and those who then buy."""
    return behavior.login_funnel(read_lake_table(spark, tables_dir))


# DuckDB SQL over the tables, stating what login_to_purchase_funnel returns.
LOGIN_TO_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT * REPLACE (CAST(timezone('UTC', event_ts) AS DATE) AS day) FROM lake_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
l AS (SELECT day, user_id, min(event_ts) AS at FROM e WHERE event_type = 'login' GROUP BY ALL),
v AS (
  SELECT l.day, l.user_id, min(e.event_ts) AS at FROM l JOIN e ON e.day = l.day AND e.user_id = l.user_id AND e.event_ts >= l.at
  WHERE e.event_type IN ('click', 'view') AND e.page_id IS NOT NULL GROUP BY ALL),
b AS (
  SELECT DISTINCT v.day, v.user_id FROM v JOIN e ON e.day = v.day AND e.user_id = v.user_id AND e.event_ts >= v.at WHERE e.event_type = 'purchase')
SELECT l.day, count(*) AS logged_in, count(v.user_id) AS visited, count(b.user_id) AS bought
FROM l LEFT JOIN v USING (day, user_id) LEFT JOIN b USING (day, user_id) GROUP BY l.day
"""


def calendar_period_users(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Weekly and monthly events and estimated users per type, from metrics that keep a sketch of each day's users."""
    path = work_area(spark, "sketched-metrics")
    users.write_sketched_metrics(read_lake_table(spark, tables_dir), path, settings.run_time)
    return users.period_users(spark, path, "week").union(users.period_users(spark, path, "month"))


def active_users(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exact daily, weekly and monthly users: a table filled from the lake, then updated with the topic's records."""
    path = work_area(spark, "daily-users")
    users.add_daily_users(read_lake_table(spark, tables_dir), path)
    users.add_daily_users(ingest.ingest_events(read_topic_table(spark, tables_dir)), path)
    return users.active_users(spark, path)


# DuckDB SQL over the tables, stating what active_users returns.
ACTIVE_USERS_SQL = f"""
WITH e AS (SELECT event_date AS d, user_id FROM lake_events UNION SELECT event_date, user_id FROM ({PARSED_TOPIC_SQL})),
days AS (SELECT DISTINCT d AS event_date FROM e WHERE d IS NOT NULL)
SELECT event_date, count(DISTINCT user_id) FILTER (d = event_date) AS day_users,
       count(DISTINCT user_id) FILTER (d > event_date - 7) AS week_users, count(DISTINCT user_id) AS month_users
FROM days JOIN e ON d BETWEEN event_date - 29 AND event_date GROUP BY event_date
"""


# Ingest and publish jobs -------------------------------------------------


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The braces make the path a pattern, which a stream takes for a single file as well as for a folder of files.
    return topic_file_stream(spark, table_path(tables_dir, f"{{{TOPIC_TABLE}}}"))


def stream_ingest(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ingest the topic as a stream into a new lake; return the lake once all input is in."""
    area = work_area(spark, "stream-ingest")
    query = start_ingest(
        _topic_stream(spark, tables_dir),
        f"{area}/lake",
        f"{area}/checkpoint",
        available_now=True,
    )
    run_until_caught_up(query)
    return read_lake(spark, f"{area}/lake")


# DuckDB SQL over the tables, stating what stream_ingest returns.
STREAM_INGEST_SQL = f"""
SELECT key, user_id, event_type, event_timestamp, page_id, product_id, session_id,
       event_ts, event_date, year, month, day FROM ({PARSED_TOPIC_SQL})
"""


def stream_late_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rows per lake partition after a stream ingest of the topic, undated partition included."""
    lake = stream_ingest(spark, tables_dir, settings)
    return lake.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


# DuckDB SQL over the tables, stating what stream_late_events returns.
STREAM_LATE_EVENTS_SQL = f"""
SELECT year, month, day, count(*) AS rows FROM ({PARSED_TOPIC_SQL}) GROUP BY year, month, day
"""


def batch_ingest(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Backfill the whole topic in one batch into a new lake; return the lake."""
    lake_path = f"{work_area(spark, 'batch-ingest')}/lake"
    append_lake(ingest.ingest_events(read_topic_table(spark, tables_dir)), lake_path)
    return read_lake(spark, lake_path)


# DuckDB SQL over the tables, stating what batch_ingest returns.
BATCH_INGEST_SQL = f"""
SELECT key, user_id, event_type, event_timestamp, page_id, product_id, session_id,
       event_ts, event_date, year, month, day FROM ({PARSED_TOPIC_SQL})
"""


def stream_event_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Running per-day, per-type counts over the topic stream; their final state."""
    area = work_area(spark, "stream-counts")
    query = start_event_counts(
        _topic_stream(spark, tables_dir),
        f"{area}/changes",
        f"{area}/checkpoint",
        available_now=True,
    )
    run_until_caught_up(query)
    return current_state(
        spark, f"{area}/changes", ["event_date", "event_type"], "event_date date, event_type string, event_count bigint"
    )


# DuckDB SQL over the tables, stating what stream_event_counts returns.
STREAM_EVENT_COUNTS_SQL = f"""
SELECT event_date, event_type, count(*) AS event_count
FROM ({PARSED_TOPIC_SQL}) WHERE event_date IS NOT NULL GROUP BY event_date, event_type
"""


def stream_approx_daily_users(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Running per-day counts and estimated users over the topic stream; their final state."""
    area = work_area(spark, "stream-users")
    query = start_approx_daily_users(
        _topic_stream(spark, tables_dir),
        f"{area}/changes",
        f"{area}/checkpoint",
        available_now=True,
    )
    run_until_caught_up(query)
    return current_state(
        spark, f"{area}/changes", ["event_date"], "event_date date, event_count bigint, approx_users bigint"
    )


def publish_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Publish the lake's events as keyed messages to a topic folder; return the records written."""
    path = f"{work_area(spark, 'publish')}/topic"
    topic_sink.publish_to_folder(read_lake_table(spark, tables_dir), path, settings.topic, settings.topic_partitions)
    return spark.read.parquet(path).select("key", "value")


def stream_relay_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Relay the topic as a stream to an event topic and a dead-letter topic; return the messages of both."""
    area = work_area(spark, "relay")
    records = _topic_stream(spark, tables_dir)
    run_until_caught_up(start_relay_to_folder(records, f"{area}/topics", f"{area}/checkpoint", settings.topic_partitions, available_now=True))
    return spark.read.schema("topic string, key binary, value binary").parquet(f"{area}/topics")
