"""Every report that has SQL stating its result returns exactly what the SQL returns (in DuckDB)."""

from __future__ import annotations

import pytest

from eventlake import reports
from tests.compare import assert_same

CASES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(reports)
    if name.endswith("_SQL") and name != "PARSED_TOPIC_SQL"
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    result = getattr(reports, name)(spark, tables)
    assert_same(result, tables, getattr(reports, f"{name.upper()}_SQL"))


@pytest.mark.parametrize(
    "name", ["event_time_columns", "late_event_counts", "target_day_partitions", "daily_metrics", "input_readiness"]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, name):
    tables = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        result = getattr(reports, name)(spark, tables)
        assert_same(result, tables, getattr(reports, f"{name.upper()}_SQL"))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_reports_take_their_days_from_settings(spark, data_dir):
    import dataclasses
    import datetime as dt

    settings = dataclasses.replace(reports.DEFAULT, day=dt.date(2026, 2, 13), readiness_days=(dt.date(2026, 2, 1), dt.date(2026, 2, 3)))
    tables = f"{data_dir}/sf0.01"
    row = reports.day_event_count(spark, tables, settings).first()
    assert row.process_date == dt.date(2026, 2, 13)
    days = [r.process_date for r in reports.input_readiness(spark, tables, settings).orderBy("process_date").collect()]
    assert days == [dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)]
