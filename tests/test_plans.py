"""Physical plans: one scan per query, pruned partitions, pushed filters, no Python evaluation."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from eventlake import reports
from eventlake.operators.metrics import daily_metrics
from eventlake.plans.daily import select_days
from eventlake.sinks.lake import append_lake
from eventlake.sources.lake import read_lake
from eventlake.sources.tables import read_lake_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(frame) -> str:
    frame.write.format("noop").mode("overwrite").save()
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "daily_metrics",
        "daily_metrics_with_sessions",
        "approx_daily_metrics",
        "message_daily_metrics",
        "redelivery_report",
        "parse_failure_summary",
        "late_event_counts",
        "event_type_profile",
        "period_metrics",
        "approx_period_users",
    ],
)
def test_single_scan_without_python(spark, data_dir, name):
    plan = plan_of(getattr(reports, name)(spark, f"{data_dir}/sf0.01"))
    assert plan.count("Scan parquet") == 1, plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_metrics_scan_reads_only_needed_columns(spark, data_dir):
    frame = daily_metrics(read_lake_table(spark, f"{data_dir}/sf0.01"))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:int,event_type:string,event_date:date>" in plan
    assert "PushedFilters: [IsNotNull(event_date)]" in plan


def test_day_jobs_prune_partitions(spark, data_dir, scratch):
    append_lake(read_lake_table(spark, f"{data_dir}/sf0.001"), f"{scratch}/lake")
    lake = read_lake(spark, f"{scratch}/lake")
    frame = daily_metrics(select_days(lake, [dt.date(2026, 2, 12)]))
    plan = plan_of(frame)
    assert re.search(r"PartitionFilters: \[[^\]]*year#", plan), plan
    assert "EqualTo(event_date,2026-02-12)" in plan
