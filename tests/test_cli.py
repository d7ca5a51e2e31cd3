"""The command line, run in-process on a small lake built by the test."""

from __future__ import annotations

import argparse

import pytest

from eventlake.cli import day_argument, main
from eventlake.sources.lake import read_metrics


def test_day_argument_is_strict():
    assert str(day_argument("2026-2-3")) == "2026-02-03"
    for bad in ["2026-02-29", " 2026-02-12", "2026/02/11", "yesterday", "20260204"]:
        with pytest.raises(argparse.ArgumentTypeError):
            day_argument(bad)


def test_ingest_daily_readiness_and_audit(spark, scratch):
    from tests.test_jobs import records

    # Made-up topic records for two days and one undated event.
    topic = f"{scratch}/topic"
    records(spark, [(1, "click", "2026-02-01T10:00:00"), (2, "view", "2026-02-02T10:00:00"), (3, "view", "x")]).write.parquet(topic)
    lake, metrics = f"{scratch}/lake", f"{scratch}/metrics"
    assert main(["ingest", "--topic-folder", topic, "--lake", lake, "--checkpoint", f"{scratch}/cp", "--available-now"], spark) == 0
    assert main(["readiness", "--lake", lake, "--start", "2026-02-01", "--end", "2026-02-02"], spark) == 0
    assert main(["readiness", "--lake", lake, "--start", "2026-02-01", "--end", "2026-02-03"], spark) == 1
    assert main(["daily", "--lake", lake, "--metrics", metrics, "--date", "2026-02-01", "--end", "2026-02-03"], spark) == 1
    assert main(["daily", "--lake", lake, "--metrics", metrics, "--date", "2026-02-01", "--end", "2026-02-02"], spark) == 0
    assert read_metrics(spark, metrics).count() == 4
    assert main(["audit", "--metrics", metrics, "--start", "2026-02-01", "--end", "2026-02-02"], spark) == 0
    assert main(["audit", "--metrics", metrics, "--start", "2026-02-01", "--end", "2026-02-03"], spark) == 1


def test_backfill_and_compact(spark, scratch):
    from tests.test_jobs import records

    # Made-up topic records for two days.
    topic = f"{scratch}/topic"
    records(spark, [(1, "click", "2026-02-01T10:00:00"), (2, "view", "2026-02-02T10:00:00")]).write.parquet(topic)
    lake, metrics = f"{scratch}/lake", f"{scratch}/metrics"
    assert main(["ingest", "--topic-folder", topic, "--lake", lake, "--checkpoint", f"{scratch}/cp", "--available-now"], spark) == 0
    assert main(["daily", "--lake", lake, "--metrics", metrics, "--date", "2026-02-01"], spark) == 0
    assert main(["backfill", "--lake", lake, "--metrics", metrics], spark) == 0
    assert sorted({r.process_date.isoformat() for r in read_metrics(spark, metrics).collect()}) == ["2026-02-01", "2026-02-02"]
    assert main(["backfill", "--lake", lake, "--metrics", metrics], spark) == 0
    assert read_metrics(spark, metrics).count() == 4
    assert main(["compact", "--lake", lake, "--target", f"{scratch}/compacted"], spark) == 0
