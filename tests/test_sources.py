"""Readers: explicit schemas, and missing roots read as empty tables."""

from __future__ import annotations

import datetime as dt

from eventlake.schemas import FILE_LISTING_SCHEMA, METRICS_SCHEMA, RAW_SCHEMA, RUNS_SCHEMA, TOPIC_SCHEMA
from eventlake.sources import (
    list_files,
    read_file_listing,
    read_lake,
    read_lake_days,
    read_lake_table,
    read_metrics,
    read_metrics_table,
    read_runs,
    read_topic_table,
)


def test_table_readers_use_the_declared_schemas(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for reader, schema in [
        (read_topic_table, TOPIC_SCHEMA),
        (read_lake_table, RAW_SCHEMA),
        (read_metrics_table, METRICS_SCHEMA),
        (read_file_listing, FILE_LISTING_SCHEMA),
        (read_runs, RUNS_SCHEMA),
    ]:
        frame = reader(spark, tables)
        assert [(f.name, f.dataType) for f in frame.schema] == [(f.name, f.dataType) for f in schema]
        assert frame.count() > 0


def test_missing_roots_read_as_empty_tables(spark, scratch):
    assert read_lake(spark, f"{scratch}/none").schema.fieldNames() == RAW_SCHEMA.fieldNames()
    assert read_lake(spark, f"{scratch}/none").count() == 0
    assert read_metrics(spark, f"{scratch}/none").schema.fieldNames() == METRICS_SCHEMA.fieldNames()
    assert read_metrics(spark, f"{scratch}/none").count() == 0
    assert read_lake_days(spark, f"{scratch}/none", [dt.date(2026, 2, 1)]).count() == 0
    assert list_files(spark, f"{scratch}/none").count() == 0
