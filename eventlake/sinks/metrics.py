"""Writing daily metrics into a table partitioned by process_date.

The default mode replaces exactly the day partitions present in the data
(dynamic partition overwrite): a rerun of a day leaves one copy, other days
are untouched, and an empty result changes nothing. ``append`` keeps every
run's rows, as the original job did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlake.schemas import METRICS_COLUMNS, METRICS_PARTITION

MODES = ("replace", "append")


def write_metrics(metrics: DataFrame, metrics_path: str, mode: str = "replace") -> None:
    """Write metrics rows to the table at ``metrics_path``.

    ``replace`` overwrites only the ``process_date`` partitions written;
    ``append`` adds the rows to whatever the table holds.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    writer = (
        metrics.select(*METRICS_COLUMNS)
        .hint("rebalance", METRICS_PARTITION)
        .write.option("compression", "snappy")
        .partitionBy(METRICS_PARTITION)
    )
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(metrics_path)
