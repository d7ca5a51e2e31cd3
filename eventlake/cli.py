"""Command line: ``python -m eventlake <command>`` (or through ``spark-submit``).

Commands:

- ``ingest``: stream a Kafka topic (or a folder of topic files) into the lake;
  runs until stopped, or with ``--available-now`` until caught up.
- ``daily``: compute, write and audit the metrics of one day (default: the
  day before today, UTC) or a day range.
- ``readiness``: print the input readiness of a day range.
- ``audit``: print the output audit of a day range.
- ``backfill``: write metrics for every lake day whose output is missing or
  empty in the metrics table.
- ``compact``: rewrite a lake into few large files per day, at a new path.

Exit status: 0 on success, 1 when days are not ready or fail the audit,
2 for a malformed argument.
"""

from __future__ import annotations

import argparse
import datetime as dt
import re
import sys

from pyspark.sql import SparkSession

_DAY = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\Z")


def day_argument(text: str) -> dt.date:
    """A ``YYYY-M-D`` day; anything else (blanks, other separators, impossible dates) is rejected."""
    match = _DAY.match(text)
    if not match:
        raise argparse.ArgumentTypeError(f"not a YYYY-MM-DD day: {text!r}")
    try:
        return dt.date(*(int(part) for part in match.groups()))
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"not a real day: {text!r}") from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventlake", description="Clickstream event lake jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)

    ingest = commands.add_parser("ingest", help="stream the topic into the lake")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    source.add_argument("--topic-folder", metavar="PATH", help="folder of topic record files")
    ingest.add_argument("--topic", default="web_activity")
    ingest.add_argument("--lake", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--trigger", default="10 seconds", help="processing-time trigger interval")
    ingest.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    ingest.add_argument("--min-partitions", type=int, help="Kafka: split offset ranges over at least this many tasks")
    ingest.add_argument("--max-offsets-per-trigger", type=int, help="Kafka: cap the records of one micro-batch")
    ingest.add_argument("--parallelism", type=int, help="spread each micro-batch over this many tasks before parsing")

    daily = commands.add_parser("daily", help="compute, write and audit daily metrics")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--metrics", required=True)
    daily.add_argument("--date", type=day_argument, help="day to process (default: yesterday, UTC)")
    daily.add_argument("--end", type=day_argument, help="last day of a range starting at --date")
    daily.add_argument("--append", action="store_true", help="append instead of replacing the days")

    backfill = commands.add_parser("backfill", help="write metrics for lake days without passing output")
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--metrics", required=True)

    compact = commands.add_parser("compact", help="rewrite a lake into few large files per day")
    compact.add_argument("--lake", required=True)
    compact.add_argument("--target", required=True, help="new folder for the compacted lake")

    for name, text in (("readiness", "input readiness of days"), ("audit", "output audit of days")):
        check = commands.add_parser(name, help=text)
        check.add_argument("--lake" if name == "readiness" else "--metrics", required=True)
        check.add_argument("--start", type=day_argument, required=True)
        check.add_argument("--end", type=day_argument, required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; returns the exit status."""
    from eventlake.functions.calendar import day_span
    from eventlake.operators.checks import input_readiness, output_audit
    from eventlake.plans.daily import AuditError, NotReadyError, default_day, run_days
    from eventlake.plans.maintenance import backfill, compact_lake
    from eventlake.sources.lake import open_lake
    from eventlake.sources.listing import list_files, list_metrics_days
    from eventlake.sources.topic import kafka_source, topic_file_stream
    from eventlake.streaming.ingest import run_until_caught_up, start_ingest

    from eventlake.session import configure

    args = _parser().parse_args(argv)
    spark = configure(spark or SparkSession.builder.appName(f"eventlake-{args.command}").getOrCreate())

    if args.command == "ingest":
        if args.kafka:
            records = kafka_source(
                spark,
                args.kafka,
                args.topic,
                max_offsets_per_trigger=args.max_offsets_per_trigger,
                min_partitions=args.min_partitions,
            )
        else:
            records = topic_file_stream(spark, args.topic_folder)
        query = start_ingest(
            records,
            args.lake,
            args.checkpoint,
            processing_time=args.trigger,
            available_now=args.available_now,
            parallelism=args.parallelism,
        )
        run_until_caught_up(query)
        return 0

    if args.command == "daily":
        first = args.date or default_day()
        days = day_span(first, args.end or first)
        try:
            written = run_days(
                spark, open_lake(spark, args.lake, days), args.metrics, days, mode="append" if args.append else "replace"
            )
        except (NotReadyError, AuditError) as error:
            print(f"{type(error).__name__}: {error}", file=sys.stderr)
            return 1
        written.orderBy("process_date", "event_type").show(truncate=False)
        return 0

    if args.command == "backfill":
        lake = open_lake(spark, args.lake)
        try:
            written = backfill(spark, lake, list_files(spark, args.metrics), args.metrics, args.metrics)
        except (NotReadyError, AuditError) as error:
            print(f"{type(error).__name__}: {error}", file=sys.stderr)
            return 1
        written.groupBy("process_date").count().orderBy("process_date").show(truncate=False)
        return 0

    if args.command == "compact":
        compacted = compact_lake(spark, args.lake, args.target)
        print(f"compacted {compacted.count()} rows into {args.target}")
        return 0

    days = day_span(args.start, args.end)
    if args.command == "readiness":
        report = input_readiness(spark, open_lake(spark, args.lake, days), days)
        flag = "ready"
    else:
        report = output_audit(spark, list_metrics_days(spark, args.metrics, days), args.metrics, days)
        flag = "passed"
    rows = report.orderBy("process_date").collect()
    for row in rows:
        print("\t".join("" if value is None else str(value) for value in row))
    return 0 if all(row[flag] for row in rows) else 1
