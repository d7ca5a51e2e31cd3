"""Column functions on small hand-made inputs, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlake.functions.days import metrics_partition, raw_partition, target_day
from eventlake.functions.time import event_time_columns
from eventlake.operators.ingest import ingest_events, parse_messages

UTC = dt.timezone.utc


def _parse(spark, values):
    frame = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "key string, json_value string")
    return {row.key: row for row in parse_messages(frame).collect()}


def test_json_fields_are_typed_strictly(spark):
    # Made-up message values covering the parser's edge cases.
    values = [
        '{"user_id":1,"event_type":"click"}',
        '{"user_id":"7","event_type":"view"}',
        '{"user_id":3000000000,"event_type":"view"}',
        '{"user_id":1.5,"event_type":"view"}',
        '{"user_id":2,"session_id":123,"extra":1}',
        '{"USER_ID":2}',
        '{"user_id":1,"event_type":"cl',
        "not json",
        '[{"user_id":1}]',
        "{}",
        "null",
        "",
        None,
        '{"event_type":" view\\t","page_id":"5","timestamp":1771234567}',
        '{"event_type":"vue_d\\u00e9tail","product_id":-3}',
    ]
    rows = _parse(spark, values)
    assert (rows["0"].user_id, rows["0"].event_type) == (1, "click")
    assert (rows["1"].user_id, rows["1"].event_type) == (None, "view")
    assert (rows["2"].user_id, rows["2"].event_type) == (None, "view")
    assert (rows["3"].user_id, rows["3"].event_type) == (None, "view")
    assert (rows["4"].user_id, rows["4"].session_id) == (2, "123")
    for key in ["5", "6", "7", "8", "9", "10", "11", "12"]:
        row = rows[key]
        assert row.key == key
        assert all(getattr(row, name) is None for name in
                   ["user_id", "event_type", "event_timestamp", "page_id", "product_id", "session_id"])
    assert rows["13"].event_type == " view\t"
    assert rows["13"].page_id is None
    assert rows["13"].event_timestamp == "1771234567"
    assert rows["14"].event_type == "vue_détail"
    assert rows["14"].product_id == -3


def test_event_time_accepts_only_the_exact_pattern(spark):
    texts = {
        "2025-01-10T10:00:00": dt.datetime(2025, 1, 10, 10, 0, tzinfo=UTC),
        "1970-01-01T00:00:00": dt.datetime(1970, 1, 1, tzinfo=UTC),
        "2099-12-31T23:59:59": dt.datetime(2099, 12, 31, 23, 59, 59, tzinfo=UTC),
        "2024-02-29T12:00:00": dt.datetime(2024, 2, 29, 12, tzinfo=UTC),
        "2025-01-10T10:00:00.123": None,
        "2025-01-10T10:00:00Z": None,
        "2025-01-10T10:00:00+00:00": None,
        "2025-1-5T1:2:3": None,
        "2025-01-10 10:00:00": None,
        "2025-02-30T00:00:00": None,
        "2026-13-01T08:00:00": None,
        "2026-02-10T24:00:00": None,
        "2026-02-10T10:00:60": None,
        "2026-02-10": None,
        "2026-02-10T10:00:00\n": None,
        " 2026-02-10T10:00:00": None,
        "nope": None,
        "": None,
        None: None,
    }
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    out = frame.select("t", *[c.alias(n) for n, c in event_time_columns(F.col("t")).items()]).collect()
    for row in out:
        expected = texts[row.t]
        got = None if row.event_ts is None else row.event_ts.replace(tzinfo=UTC)
        assert got == expected, row.t
        if expected is None:
            assert (row.event_date, row.year, row.month, row.day) == (None, None, None, None)
        else:
            assert row.event_date == expected.date()
            assert (row.year, row.month, row.day) == (expected.year, expected.month, expected.day)


def test_event_time_ignores_the_session_time_zone(spark):
    frame = spark.createDataFrame([("2026-03-08T02:30:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = frame.select(
            F.unix_seconds(event_time_columns(F.col("t"))["event_ts"]).alias("s"),
            event_time_columns(F.col("t"))["event_date"].alias("d"),
        ).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert row.s == int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=UTC).timestamp())
    assert row.d == dt.date(2026, 3, 8)


def test_target_day_and_partition_paths(spark):
    cases = [
        (dt.date(2025, 1, 1), None, dt.date(2024, 12, 31)),
        (dt.date(2024, 3, 1), "", dt.date(2024, 2, 29)),
        (dt.date(2025, 1, 6), None, dt.date(2025, 1, 5)),
        (dt.date(2026, 3, 1), "2026-2-3", dt.date(2026, 2, 3)),
        (dt.date(2026, 3, 1), "2026-02-3", dt.date(2026, 2, 3)),
        (dt.date(2026, 3, 1), "2026-02-12", dt.date(2026, 2, 12)),
        (dt.date(2026, 3, 1), "2026-02-29", None),
        (dt.date(2026, 3, 1), " 2026-02-12", None),
        (dt.date(2026, 3, 1), "2026-02-12 ", None),
        (dt.date(2026, 3, 1), "2026/02/11", None),
        (dt.date(2026, 3, 1), "11-02-2026", None),
        (dt.date(2026, 3, 1), "20260204", None),
        (dt.date(2026, 3, 1), "yesterday", None),
        (dt.date(2026, 3, 1), "2026-002-01", None),
    ]
    frame = spark.createDataFrame(cases, "run_date date, arg string, expected date")
    out = frame.select(
        "arg", "expected", target_day(F.col("arg"), F.col("run_date")).alias("day")
    ).withColumns(
        {"raw": raw_partition(F.col("day")), "metrics": metrics_partition(F.col("day"))}
    ).collect()
    for row in out:
        assert row.day == row.expected, row.arg
    first = out[0]
    assert (first.raw, first.metrics) == ("year=2024/month=12/day=31", "process_date=2024-12-31")
    assert out[2].raw == "year=2025/month=1/day=5"
    assert out[6].raw is None and out[6].metrics is None


def test_ingest_keeps_every_record(spark):
    records = spark.createDataFrame(
        [
            (b"7", b'{"user_id":7,"event_type":"view","timestamp":"2024-01-01T00:06:29","page_id":30,"session_id":"sess_10168"}'),
            (b"7", b'{"user_id":7,"event_type":"view","timestamp":"2024-01-01T00:06:29","page_id":30,"session_id":"sess_10168"}'),
            (None, None),
            (b"8", b"not json"),
        ],
        "key binary, value binary",
    )
    rows = ingest_events(records).collect()
    assert len(rows) == 4
    first = rows[0]
    assert (first.key, first.user_id, first.product_id, first.year, first.month, first.day) == ("7", 7, None, 2024, 1, 1)
    assert rows[2].key is None and rows[2].event_date is None
    assert rows[3].key == "8" and rows[3].year is None


def test_day_arguments_ignore_a_lenient_parser_policy(spark):
    frame = spark.createDataFrame([("2026-02-30",), ("2026-2-3",)], "arg string")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        days = [row.day for row in frame.select(target_day(F.col("arg"), F.current_date()).alias("day")).collect()]
    finally:
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")
    assert days == [None, dt.date(2026, 2, 3)]


def test_day_arguments_match_a_plain_python_rule(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    def expected(text):
        match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
        if not match:
            return None
        try:
            return dt.date(*(int(part) for part in match.groups()))
        except ValueError:
            return None

    piece = st.one_of(st.text(alphabet="0123456789", min_size=1, max_size=4), st.sampled_from(["-", "/", " ", ".", "a"]))
    argument = st.lists(piece, min_size=1, max_size=7).map("".join)
    shaped = st.tuples(st.integers(1000, 2100), st.integers(0, 13), st.integers(0, 32), st.booleans()).map(
        lambda t: f"{t[0]}-{t[1]:02d}-{t[2]:02d}" if t[3] else f"{t[0]}-{t[1]}-{t[2]}"
    )

    @settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.one_of(argument, shaped), min_size=1, max_size=60))
    def check(texts):
        frame = spark.createDataFrame([(t,) for t in texts], "arg string")
        got = frame.select("arg", target_day(F.col("arg"), F.lit(dt.date(2026, 3, 1))).alias("day")).collect()
        for row in got:
            want = dt.date(2026, 2, 28) if row.arg == "" else expected(row.arg)
            assert row.day == want, row.arg

    check()


def test_event_times_match_a_plain_python_rule(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    def expected(text):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return None
        try:
            return dt.datetime(int(text[0:4]), int(text[5:7]), int(text[8:10]),
                               int(text[11:13]), int(text[14:16]), int(text[17:19]), tzinfo=UTC)
        except ValueError:
            return None

    fields = st.tuples(
        st.integers(1, 2999), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["T", " ", "t"]), st.sampled_from(["", "Z", ".123", "+00:00", " "]), st.booleans(),
    )

    def render(f):
        if f[8]:
            return f"{f[0]:04d}-{f[1]:02d}-{f[2]:02d}{f[6]}{f[3]:02d}:{f[4]:02d}:{f[5]:02d}{f[7]}"
        return f"{f[0]}-{f[1]}-{f[2]}{f[6]}{f[3]}:{f[4]}:{f[5]}{f[7]}"

    @settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(fields.map(render), min_size=1, max_size=60))
    def check(texts):
        frame = spark.createDataFrame([(t,) for t in texts], "t string")
        got = frame.select("t", event_time_columns(F.col("t"))["event_ts"].alias("ts")).collect()
        for row in got:
            value = None if row.ts is None else row.ts.replace(tzinfo=UTC)
            assert value == expected(row.t), row.t

    check()


def test_parsing_moves_no_records_and_starts_no_job(spark, scratch):
    from eventlake.operators.ingest import ingest_events
    from eventlake.schemas import TOPIC_SCHEMA

    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{scratch}/topic")
    plan = ingest_events(spark.read.schema(TOPIC_SCHEMA).parquet(f"{scratch}/topic"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_only_whole_json_objects_are_events(spark):
    # Made-up broken messages, then a good one.
    texts = ['{"user_id":1} trailing', '{"user_id":1}}', "{'user_id':1}", '{"user_id":NaN}', '{"user_id":1},{"user_id":2}', "", "[]", '[{"user_id":1}]', "null"]
    rows = spark.createDataFrame([(t,) for t in [*texts, ' {"user_id":7, "page_id":"x"} ']], "text string")
    from eventlake.functions.messages import event_struct

    assert [r.user_id for r in rows.select(event_struct(rows.text).alias("e")).select("e.user_id").collect()] == [None] * len(texts) + [7]


def test_year_zero_is_no_event_time(spark):
    from eventlake.functions.time import event_time

    row = spark.createDataFrame([("0000-01-01T00:00:00", "0001-01-01T00:00:00")], "a string, b string")
    assert row.select(event_time(row.a).isNull(), event_time(row.b).isNotNull()).first() == (True, True)


def test_text_fields_take_texts_and_numbers_as_written(spark):
    # Made-up values of a text field, and what each gives.
    long = "1234567890" * 5
    values = {
        "1.50": "1.50", "-0.0": "-0.0", "1e3": "1e3", "2E-05": "2E-05", long: long, "123": "123", "-7": "-7", "123456789012345678": "123456789012345678",
        "1234567890123456789": "1234567890123456789", '"1.50"': "1.50", '"true"': "true", '"a \\" 1.50, \\\\"': 'a " 1.50, \\', '"{}"': "{}",
        "true": None, "false": None, "null": None, '{"b":1.50}': None, "[1.5]": None, "{}": None,
    }
    rows = _parse(spark, [f'{{"user_id":4,"session_id":{v} , "event_type":"x","page_id":2.0,"product_id":5}}' for v in values])
    for i, (value, expected) in enumerate(values.items()):
        row = rows[str(i)]
        assert (value, row.user_id, row.session_id, row.event_type, row.page_id, row.product_id) == (value, 4, expected, "x", None, 5)
    # Made-up broken numbers make the whole message unreadable.
    broken = _parse(spark, [f'{{"user_id":4,"session_id":{v}}}' for v in ["01.5", "1.", ".5", "1.5.2", "1-2", "+1.5", "1.5e"]] + ['{1.5:2,"user_id":4}', '{"user_id":4 1.5}'])
    assert {row.user_id for row in broken.values()} == {None}
    assert _parse(spark, [r'{"session\u005fid":1.50}'])["0"].session_id == "1.50"
    longest = _parse(spark, ['{"event_type":"' + "\\\\ 1.5" * 50_000 + '","session_id":1.50}'])["0"]
    assert (len(longest.event_type), longest.session_id) == (250_000, "1.50")


def test_an_event_time_is_parsed_once_for_all_its_columns(spark, capsys):
    """The columns share one parse of the date in the generated code."""
    texts = spark.range(2).select(F.format_string("2026-02-%02dT10:00:00", F.col("id") + 1).alias("text"))
    texts.select(*(column.alias(name) for name, column in event_time_columns(F.col("text")).items())).explain("codegen")
    assert capsys.readouterr().out.count("stringToDate(") == 1
