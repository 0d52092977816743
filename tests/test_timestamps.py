import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.timestamps import time_format, with_event_time

CASES = [
    # (raw text, event type, expected timestamp_std, expected class)
    ("2026-01-01 11:34", "menu_view", "2026-01-01 11:34", "canonical"),
    ("2026-01-01T11:34:59", "menu_view", "2026-01-01 11:34", "iso"),
    ("2:21PM, January 1st 2026", "cart_review", "2026-01-01 14:21", "upper"),
    ("12:05AM, August 1st 2026", "menu_view", "2026-08-01 00:05", "upper"),
    ("12:30PM, March 3rd 2026", "menu_view", "2026-03-03 12:30", "upper"),
    ("2:30pm, January 2nd 2026", "order_complete", "2026-01-02 14:30", "lower"),
    ("2:30 pm,January 2nd 2026", "order_complete", "2026-01-02 14:30", "lower"),
    ("11:05  am,   May   22nd 2026", "order_complete", "2026-05-22 11:05", "lower"),
    ("2:30\u00a0pm,\u2003January\u00a02nd 2026", "order_complete", "2026-01-02 14:30", "lower"),
    ("2:30pm, January 2nd 2026", "menu_view", None, "unparsed"),
    ("2:21 PM, January 1st 2026", "menu_view", None, "unparsed"),
    ("2:22PM, January 1st, 2026", "menu_view", None, "unparsed"),
    ("2026-01-01 11:34:00", "menu_view", None, "unparsed"),
    ("2026/01/01 11:34", "menu_view", None, "unparsed"),
    ("2026-01-01 11:34 ", "menu_view", None, "unparsed"),
    ("2026-01-01 11:34\n", "menu_view", None, "unparsed"),
    ("2026-03-08 02:30", "menu_view", "2026-03-08 02:30", "canonical"),
    ("2024-02-29 10:00", "menu_view", "2024-02-29 10:00", "canonical"),
    ("２０２６-01-01 11:34", "menu_view", None, "unparsed"),
]

IMPOSSIBLE = [
    ("2026-02-30 10:00", "menu_view", "canonical"),
    ("2026-02-29 10:00", "menu_view", "canonical"),
    ("2026-01-01 24:00", "menu_view", "canonical"),
    ("2026-01-01T10:61:00", "menu_view", "iso"),
    ("2026-01-01T10:00:60", "menu_view", "iso"),
    ("2026-13-01 10:00", "menu_view", "canonical"),
    ("0:30PM, January 1st 2026", "menu_view", "upper"),
    ("13:30PM, January 1st 2026", "menu_view", "upper"),
    ("1:30PM, Smarch 1st 2026", "menu_view", "upper"),
    ("1:30pm, April 31st 2026", "order_complete", "lower"),
]


def _parse(spark, rows, on_invalid):
    df = spark.createDataFrame(rows, "text string, event_type string")
    timed = with_event_time(df, on_invalid, text="text", keep_format=True)
    return timed.select(
        "text", "event_type", F.col("time_format").alias("fmt"), F.col("parsed_ts").alias("ts"), F.col("timestamp_std").alias("std")
    )


def test_shapes_and_minutes(spark):
    out = {(r.text, r.event_type): r for r in _parse(spark, [c[:2] for c in CASES], "error").collect()}
    for text, event, std, fmt in CASES:
        r = out[(text, event)]
        assert r.std == std, text
        assert r.fmt == fmt, text


def test_iso_keeps_seconds_and_no_zone_shift(spark):
    r = _parse(spark, [("2026-01-01T11:34:59", "x"), ("2026-03-08 02:30", "x")], "error").collect()
    got = {x.text: x.ts for x in r}
    assert got["2026-01-01T11:34:59"] == dt.datetime(2026, 1, 1, 11, 34, 59)
    assert got["2026-03-08 02:30"] == dt.datetime(2026, 3, 8, 2, 30)


def test_month_names_ignore_case(spark):
    r = _parse(spark, [("1:00PM, JANUARY 3rd 2026", "x"), ("1:00PM, january 3rd 2026", "x")], "error").collect()
    assert {x.std for x in r} == {"2026-01-03 13:00"}


@pytest.mark.parametrize("text,event,fmt", IMPOSSIBLE)
def test_impossible_time_fails_strict(spark, text, event, fmt):
    with pytest.raises(Exception, match="impossible event time"):
        _parse(spark, [(text, event)], "error").collect()


def test_impossible_time_is_null_when_lenient(spark):
    rows = _parse(spark, [(t, e) for t, e, _ in IMPOSSIBLE], "null").collect()
    assert all(r.ts is None and r.std is None for r in rows)
    assert sorted(r.fmt for r in rows) == sorted(f for _, _, f in IMPOSSIBLE)


def test_time_format_classes(spark):
    df = spark.createDataFrame([c[:2] for c in CASES], "text string, event_type string")
    got = {(r.text, r.event_type): r.f for r in df.select("*", time_format(F.col("text"), F.col("event_type")).alias("f")).collect()}
    for text, event, _, fmt in CASES:
        assert got[(text, event)] == fmt


def test_the_reading_stays_small_enough_to_be_compiled(spark, sf_small, capsys):
    # Java runs methods of more than 8000 bytes uncompiled, about five times slower.
    with_event_time(spark.read.parquet(f"{sf_small}/order_events.parquet")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_24_hour_texts_are_not_taken_apart(spark, sf_small):
    # They are most of a log; splitting them into fields takes twice as long as the cast.
    timed = with_event_time(spark.read.parquet(f"{sf_small}/order_events.parquet"))
    plan = timed._jdf.queryExecution().optimizedPlan().toString()
    assert "try_cast(timestamp#" in plan and "translate(" not in plan
