"""Loaders, snapshots and the CSV export."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType
from funnelkit.operators.cleaning import CLEANED_COLUMNS
from funnelkit.schemas import TABLE_RULES
from funnelkit.sources import loaders
from helpers import event_log


def test_event_rules_quarantine_first_broken_rule(spark):
    long_session = "ses_" + "0" * 16 + "-retry-" + "1" * 10
    rows = [
        ("ok", "menu_view", None, "2026-01-05 10:00"),
        (None, "menu_view", None, "2026-01-05 10:00"),
        (long_session, "menu_view", None, "2026-01-05 10:00", "U0000000001-legacy-acct"),
        ("s", "menu_view", None, "2026-01-05 10:00", "U0000000001-legacy-acct"),
        ("s", "order_complete", None, "2026-01-05 10:00", None, None, None, None, "1250000.00"),
        ("s", "order_complete", None, "2026-01-05 10:00", None, None, None, None, "-999999.99"),
        ("s", "menu_view", None, "2026-01-05 10:00", None, None, "Mozilla/5.0 (Linux; Android 14) Mobile"),
        ("s", "menu_view", None, "2026-01-05 10:00", None, None, None, "Please leave the bag by the blue door, thanks"),
    ]
    raw = event_log(spark, rows)
    passing, quarantined = loaders.validate_events(raw)
    reasons = sorted(r.reason for r in quarantined.collect())
    assert reasons == ["long_area", "long_device", "long_session", "long_user", "null_session", "order_value_range"]
    assert passing.count() == 2 and passing.schema["order_value"].dataType.simpleString() == "decimal(8,2)"
    assert passing.count() + quarantined.count() == raw.count()


def test_dimension_key_conflicts_reject_all_versions(spark):
    weather = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "Port Alder", Decimal("3.0"), "Rain"),
         (dt.date(2026, 1, 1), "Port Alder", Decimal("3.0"), "Rain"),
         (dt.date(2026, 1, 2), "Port Alder", Decimal("3.0"), "Rain"),
         (dt.date(2026, 1, 2), "Port Alder", Decimal("4.0"), "Rain"),
         (dt.date(2026, 1, 4), None, Decimal("4.0"), "Fog")],
        "date date, city string, temperature_c decimal(4,1), condition string",
    )
    accepted, rejected = loaders.validate_dimension(weather, TABLE_RULES["daily_weather"])
    assert [r.date for r in accepted.collect()] == [dt.date(2026, 1, 1)]
    assert sorted(r.reason for r in rejected.collect()) == ["duplicate_key", "duplicate_key", "null_city"]
    missing = [r.date for r in loaders.missing_dates(weather).collect()]
    assert missing == [dt.date(2026, 1, 3)]


def test_csv_dimension_load_with_crlf_and_booleans(spark, scratch):
    # A made-up menu file in the shape restaurants export: CRLF line ends, TRUE/FALSE.
    text = (
        "item_id,category,name,price,is_popular,menu_type\r\n"
        "101,Brunch Mains,Eggs & Toast (2),12.5,TRUE,Brunch\r\n"
        "102,Brunch Mains,Chef's Hash,14,FALSE,Brunch\r\n"
        "102,Brunch Mains,Chef's Hash,14,FALSE,Brunch\r\n"
    )
    path = f"{scratch}/menu.csv"
    with open(path, "w", newline="") as f:
        f.write(text)
    result = loaders.load_dimension(spark, "menu_items", path, f"{scratch}/menu", f"{scratch}/rejects", fmt="csv")
    rows = sorted(result.accepted.collect())
    assert [(r.item_id, r.name, r.price, r.is_popular) for r in rows] == [
        (101, "Eggs & Toast (2)", Decimal("12.50"), True),
        (102, "Chef's Hash", Decimal("14.00"), False),
    ]
    assert result.rejected.count() == 0
