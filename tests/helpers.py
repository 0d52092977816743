"""Building small event logs for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from funnelkit.schemas import ORDER_EVENTS_SCHEMA

RECEIVED = dt.datetime(2026, 1, 5, 12, 0)


def event_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """An order_events table from (session_id, event_type, item_id, timestamp) tuples,
    optionally followed by user_id, platform, device, area, order_value, received_at."""
    full = []
    for r in rows:
        session_id, event_type, item_id, text = r[:4]
        rest = list(r[4:]) + [None] * (6 - len(r[4:]))
        user_id = rest[0] or "U0000000001"
        platform = rest[1] or "QuickPlate"
        device, area, value, received = rest[2], rest[3], rest[4], rest[5] or RECEIVED
        if isinstance(value, (int, float, str)):
            value = Decimal(str(value))
        full.append((session_id, user_id, event_type, item_id, text, platform, device, area, value, received))
    return spark.createDataFrame(full, ORDER_EVENTS_SCHEMA)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when a and b hold the same rows with the same multiplicities.

    Compared on the driver: DataFrame.exceptAll fails inside Spark on some plans
    whose output has a column named `condition`.
    """
    from collections import Counter

    cols = a.columns
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*cols).collect()))
