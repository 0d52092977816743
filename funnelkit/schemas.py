"""Schemas, funnel steps and declared limits of the four input tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The ordered funnel of the restaurant's ordering apps: step 1 to step 5.
DEFAULT_STEPS: tuple[str, ...] = (
    "menu_view",
    "item_added",
    "cart_review",
    "payment_attempt",
    "order_complete",
)

# Funnel step given to event types that are not part of the funnel.
UNKNOWN_STEP = 999

# The nine columns an app reports for each event; equality on these defines a duplicate.
LOG_COLUMNS: list[str] = [
    "session_id",
    "user_id",
    "event_type",
    "item_id",
    "timestamp",
    "platform",
    "device",
    "area",
    "order_value",
]

ORDER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("order_value", T.DecimalType(10, 2)),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

MENU_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(6, 2)),
        T.StructField("is_popular", T.BooleanType()),
        T.StructField("menu_type", T.StringType()),
    ]
)

DAILY_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("temperature_c", T.DecimalType(4, 1)),
        T.StructField("condition", T.StringType()),
    ]
)

PLATFORM_FEES_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("commission_rate", T.DecimalType(4, 3)),
        T.StructField("avg_delivery_fee", T.DecimalType(6, 2)),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "order_events": ORDER_EVENTS_SCHEMA,
    "menu_items": MENU_ITEMS_SCHEMA,
    "daily_weather": DAILY_WEATHER_SCHEMA,
    "platform_fees": PLATFORM_FEES_SCHEMA,
}


@dataclass(frozen=True)
class TableRules:
    """Declared integrity rules of one table: the database DDL the log was designed for."""

    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    # column -> (precision, scale) of its declared NUMERIC type
    numeric_range: dict[str, tuple[int, int]] = field(default_factory=dict)
    primary_key: str | None = None


TABLE_RULES: dict[str, TableRules] = {
    "order_events": TableRules(
        not_null=("session_id", "user_id", "event_type", "timestamp", "platform"),
        max_length={
            "session_id": 32,
            "user_id": 16,
            "event_type": 32,
            "platform": 32,
            "device": 16,
            "area": 32,
        },
        numeric_range={"order_value": (8, 2)},
    ),
    "menu_items": TableRules(
        not_null=("item_id", "category", "name", "price", "is_popular", "menu_type"),
        max_length={"category": 64, "name": 160, "menu_type": 16},
        numeric_range={"price": (6, 2)},
        primary_key="item_id",
    ),
    "daily_weather": TableRules(
        not_null=("date", "city", "temperature_c", "condition"),
        max_length={"city": 64, "condition": 32},
        numeric_range={"temperature_c": (4, 1)},
        primary_key="date",
    ),
    "platform_fees": TableRules(
        not_null=("platform", "commission_rate", "avg_delivery_fee"),
        max_length={"platform": 32},
        numeric_range={"commission_rate": (4, 3), "avg_delivery_fee": (6, 2)},
        primary_key="platform",
    ),
}
