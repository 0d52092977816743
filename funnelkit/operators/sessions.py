"""Per-session facts and their enrichment with the dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.timestamps import text_to_ntz
from funnelkit.operators.dimensions import broadcast_if_small, weather_by_date
from funnelkit.schemas import DEFAULT_STEPS

SESSION_FACT_COLUMNS = [
    "session_id",
    "user_id",
    "platform",
    "device",
    "area",
    "session_start",
    "max_step",
    "completed",
]


def session_facts(cleaned: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """One row per cleaned session: attributes of its first funnel row, start, furthest step.

    session_start is the earliest aligned time (a zone-less timestamp); completed is true
    when the furthest known step is the funnel's last. A single partial aggregate per
    session, so heavy sessions combine map-side.
    """
    first = F.min_by(F.struct("user_id", "platform", "device", "area"), F.col("funnel_row_num"))
    facts = cleaned.groupBy("session_id").agg(
        first.alias("_first"),
        F.min("timestamp_funnel_aligned").alias("_start"),
        F.max("funnel_step_num").alias("max_step"),
    )
    return facts.select(
        "session_id",
        F.col("_first.user_id").alias("user_id"),
        F.col("_first.platform").alias("platform"),
        F.col("_first.device").alias("device"),
        F.col("_first.area").alias("area"),
        text_to_ntz(F.col("_start")).alias("session_start"),
        F.col("max_step").cast("int").alias("max_step"),
        F.coalesce(F.col("max_step") == F.lit(len(steps)), F.lit(False)).alias("completed"),
    )


def facts_with_order_value(cleaned: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """session_facts plus order_value, in one aggregate over the cleaned rows."""
    first = F.min_by(F.struct("user_id", "platform", "device", "area"), F.col("funnel_row_num"))
    order_step = len(steps)
    facts = cleaned.groupBy("session_id").agg(
        first.alias("_first"),
        F.min("timestamp_funnel_aligned").alias("_start"),
        F.max("funnel_step_num").alias("max_step"),
        F.max(F.when(F.col("funnel_step_num") == F.lit(order_step), F.col("order_value"))).alias("order_value"),
    )
    return facts.select(
        "session_id",
        F.col("_first.user_id").alias("user_id"),
        F.col("_first.platform").alias("platform"),
        F.col("_first.device").alias("device"),
        F.col("_first.area").alias("area"),
        text_to_ntz(F.col("_start")).alias("session_start"),
        F.col("max_step").cast("int").alias("max_step"),
        F.coalesce(F.col("max_step") == F.lit(order_step), F.lit(False)).alias("completed"),
        "order_value",
    )


def enrich_weather(sessions: DataFrame, weather: DataFrame) -> DataFrame:
    """Adds weather_date (start date) and the city, temperature and condition of that day."""
    days = broadcast_if_small(
        weather_by_date(weather).select(
            F.col("date").alias("weather_date"), "city", "temperature_c", "condition"
        )
    )
    dated = sessions.withColumn("weather_date", F.to_date("session_start"))
    return dated.join(days, "weather_date", "left").select(
        *sessions.columns, "weather_date", "city", "temperature_c", "condition"
    )


def enrich_platform(sessions: DataFrame, fees: DataFrame) -> DataFrame:
    """Adds commission_rate and avg_delivery_fee of the platform (exact text match)."""
    terms = broadcast_if_small(
        fees.dropDuplicates(["platform"]).select(
            F.col("platform").alias("_fee_platform"), "commission_rate", "avg_delivery_fee"
        )
    )
    return sessions.join(terms, F.col("platform") == F.col("_fee_platform"), "left").select(
        *sessions.columns, "commission_rate", "avg_delivery_fee"
    )


def enrich_items(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """Adds the menu attributes of each event's item; null when there is none on the menu."""
    menu = broadcast_if_small(
        items.select(
            F.col("item_id").alias("_menu_item"), "category", "name", "price", "is_popular", "menu_type"
        )
    )
    return cleaned.join(menu, F.col("item_id") == F.col("_menu_item"), "left").select(
        *cleaned.columns, "category", "name", "price", "is_popular", "menu_type"
    )


