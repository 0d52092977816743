"""Menu-item, cart and revenue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import items, revenue
from funnelkit.plans.inputs import Inputs


def item_add_to_order_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return items.item_add_to_order_rate(i.cleaned, i.items)


def top_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return items.top_items_by_category(items.item_add_to_order_rate(i.cleaned, i.items))


def conversion_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return items.conversion_popular_items(i.cleaned, i.items)


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return items.item_pair_affinity(i.cleaned, i.items)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return items.abandoned_carts(i.cleaned, i.items)


def abandoned_cart_value_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return items.abandoned_cart_value_by_platform(items.abandoned_carts(i.cleaned, i.items))


def platform_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return revenue.platform_revenue(i.valued_facts, i.fees)


def average_order_value_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.average_order_value_by_platform(Inputs(spark, data_dir).valued_facts)


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.order_value_percentiles(Inputs(spark, data_dir).valued_facts)


def checkout_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return revenue.checkout_duration_percentiles(i.cleaned, i.facts)


def payment_attempts_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.payment_attempts_per_order(Inputs(spark, data_dir).cleaned)


def daily_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return revenue.daily_funnel_summary(i.valued_facts, i.weather)


def daily_completion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return revenue.daily_completion_anomalies(revenue.daily_funnel_summary(i.valued_facts, i.weather))


def session_revenue_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value and completion per delivery area."""
    inputs = Inputs(spark, data_dir)
    return revenue.session_revenue_by_area(inputs.cleaned, inputs.facts)


def menu_dropoff_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items, categories and menu types in the cart go with customers leaving."""
    i = Inputs(spark, data_dir)
    return items.menu_dropoff_drivers(i.cleaned, i.items)
