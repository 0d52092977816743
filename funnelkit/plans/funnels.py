"""Conversion and completion jobs over cleaned sessions, and session enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import conversion, items, sessions
from funnelkit.plans.inputs import Inputs


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events with the menu attributes of their item (null when none)."""
    i = Inputs(spark, data_dir)
    return sessions.enrich_items(i.cleaned, i.items)


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session facts with the weather of the start day."""
    return Inputs(spark, data_dir).weathered


def enrich_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session facts with the platform's commission rate and delivery fee."""
    i = Inputs(spark, data_dir)
    return sessions.enrich_platform(i.facts, i.fees)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion from each funnel step to the next over all cleaned sessions."""
    return conversion.funnel_conversion(Inputs(spark, data_dir).facts)


def dropoff_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: conversion and drop-off at each transition, ranked by drop-off rate."""
    return conversion.dropoff_by_platform(Inputs(spark, data_dir).facts)


def platform_device_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off per platform and device, to tell an app problem from a device problem."""
    return conversion.platform_device_dropoff(Inputs(spark, data_dir).facts)


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_by(Inputs(spark, data_dir).facts, "device")


def conversion_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_by(Inputs(spark, data_dir).facts, "area")


def conversion_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition rows per weather condition of the session's start day."""
    return conversion.conversion_by(Inputs(spark, data_dir).weathered, "condition")


def conversion_by_weather_and_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_by(Inputs(spark, data_dir).weathered, "condition", "platform")


def conversion_by_menu_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition rows from adding an item onwards, per menu category put in the cart."""
    i = Inputs(spark, data_dir)
    return items.conversion_by_menu_attribute(i.cleaned, i.items, "category")


def conversion_by_menu_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition rows from adding an item onwards, per menu (brunch, lunch, dinner)."""
    i = Inputs(spark, data_dir)
    return items.conversion_by_menu_attribute(i.cleaned, i.items, "menu_type")


def conversion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_hourly(Inputs(spark, data_dir).facts)


def conversion_peak_vs_offpeak(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_peak_vs_offpeak(Inputs(spark, data_dir).facts)


def conversion_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_weekly(Inputs(spark, data_dir).facts)


def conversion_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_quarterly(Inputs(spark, data_dir).facts)


def conversion_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_by_day_of_week(Inputs(spark, data_dir).facts)


def weekday_hour_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.weekday_hour_completion(Inputs(spark, data_dir).facts)


def conversion_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_by_temperature_band(Inputs(spark, data_dir).weathered)


def completion_lulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with enough sessions whose completion rate is below the overall rate."""
    return conversion.completion_lulls(conversion.conversion_hourly(Inputs(spark, data_dir).facts))


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.conversion_cube(Inputs(spark, data_dir).weathered)


def step_reach_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.step_reach_by_month(Inputs(spark, data_dir).facts)


def platform_weekly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.platform_weekly_conversion(Inputs(spark, data_dir).facts)


def platform_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.platform_share_daily(Inputs(spark, data_dir).facts)


def weekly_completion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each week's completion rate: other sessions, or the same ones converting differently."""
    return conversion.weekly_completion_drivers(Inputs(spark, data_dir).weathered)
