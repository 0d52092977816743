"""Paths, models, statistics and sketches over the log and the cleaned sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import estimates, findings, forecast, periods, model, paths, revenue, sessions, sketches, stats
from funnelkit.operators.conversion import dropoff_by_platform
from funnelkit.plans.inputs import Inputs, stored


def funnel_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return paths.funnel_path_counts(i.cleaned, i.facts, i.heavy)


def funnel_markov_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    # The model goes over the cleaned events several times; stored, they are worked out once.
    cleaned = stored(i.cleaned, "events_cleaned")
    return paths.funnel_markov_completion(spark, cleaned, sessions.session_facts(cleaned), i.heavy)


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.session_length_distribution(Inputs(spark, data_dir).cleaned)


def weather_completion_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return stats.weather_completion_correlation(i.facts, i.weather)


def weather_completion_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    daily = stored(revenue.daily_funnel_summary(i.valued_facts, i.weather), "daily_funnel_summary")
    return stats.weather_completion_regression(spark, daily)


def platform_conversion_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return stats.platform_conversion_difference_test(dropoff_by_platform(i.facts), i.fees)


def step_dropoff_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.step_dropoff_drivers(Inputs(spark, data_dir).weathered)


def completion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    features = stored(model.propensity_features(Inputs(spark, data_dir).weathered), "propensity_features")
    return model.completion_propensity_model(features)


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_users_daily(Inputs(spark, data_dir).events)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_users(Inputs(spark, data_dir).events)


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_sessions(Inputs(spark, data_dir).cleaned)


def shared_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate customers per day, week and month on each pair of platforms, from stored daily summaries."""
    i = Inputs(spark, data_dir)
    return sketches.shared_customers(stored(sketches.daily_customer_sketches(i.events, i.fees), "daily_customers"), i.fees)


def completion_rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods between which each platform's daily completion rate truly changed, and which of them are lulls."""
    return periods.completion_rate_periods(Inputs(spark, data_dir).facts)


def next_step_waiting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take from each step to the next, counting those who left until they were last seen."""
    i = Inputs(spark, data_dir)
    return estimates.next_step_waiting_curve(i.cleaned, i.facts)


def weather_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather condition's effect on completion, apart from the hours and weekdays it fell on."""
    return estimates.weather_effect_adjusted(Inputs(spark, data_dir).weathered)


def completion_confidence_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95% range for each published completion rate."""
    return estimates.completion_confidence_ranges(Inputs(spark, data_dir).weathered)


def funnel_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive summary: each topic's weakest value, its worst step and the orders that it costs."""
    i = Inputs(spark, data_dir)
    return findings.funnel_findings(i.cleaned, i.weathered, i.items, i.fees)


def dropoff_step_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sequences of actions come before customers leave at each step."""
    return findings.dropoff_step_sequences(Inputs(spark, data_dir).cleaned)


def forecast_hourly_orders(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 6, 1), days: int = 30) -> DataFrame:
    """The orders that each platform is expected to bring in every hour of the days from start on."""
    i = Inputs(spark, data_dir)
    return forecast.forecast_hourly_orders(i.facts, i.weather, i.fees, start, days)
