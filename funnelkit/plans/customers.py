"""Customer-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import customers
from funnelkit.plans.inputs import Inputs


def user_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.user_funnel_summary(Inputs(spark, data_dir).valued_facts)


def new_vs_returning_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning_conversion(Inputs(spark, data_dir).facts)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.user_cohort_retention(Inputs(spark, data_dir).facts)


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_customer_rate(Inputs(spark, data_dir).facts)


def abandoned_session_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers who leave the funnel order within a day after all, and through which app."""
    return customers.abandoned_session_recovery(Inputs(spark, data_dir).facts)
