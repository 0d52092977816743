"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, with its columns cast to the declared types.

    Parquet carries its own schema; the casts only pin the types the jobs expect
    (they are no-ops on conforming files) and keep column pruning intact.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "menu_items")


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_weather")


def platform_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "platform_fees")
