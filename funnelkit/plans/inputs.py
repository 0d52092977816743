"""Lazily built inputs shared by the jobs of one data folder."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import cleaning, sessions
from funnelkit.session import configure, scratch_path
from funnelkit.sources import tables

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str | None:
    """The reference SQL text of a job (DuckDB dialect), or None when it has none.

    A job's file holds its final SELECT; the shared stage definitions are prefixed.
    """
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    return (SQL_DIR / "cleaning_stages.sql").read_text() + path.read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "cleaning_stages")


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once under the shared folder and read back, for jobs that go over it repeatedly."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Inputs:
    """The input tables of a data folder and the stages derived from them.

    Every attribute is a lazy DataFrame; nothing runs until a job acts on it, but for the short list of heavy sessions.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    @cached_property
    def events(self) -> DataFrame:
        return tables.order_events(self.spark, self.data_dir)

    @cached_property
    def items(self) -> DataFrame:
        return tables.menu_items(self.spark, self.data_dir)

    @cached_property
    def weather(self) -> DataFrame:
        return tables.daily_weather(self.spark, self.data_dir)

    @cached_property
    def fees(self) -> DataFrame:
        return tables.platform_fees(self.spark, self.data_dir)

    @cached_property
    def heavy(self) -> DataFrame:
        """The log's heavy sessions, found once from its session_id column."""
        return cleaning.stored_heavy_sessions(self.events)

    # The stages before the cleaned table are kept per part of the log (see cleaning.session_parts), so that
    # whatever goes on by session moves the rows of ordinary sessions no second time.

    @cached_property
    def parts(self) -> list[DataFrame]:
        return cleaning.session_parts(self.events, heavy=self.heavy)

    @cached_property
    def unique_parts(self) -> list[DataFrame]:
        return [cleaning.dedupe_events(part) for part in self.parts]

    @cached_property
    def standardized_parts(self) -> list[DataFrame]:
        return [cleaning.standardize_timestamps(part) for part in self.unique_parts]

    @cached_property
    def ordered_parts(self) -> list[DataFrame]:
        return [cleaning.order_funnel_events(part, in_chunks=n > 0) for n, part in enumerate(self.standardized_parts)]

    @cached_property
    def unique(self) -> DataFrame:
        return cleaning.together(self.unique_parts)

    @cached_property
    def standardized(self) -> DataFrame:
        return cleaning.together(self.standardized_parts)

    @cached_property
    def ordered(self) -> DataFrame:
        return cleaning.together(self.ordered_parts)

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaning.clean_events(self.events, heavy=self.heavy)

    @cached_property
    def facts(self) -> DataFrame:
        return sessions.session_facts(self.cleaned)

    @cached_property
    def valued_facts(self) -> DataFrame:
        """Session facts plus each session's order value."""
        return sessions.facts_with_order_value(self.cleaned)

    @cached_property
    def weathered(self) -> DataFrame:
        """Session facts with the weather of the start day."""
        return sessions.enrich_weather(self.facts, self.weather)
