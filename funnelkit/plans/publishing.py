"""End-to-end publishing of the dashboard tables, and merging late rows into a cleaned table."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import anonymous, arrivals, cleaning, conversion, items, revenue, sessions, stats
from funnelkit.plans.inputs import Inputs, stored
from funnelkit.session import scratch_path
from funnelkit.sources import tables
from funnelkit.sources.sinks import read_snapshot, write_snapshot
from funnelkit.sources import session_tables
from funnelkit.sources.session_tables import SessionTable, merge_sessions

DASHBOARD_TABLES = (
    "session_facts",
    "funnel_conversion",
    "dropoff_by_platform",
    "conversion_by_weather",
    "conversion_by_menu_category",
    "conversion_hourly",
    "conversion_peak_vs_offpeak",
    "conversion_weekly",
    "conversion_quarterly",
    "completion_lulls",
    "weather_completion_correlation",
    "daily_funnel_summary",
    "platform_revenue",
)


def dashboard_tables(
    cleaned: DataFrame,
    items_df: DataFrame,
    weather: DataFrame,
    fees: DataFrame,
    valued: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Every dashboard table, derived from one cleaned table.

    valued is the cleaned table's session facts with order values; pass a stored copy
    so that the session-level tables do not each aggregate the cleaned events again.
    """
    valued = sessions.facts_with_order_value(cleaned) if valued is None else valued
    facts = valued.select(*sessions.SESSION_FACT_COLUMNS)
    weathered = sessions.enrich_weather(facts, weather)
    hourly = conversion.conversion_hourly(facts)
    return {
        "session_facts": facts,
        "funnel_conversion": conversion.funnel_conversion(facts),
        "dropoff_by_platform": conversion.dropoff_by_platform(facts),
        "conversion_by_weather": conversion.conversion_by(weathered, "condition"),
        "conversion_by_menu_category": items.conversion_by_menu_attribute(cleaned, items_df, "category"),
        "conversion_hourly": hourly,
        "conversion_peak_vs_offpeak": conversion.conversion_peak_vs_offpeak(facts),
        "conversion_weekly": conversion.conversion_weekly(facts),
        "conversion_quarterly": conversion.conversion_quarterly(facts),
        "completion_lulls": conversion.completion_lulls(hourly),
        "weather_completion_correlation": stats.weather_completion_correlation(facts, weather),
        "daily_funnel_summary": revenue.daily_funnel_summary(valued, weather),
        "platform_revenue": revenue.platform_revenue(valued, fees),
    }


def publish(spark: SparkSession, data_dir: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Clean once, store the cleaned snapshot, and write every dashboard table from it.

    Each run writes into its own folder out_dir/<run_id>/; tables are snapshots moved
    into place when complete, and the manifest (table_name, rows) is written last, so
    a run folder with a manifest is complete. Passing the run_id of a stopped run
    resumes it: finished tables are reused, unfinished ones are written anew.
    """
    run = f"{out_dir.rstrip('/')}/{run_id or uuid.uuid4().hex[:12]}"
    i = Inputs(spark, data_dir)
    write_snapshot(cleaning.clean_events(i.events), f"{run}/events_cleaned", reuse_existing=True)
    cleaned = read_snapshot(spark, f"{run}/events_cleaned")
    # Session facts with order values are aggregated once and stored beside the tables.
    write_snapshot(sessions.facts_with_order_value(cleaned), f"{run}/_session_values", reuse_existing=True)
    valued = read_snapshot(spark, f"{run}/_session_values")
    written = []
    for name, df in dashboard_tables(cleaned, i.items, i.weather, i.fees, valued).items():
        write_snapshot(df, f"{run}/{name}", reuse_existing=True)
        written.append(
            read_snapshot(spark, f"{run}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
        )
    manifest = written[0]
    for part in written[1:]:
        manifest = manifest.unionByName(part)
    write_snapshot(manifest.coalesce(1), f"{run}/_manifest", reuse_existing=True)
    return read_snapshot(spark, f"{run}/_manifest")


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, rows) of every dashboard table published from the folder's raw tables."""
    Inputs(spark, data_dir)
    return publish(spark, data_dir, scratch_path(spark, "publish_dashboard_tables"))


def publish_anonymous_funnel(spark: SparkSession, data_dir: str, min_customers: int = 5) -> DataFrame:
    """Funnel counts that anyone may see: groups as fine as possible, none of fewer than min_customers customers.

    The groups are stored as the snapshot anonymous_funnel under a fresh folder and read back; the number of sessions
    that no group could hold is exposed as the one-row view anonymous_funnel_withheld (withheld_sessions).
    """
    *levels, withheld = anonymous.anonymous_groups(Inputs(spark, data_dir).facts, min_customers, stored)
    path = f"{scratch_path(spark, 'publish_anonymous_funnel')}/anonymous_funnel"
    write_snapshot(reduce(DataFrame.unionByName, levels), path)
    withheld.createOrReplaceTempView("anonymous_funnel_withheld")
    return read_snapshot(spark, path)


# ----------------------------------------------------------------- late-row merge

DEFAULT_CUTOFF = dt.datetime(2026, 4, 1)


def merge_late_events(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the cleaned table from rows received before cutoff, then merge the later rows."""
    Inputs(spark, data_dir)
    events = tables.order_events(spark, data_dir)
    root = scratch_path(spark, "merge_late_events")
    table = SessionTable(spark, f"{root}/events_cleaned")
    before = events.where(F.col("received_at") < F.lit(cutoff))
    after = events.where(~(F.col("received_at") < F.lit(cutoff)) | F.col("received_at").isNull())
    table.create(cleaning.clean_events(before))
    merge_sessions(table, events, after)
    return table.read().select(*cleaning.CLEANED_COLUMNS)


def late_row_session_impact(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per day of arrival from cutoff on, how many cleaned sessions the day's rows add or change."""
    return arrivals.late_row_session_impact(Inputs(spark, data_dir).events, cutoff)


# ------------------------------------------------------------------------ erasure


def erase_customers(spark: SparkSession, data_dir: str, users: list[str] | None = None) -> DataFrame:
    """Store the deduplicated log and the cleaned events, erase accounts from both, and return the cleaned events.

    users: exact user_ids; by default all those of the old account scheme, which end in -legacy-acct.
    """
    i = Inputs(spark, data_dir)
    events = i.events
    root = scratch_path(spark, "erase_customers")
    unique, cleaned = SessionTable(spark, f"{root}/events_unique"), SessionTable(spark, f"{root}/events_cleaned")
    unique.create(i.unique)
    cleaned.create(cleaning.clean_events(unique.read(), deduplicated=True, heavy=i.heavy))
    legacy = events.select("user_id").where(F.col("user_id").endswith("-legacy-acct")).distinct()
    named = legacy if users is None else spark.createDataFrame([(u,) for u in users], "user_id string")
    session_tables.erase_customers(unique, cleaned, named)
    return cleaned.read().select(*cleaning.CLEANED_COLUMNS)
