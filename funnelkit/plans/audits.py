"""Data-quality audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.timestamps import time_format
from funnelkit.operators import audits
from funnelkit.operators.cleaning import together, with_step_num
from funnelkit.functions.steps import mask_is_complete_prefix, step_bit
from funnelkit.plans.inputs import Inputs
from funnelkit.schemas import UNKNOWN_STEP


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, distinct, surplus and redelivered rows of the raw log."""
    i = Inputs(spark, data_dir)
    return audits.audit_duplicates(i.events, i.heavy)


def audit_timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows per time-text class, all five classes listed."""
    return audits.audit_timestamp_formats(Inputs(spark, data_dir).unique)


def audit_unparsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable time texts per event type, with the smallest example."""
    return audits.audit_unparsed_timestamps(Inputs(spark, data_dir).standardized)


def audit_out_of_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose times alignment moved forward, with the number of moved rows."""
    return audits.audit_out_of_order_sessions(Inputs(spark, data_dir).ordered)


def audit_invalid_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions the cleaning drops, with the reason."""
    return audits.audit_invalid_funnels(Inputs(spark, data_dir).ordered)


def audit_post_parse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events written twice with different time texts for the same minute."""
    return together([audits.audit_post_parse_duplicates(part) for part in Inputs(spark, data_dir).standardized_parts])


def audit_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids, platforms and event days missing from the dimensions."""
    i = Inputs(spark, data_dir)
    return audits.audit_orphan_references(i.standardized, i.items, i.fees, i.weather)


def audit_session_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose rows disagree on user, platform, device or area."""
    return together([audits.audit_session_attribute_conflicts(part) for part in Inputs(spark, data_dir).unique_parts])


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sessions per band of collector delay."""
    return audits.late_arrival_report(Inputs(spark, data_dir).events)


def check_constraints(spark: SparkSession, data_dir: str, fail_on_violation: bool = False) -> DataFrame:
    """Violations of every declared rule of the four tables, zeros included.

    With fail_on_violation, the job raises ConstraintViolation when any count is above 0.
    """
    i = Inputs(spark, data_dir)
    report = audits.check_constraints(
        {"order_events": i.events, "menu_items": i.items, "daily_weather": i.weather, "platform_fees": i.fees}
    )
    return audits.enforce_constraints(report) if fail_on_violation else report


CLEANING_METRICS = (
    "raw_rows",
    "duplicate_rows",
    "unique_rows",
    "nonstandard_timestamps",
    "unparsed_timestamps",
    "sessions",
    "out_of_order_sessions",
    "invalid_sessions",
    "valid_sessions",
    "cleaned_rows",
)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One figure per kind of defect the cleaning removes or repairs.

    Row-level figures come from one aggregate over the standardised log; session
    figures from one aggregate per session over the ordered log, summed.
    """
    i = Inputs(spark, data_dir)
    raw = i.events.agg(F.count(F.lit(1)).alias("raw_rows"))
    fmt = time_format(F.col("timestamp"), F.col("event_type"))
    rows = i.standardized.agg(
        F.count(F.lit(1)).alias("unique_rows"),
        F.count_if(fmt != F.lit("canonical")).alias("nonstandard_timestamps"),
        F.count_if(F.col("timestamp_std").isNull()).alias("unparsed_timestamps"),
    )
    ordered = with_step_num(i.ordered)
    moved = (
        (F.col("funnel_step") != F.lit(UNKNOWN_STEP))
        & F.col("timestamp_std").isNotNull()
        & (F.col("timestamp_funnel_aligned") > F.col("timestamp_std"))
    )
    per_session = ordered.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bit_or(step_bit(F.col("funnel_step_num"))).alias("_mask"),
        F.count_if(moved).alias("_moved"),
    )
    # Rows without a session are left out of the sums, not filtered: a filter would be pushed down to the log,
    # which would then be shuffled once for the row figures and once more for these.
    named = F.col("session_id").isNotNull()
    valid = named & mask_is_complete_prefix(F.col("_mask"))
    sess = per_session.agg(
        F.count("session_id").alias("sessions"),
        F.count_if(named & (F.col("_moved") > 0)).alias("out_of_order_sessions"),
        F.count_if(named & ~valid).alias("invalid_sessions"),
        F.count_if(valid).alias("valid_sessions"),
        F.coalesce(F.sum(F.when(valid, F.col("_rows"))), F.lit(0)).alias("cleaned_rows"),
    )
    parts = [
        (raw, ["raw_rows"]),
        (rows, ["unique_rows", "nonstandard_timestamps", "unparsed_timestamps"]),
        (sess, ["sessions", "out_of_order_sessions", "invalid_sessions", "valid_sessions", "cleaned_rows"]),
    ]
    out = None
    for df, names in parts:
        piece = audits.metric_rows(df, names, "metric", "value")
        out = piece if out is None else out.unionByName(piece)
    # duplicate_rows = raw_rows - unique_rows, as a sum of two signed one-row figures.
    dup = (
        raw.select(F.col("raw_rows").alias("_v"))
        .unionByName(rows.select((-F.col("unique_rows")).alias("_v")))
        .agg(F.sum("_v").cast("long").alias("value"))
        .select(F.lit("duplicate_rows").alias("metric"), "value")
    )
    return out.unionByName(dup)
