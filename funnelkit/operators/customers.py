"""Customer-level views: per-account summaries, first vs. later sessions, cohorts, repeats.

A shared account such as GUEST can hold a large share of all sessions, so every
per-user figure is a partial aggregate; no window is ever partitioned by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rates import ratio

GUEST_USER = "GUEST"


def user_funnel_summary(facts: DataFrame) -> DataFrame:
    """Sessions, completions, first and last start and total order value per user_id."""
    return facts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("completed").alias("completed"),
        ratio(F.count_if("completed"), F.count(F.lit(1))).alias("completion_rate"),
        F.min("session_start").alias("first_start"),
        F.max("session_start").alias("last_start"),
        F.sum(F.when(F.col("completed"), F.col("order_value"))).cast("decimal(20,2)").alias("total_value"),
    )


def new_vs_returning_conversion(facts: DataFrame) -> DataFrame:
    """Completion of each user's first session (by start, then session_id) vs. the rest.

    Per user, one aggregate keeps the session count, completions and whether the
    first session completed; the two result rows are sums over users.
    """
    started = facts.where(F.col("session_start").isNotNull())
    per_user = started.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("completed").alias("_done"),
        F.min(F.struct("session_start", "session_id", "completed")).alias("_first"),
    )
    totals = per_user.agg(
        F.count(F.lit(1)).alias("_users"),
        F.count_if(F.col("_first.completed")).alias("_first_done"),
        F.sum("_n").alias("_n"),
        F.sum("_done").alias("_done"),
    )
    rows = F.array(
        F.struct(
            F.lit(False).alias("is_returning"),
            F.col("_users").cast("long").alias("sessions"),
            F.col("_first_done").cast("long").alias("completed"),
        ),
        F.struct(
            F.lit(True).alias("is_returning"),
            (F.col("_n") - F.col("_users")).cast("long").alias("sessions"),
            (F.col("_done") - F.col("_first_done")).cast("long").alias("completed"),
        ),
    )
    return (
        totals.where(F.col("_users") > 0)
        .select(F.inline(rows))
        .where(F.col("sessions") > 0)
        .withColumn("completion_rate", ratio("completed", "sessions"))
    )


def _ordering_customers(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("completed") & (F.col("user_id") != F.lit(GUEST_USER)))


def user_cohort_retention(facts: DataFrame) -> DataFrame:
    """Monthly cohorts by first completed order, and how many order again each month after.

    A user's ordering months are a set bounded by the log's span in months, so one
    aggregate per user yields the cohort and every active month.
    """
    month = F.trunc(F.to_date("session_start"), "month")
    per_user = (
        _ordering_customers(facts)
        .where(F.col("session_start").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(month).alias("_months"))
        .select(F.array_min("_months").alias("cohort_month"), "_months")
    )
    active = per_user.select("cohort_month", F.explode("_months").alias("_month")).select(
        "cohort_month",
        F.months_between("_month", "cohort_month").cast("int").alias("month_offset"),
    )
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("users"))
    # counts has at most (months in span)^2 rows; the grid of offsets and the latest
    # active month are computed over that small table.
    everything = Window.partitionBy()
    latest = F.max(F.add_months("cohort_month", F.col("month_offset"))).over(everything)
    cohorts = (
        counts.withColumn("_latest", latest)
        .groupBy("cohort_month")
        .agg(F.max("_latest").alias("_latest"))
        .select(
            "cohort_month",
            F.explode(
                F.sequence(F.lit(0), F.months_between("_latest", "cohort_month").cast("int"))
            ).alias("month_offset"),
        )
    )
    grid = cohorts.join(counts, ["cohort_month", "month_offset"], "left").withColumn(
        "users", F.coalesce("users", F.lit(0)).cast("long")
    )
    size = Window.partitionBy("cohort_month")
    return grid.select(
        "cohort_month",
        "month_offset",
        "users",
        F.max(F.when(F.col("month_offset") == 0, F.col("users"))).over(size).alias("cohort_size"),
    ).withColumn("retention", ratio("users", "cohort_size"))


def repeat_customer_rate(facts: DataFrame) -> DataFrame:
    """Share of a platform's ordering customers (GUEST excluded) who ordered twice or more."""
    per = _ordering_customers(facts).groupBy("platform", "user_id").agg(F.count(F.lit(1)).alias("_orders"))
    return (
        per.groupBy("platform")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
        .withColumn("repeat_rate", ratio("repeat_customers", "customers"))
    )


def abandoned_session_recovery(facts: DataFrame, window_seconds: int = 24 * 3600) -> DataFrame:
    """How many abandoned sessions are followed by an order of the same customer, and on which platform.

    The customer's earliest completed session from the abandoned one's start to window_seconds later
    decides (ties: first session_id). The shared GUEST account takes no part, and sessions without
    an account have no later order. A customer's sessions are compared in slices of window_seconds;
    orders stand in their own slice and the one before, so busy accounts spread over many tasks.
    """
    started = facts.where(F.col("session_start").isNotNull() & ~F.col("user_id").eqNullSafe(F.lit("GUEST"))).select(
        "session_id",
        "user_id",
        "platform",
        "max_step",
        "completed",
        F.col("session_start").cast("timestamp").cast("long").alias("_at"),
    )
    own = F.floor(F.col("_at") / F.lit(window_seconds))
    slices = F.when(F.col("completed"), F.array(own, own - 1)).otherwise(F.array(own))
    # Latest sessions first: the running minimum is the next order, found in one pass over a busy account's slice.
    later = (
        Window.partitionBy("user_id", F.when(F.col("user_id").isNull(), F.col("session_id")), "_slice")
        .orderBy(F.desc("_at"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    following = F.min(F.when(F.col("completed"), F.struct("_at", "session_id", "platform"))).over(later)
    abandoned = (
        started.withColumn("_slice", F.explode(slices))
        .withColumn("_order", following)
        .withColumn("_order", F.when(F.col("_order._at") - F.col("_at") <= window_seconds, F.col("_order")))
        .where(~F.col("completed"))
        .groupBy("platform", F.col("max_step").alias("last_step"), F.col("_order.platform").alias("order_platform"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    total = F.sum("sessions").over(Window.partitionBy("platform", "last_step"))
    return abandoned.withColumn("share", ratio(F.col("sessions"), total))
