"""Approximate and sampled views of the raw log: daily distinct users, heavy accounts,
and a repeatable sample of whole sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.timestamps import monday_of, with_event_time
from funnelkit.operators.dimensions import broadcast_if_small

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Logarithm of a theta sketch's entries: its standard error is below 1%.
SKETCH_ENTRIES = 14
SHARED_ACCOUNT = "GUEST"


def approx_distinct_users_daily(events: DataFrame, rsd: float = DISTINCT_RSD, on_invalid: str = "error") -> DataFrame:
    """Exact events and approximate distinct user_id per event day (unparsed times left out)."""
    timed = with_event_time(events.select("user_id", "timestamp", "event_type"), on_invalid)
    # Unread rows form a null day, dropped after aggregation through an aggregate flag:
    # a filter on the day would be pushed below the time-reading projections.
    return (
        timed.select(F.to_date("parsed_ts").alias("day"), "user_id")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("user_id", rsd).alias("users"),
            F.max(F.col("day").isNotNull()).alias("_read"),
        )
        .where("_read")
        .drop("_read")
    )


def approx_heavy_users(events: DataFrame, min_share: float = 0.01, report_share: float = 0.0075) -> DataFrame:
    """Accounts holding at least min_share of all rows, with their row counts.

    Candidates come from Spark's frequent-items sketch (a superset of the accounts at or
    above min_share, at most about 1 / min_share of them); their rows are then counted
    exactly, and those at or above report_share of all rows are listed.
    """
    candidates = events.stat.freqItems(["user_id"], support=min_share * 0.5).first()[0]
    candidates = [c for c in candidates if c is not None]
    total = events.count()
    if not candidates or total == 0:
        return events.sparkSession.createDataFrame([], "user_id string, rows_estimate bigint")
    return (
        events.where(F.col("user_id").isin(candidates))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
        .where(F.col("rows_estimate") >= F.lit(report_share * total))
    )


def session_sample_flag(session_id, fraction: float, seed: int) -> F.Column:
    """True for the sessions picked by a seeded hash of session_id, each with probability fraction."""
    bucket = F.pmod(F.xxhash64(session_id, F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return bucket < F.lit(fraction)


def sample_sessions(cleaned: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Every row of each chosen session; choice depends on session_id and seed alone."""
    return cleaned.where(session_sample_flag(F.col("session_id"), fraction, seed))


def daily_customer_sketches(events: DataFrame, fees: DataFrame) -> DataFrame:
    """(day, platform, customers): one theta sketch of the accounts seen per day and platform with fee terms.

    Sketches can be merged for any period and intersected between platforms. The shared guest account is left out,
    as are rows whose time cannot be read.
    """
    known = broadcast_if_small(fees.select("platform").distinct())
    own = events.where(F.col("user_id") != SHARED_ACCOUNT).select("platform", "user_id", "timestamp", "event_type").join(known, "platform", "left_semi")
    days = with_event_time(own).groupBy(F.to_date("parsed_ts").alias("day"), "platform")
    return days.agg(F.theta_sketch_agg("user_id", SKETCH_ENTRIES).alias("customers"))


def shared_customers(daily: DataFrame, fees: DataFrame) -> DataFrame:
    """Customers of every pair of platforms per day, week and month, from daily_customer_sketches alone.

    Columns: grain, period_start, platform_a, platform_b, users_a, users_b, users_both, users_either.
    """
    starts = {"day": F.col("day"), "week": monday_of(F.col("day")), "month": F.trunc("day", "month")}
    period = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), s.alias("period_start")) for g, s in starts.items()]))
    merged = daily.where(F.col("day").isNotNull()).select(period.alias("period"), "platform", "customers").groupBy("period", "platform")
    merged = merged.agg(F.theta_union_agg("customers", SKETCH_ENTRIES).alias("customers"))
    names = fees.select("platform").where(F.col("platform").isNotNull()).distinct()
    # Each platform's sketch takes part in its pairs with all others, on its own side.
    other = F.struct(F.least("platform", "other").alias("platform_a"), F.greatest("platform", "other").alias("platform_b"))
    pairs = merged.join(broadcast_if_small(names.withColumnRenamed("platform", "other")), F.col("platform") != F.col("other")).withColumn("pair", other)
    side = lambda name: F.max(F.when(F.col("platform") == F.col(f"pair.platform_{name}"), F.col("customers")))
    both = pairs.groupBy("period", "pair").agg(side("a").alias("a"), side("b").alias("b"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    either = F.coalesce(F.theta_union("a", "b", F.lit(SKETCH_ENTRIES)), "a", "b")
    return both.select(
        "period.*", "pair.*", count("a").alias("users_a"), count("b").alias("users_b"),
        count(F.theta_intersection("a", "b")).alias("users_both"), count(either).alias("users_either"),
    )
