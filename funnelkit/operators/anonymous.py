"""Funnel counts for the public: fine groups where enough customers share them, coarser ones elsewhere."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.schemas import DEFAULT_STEPS

ATTRIBUTES = ("platform", "device", "area")

# From fine to coarse: the period that sessions are grouped by, and the attributes kept beside it.
LEVELS = (
    ("day", ("platform", "device", "area")),
    ("week", ("platform", "device", "area")),
    ("week", ("platform", "device")),
    ("month", ("platform", "device")),
    ("month", ("platform",)),
)


def anonymous_groups(facts: DataFrame, min_customers: int, keep: Callable[[DataFrame, str], DataFrame]) -> Iterator[DataFrame]:
    """Yields the published groups of each level, then the number of withheld sessions (one row, withheld_sessions).

    facts: session_facts; sessions without a start take no part. A group is published when at least min_customers different accounts share it, an
    unnamed account being one of them. Its sessions are done with; only those of the other groups are grouped again on the next level, so no
    session counts twice. Text is compared exactly, and null is a value of its own.

    keep(df, name) stores a table and reads it back. Sessions are first summed up per day, attributes and account. What a level leaves over is
    stored for the next: fewer than min_customers accounts for each of its small groups, however large the published ones are.
    """
    reached = [f"reached_{k}" for k in range(2, len(DEFAULT_STEPS) + 1)]
    sums = [F.sum(c).alias(c) for c in ("sessions", *reached)]
    left = keep(
        facts.where("session_start is not null")
        .groupBy(F.to_date("session_start").alias("day"), *ATTRIBUTES, "user_id")
        .agg(F.count("*").alias("sessions"), *[F.count_if(F.col("max_step") >= k).alias(f"reached_{k}") for k in range(2, len(DEFAULT_STEPS) + 1)]),
        "anonymous_left_0",
    )
    for level, (period, attributes) in enumerate(LEVELS, 1):
        dated = left.withColumn("period_start", F.trunc("day", period).cast("date") if period != "day" else F.col("day"))
        per_account = dated.groupBy("period_start", *attributes, "user_id").agg(*sums)
        groups = keep(per_account.groupBy("period_start", *attributes).agg(F.count("*").alias("_customers"), *sums), f"anonymous_groups_{level}")
        shared = F.col("_customers") >= min_customers
        yield groups.where(shared).select(
            F.lit(level).alias("level"),
            "period_start",
            *[F.col(a) if a in attributes else F.lit(None).cast("string").alias(a) for a in ATTRIBUTES],
            "sessions",
            *reached,
        )
        small = groups.where(~shared).select([F.col(c).alias(f"_{c}") for c in ("period_start", *attributes)])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("period_start", *attributes)]
        left = keep(dated.join(small, same, "left_semi").select(left.columns), f"anonymous_left_{level}")
    yield left.agg(F.coalesce(F.sum("sessions"), F.lit(0)).alias("withheld_sessions"))
