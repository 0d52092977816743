"""Estimates over sessions: waiting times with customers who left, weather's own effect, and how far a rate can be trusted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rates import ratio
from funnelkit.functions.timestamps import text_to_ntz
from funnelkit.schemas import DEFAULT_STEPS

DRAWS = 4000  # of a group's sessions, for its range


def next_step_waiting_curve(cleaned: DataFrame, facts: DataFrame, n_steps: int = len(DEFAULT_STEPS)) -> DataFrame:
    """Share of customers still waiting after each number of minutes from a step, per platform (a Kaplan-Meier estimate).

    From the recorded times: a session that reached a later step waited until the next step's first time; one that left
    is watched until its last known event, and counts as at risk only until then. Sessions that lack a time, or whose next step
    was recorded before this one, are left out at that step. Columns: platform, from_step, minutes, at_risk, moved_on, left_funnel, still_waiting.
    """
    minute = (F.unix_timestamp(text_to_ntz(F.col("timestamp_std")).cast("timestamp")) / 60).cast("long")
    known = cleaned.where(F.col("funnel_step_num").isNotNull()).select("session_id", "funnel_step_num", minute.alias("minute"))
    firsts = [F.min(F.when(F.col("funnel_step_num") == k, F.col("minute"))).alias(f"t{k}") for k in range(1, n_steps + 1)]
    times = known.groupBy("session_id").agg(*firsts, F.max("minute").alias("last")).join(facts.select("session_id", "platform", "max_step"), "session_id")
    waits = F.array(
        *[
            F.struct(
                F.lit(k).alias("from_step"),
                (F.col("max_step") > k).alias("moved"),
                (F.when(F.col("max_step") > k, F.col(f"t{k + 1}")).otherwise(F.col("last")) - F.col(f"t{k}")).alias("minutes"),
                (F.col("max_step") >= k).alias("reached"),
            )
            for k in range(1, n_steps)
        ]
    )
    waited = times.select("platform", F.explode(waits).alias("w")).select("platform", "w.*").where("reached and minutes >= 0")
    counts = waited.groupBy("platform", "from_step", "minutes").agg(F.count_if("moved").alias("moved_on"), F.count_if(~F.col("moved")).alias("left_funnel"))
    group = Window.partitionBy("platform", "from_step")
    at_risk = F.sum(F.col("moved_on") + F.col("left_funnel")).over(group.orderBy(F.desc("minutes")))
    staying = 1 - F.col("moved_on") / F.col("at_risk")
    return counts.withColumn("at_risk", at_risk).select(
        "platform", "from_step", "minutes", "at_risk", "moved_on", "left_funnel", F.product(staying).over(group.orderBy("minutes")).alias("still_waiting")
    )


def weather_effect_adjusted(weathered: DataFrame) -> DataFrame:
    """Each condition's difference in completion, as it is and within hours and weekdays (Mantel-Haenszel estimates).

    weathered: session facts with condition; sessions without one are left out. Differences and odds ratios are null when nothing can be compared.
    """
    cell = ["hour", "weekday"]
    sessions = weathered.where(F.col("condition").isNotNull()).withColumns({"hour": F.hour("session_start"), "weekday": F.dayofweek("session_start")})
    counts = sessions.groupBy("condition", *cell).agg(F.count("*").cast("double").alias("n1"), F.count_if("completed").cast("double").alias("c1"))
    whole = Window.partitionBy(*cell)
    counts = counts.withColumns({"n": F.sum("n1").over(whole), "c": F.sum("c1").over(whole)}).withColumns({"n0": F.col("n") - F.col("n1"), "c0": F.col("c") - F.col("c1")})
    sums = counts.groupBy("condition").agg(
        F.sum("n1").alias("sessions"),
        F.sum("c1").alias("completed"),
        F.sum(F.expr("(c1 * n0 - c0 * n1) / n")).alias("gain"),
        F.sum(F.expr("n1 * n0 / n")).alias("weight"),
        F.sum(F.expr("c1 * (n0 - c0) / n")).alias("odds"),
        F.sum(F.expr("c0 * (n1 - c1) / n")).alias("other_odds"),
    )
    everything = Window.partitionBy()  # one row per condition
    others, others_completed = (F.sum(c).over(everything) - F.col(c) for c in ("sessions", "completed"))
    return sums.select(
        "condition",
        F.col("sessions").cast("long").alias("sessions"),
        (ratio("completed", "sessions") - ratio(others_completed, others)).alias("crude_difference"),
        ratio("gain", "weight").alias("adjusted_difference"),
        ratio("odds", "other_odds").alias("adjusted_odds_ratio"),
    )


def completion_confidence_ranges(weathered: DataFrame, draws: int = DRAWS) -> DataFrame:
    """A 95% range for the completion rate of every platform, device, area, condition and hour (a Poisson bootstrap).

    Drawing each session anew a Poisson(1) number of times draws Poisson(completed) completed sessions and Poisson(others) others, so the
    draws are made from a group's two counts. They are seeded by the group and agree between runs.
    """
    values = {"platform": "platform", "device": "device", "area": "area", "condition": "condition", "hour": "cast(hour(session_start) as string)"}
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.expr(value).alias("value")) for name, value in values.items()]))
    counts = (
        weathered.select(groups.alias("group"), "completed")
        .groupBy("group.dimension", "group.value")
        .agg(F.count("*").alias("sessions"), F.count_if("completed").alias("completed"))
        .select("*", ratio("completed", "sessions").alias("completion_rate"), F.xxhash64("dimension", "value").alias("seed"))
    )

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            lower, upper = [], []
            for completed, sessions, rate, seed in zip(groups["completed"], groups["sessions"], groups["completion_rate"], groups["seed"]):
                random = np.random.default_rng(seed % 2**64)
                good, other = random.poisson(completed, draws), random.poisson(sessions - completed, draws)
                drawn = good + other > 0
                low, high = np.quantile(good[drawn] / (good + other)[drawn], [0.025, 0.975]) if drawn.any() else (rate, rate)
                lower.append(min(low, rate))
                upper.append(max(high, rate))
            yield groups.drop(columns="seed").assign(lower=lower, upper=upper)

    schema = "dimension string, value string, sessions long, completed long, completion_rate double, lower double, upper double"
    return counts.mapInPandas(ranges, schema)
