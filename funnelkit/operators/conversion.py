"""Stage-to-stage conversion and full-funnel completion of cleaned sessions.

Definitions shared by every report here:

- The unit is the session. Cleaned sessions have no gaps in their known steps, so
  reached(k), the number of sessions that reached step k, is the number with
  max_step >= k.
- Transition rows: (from_step, to_step, sessions_from, sessions_to, conversion_rate)
  for every consecutive pair of steps, emitted even when nobody reached them;
  conversion_rate = reached(k+1) / reached(k), null when reached(k) is 0.
- Completion rows: (sessions, completed, completion_rate).
- A null group key is a group of its own; text keys are compared exactly.

All reports are single aggregations over session facts (one small partial row per
group and map task), so their cost is one scan of the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rates import ratio
from funnelkit.functions.timestamps import iso_day_of_week, monday_of
from funnelkit.schemas import DEFAULT_STEPS

# Default peak service hours: 11:00-13:59 and 17:00-20:59.
PEAK_HOURS = (11, 12, 13, 17, 18, 19, 20)
# Default temperature band edges, in degrees Celsius.
TEMPERATURE_EDGES = (5, 10, 15)


def transition_rows(
    sessions: DataFrame,
    by: Sequence[str | Column] = (),
    n_steps: int = len(DEFAULT_STEPS),
    first_step: int = 1,
) -> DataFrame:
    """Transition rows per group: one aggregate of reach counts, unpivoted to rows."""
    keys = [F.col(k) if isinstance(k, str) else k for k in by]
    reached = [
        F.count_if(F.col("max_step") >= F.lit(k)).alias(f"_reached_{k}") for k in range(first_step, n_steps + 1)
    ]
    counts = sessions.groupBy(*keys).agg(*reached)
    key_names = counts.columns[: len(keys)]
    # The group keys travel inside each generated struct, so the generator is the only
    # output of its projection (a pass-through column beside it trips set operations).
    pairs = F.array(
        *[
            F.struct(
                *[F.col(k) for k in key_names],
                F.lit(k).alias("from_step"),
                F.lit(k + 1).alias("to_step"),
                F.col(f"_reached_{k}").alias("sessions_from"),
                F.col(f"_reached_{k + 1}").alias("sessions_to"),
            )
            for k in range(first_step, n_steps)
        ]
    )
    return counts.select(F.inline(pairs)).withColumn("conversion_rate", ratio("sessions_to", "sessions_from"))


def completion_rows(sessions: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Completion rows per group."""
    keys = [F.col(k) if isinstance(k, str) else k for k in by]
    return (
        sessions.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("completed")).alias("completed"))
        .withColumn("completion_rate", ratio("completed", "sessions"))
    )


def funnel_conversion(sessions: DataFrame, n_steps: int = len(DEFAULT_STEPS)) -> DataFrame:
    return transition_rows(sessions, (), n_steps)


def conversion_by(sessions: DataFrame, *keys: str, n_steps: int = len(DEFAULT_STEPS)) -> DataFrame:
    """Transition rows per value of the given session columns (platform, device, area...)."""
    return transition_rows(sessions, keys, n_steps)


def dropoff_by_platform(sessions: DataFrame, n_steps: int = len(DEFAULT_STEPS)) -> DataFrame:
    """Transition rows per platform with drop-off and its rank (1 = highest drop-off rate)."""
    rows = transition_rows(sessions, ["platform"], n_steps)
    rank = Window.partitionBy("platform").orderBy(F.col("dropoff_rate").desc_nulls_last(), F.col("from_step"))
    return (
        rows.withColumn("dropped", F.col("sessions_from") - F.col("sessions_to"))
        .withColumn("dropoff_rate", ratio("dropped", "sessions_from"))
        .withColumn("dropoff_rank", F.row_number().over(rank).cast("int"))
    )


def platform_device_dropoff(sessions: DataFrame, n_steps: int = len(DEFAULT_STEPS)) -> DataFrame:
    """Drop-off of every platform and device pair, beside the platform's and the device's own.

    A pair that loses more than both points to that app on that device; one that follows its
    platform, or its device, points there.
    """
    rows = transition_rows(sessions, ["platform", "device"], n_steps).withColumn("dropped", F.col("sessions_from") - F.col("sessions_to"))

    def rate_of_all(column: str) -> Column:
        over = Window.partitionBy(column, "from_step")
        return ratio(F.sum("dropped").over(over), F.sum("sessions_from").over(over))

    return rows.select(
        "platform",
        "device",
        "from_step",
        "to_step",
        "sessions_from",
        "sessions_to",
        "dropped",
        ratio("dropped", "sessions_from").alias("dropoff_rate"),
        rate_of_all("platform").alias("platform_dropoff_rate"),
        rate_of_all("device").alias("device_dropoff_rate"),
    )


def hour_of_start() -> Column:
    return F.hour("session_start")


def conversion_hourly(sessions: DataFrame) -> DataFrame:
    return completion_rows(sessions, [hour_of_start().alias("hour")])


def conversion_peak_vs_offpeak(sessions: DataFrame, peak_hours: Sequence[int] = PEAK_HOURS) -> DataFrame:
    is_peak = F.when(F.col("session_start").isNotNull(), hour_of_start().isin(*peak_hours))
    return completion_rows(sessions, [is_peak.alias("is_peak")])


def conversion_weekly(sessions: DataFrame) -> DataFrame:
    return completion_rows(sessions, [monday_of(F.to_date("session_start")).alias("week_start")])


def conversion_quarterly(sessions: DataFrame) -> DataFrame:
    return completion_rows(
        sessions, [F.year("session_start").alias("year"), F.quarter("session_start").alias("quarter")]
    )


def conversion_by_day_of_week(sessions: DataFrame) -> DataFrame:
    return completion_rows(sessions, [iso_day_of_week(F.to_date("session_start")).alias("day_of_week")])


def weekday_hour_completion(sessions: DataFrame) -> DataFrame:
    """Completion per (day_of_week, hour) cell, with the cell's share of all sessions."""
    started = sessions.where(F.col("session_start").isNotNull())
    cells = completion_rows(
        started,
        [iso_day_of_week(F.to_date("session_start")).alias("day_of_week"), hour_of_start().alias("hour")],
    )
    # At most 7 x 24 cells: the total is a window over that tiny result.
    total = F.sum("sessions").over(Window.partitionBy())
    return cells.withColumn("share", ratio(F.col("sessions"), total))


def temperature_band(temperature: Column, edges: Sequence[float] = TEMPERATURE_EDGES) -> Column:
    """below_<e0>, <e0>_to_<e1>, ..., <eN>_plus; null for a null temperature."""
    def label(x: float) -> str:
        return str(int(x)) if float(x).is_integer() else str(x)

    expr = F.when(temperature.isNull(), F.lit(None).cast("string"))
    expr = expr.when(temperature < F.lit(edges[0]), F.lit(f"below_{label(edges[0])}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(temperature < F.lit(hi), F.lit(f"{label(lo)}_to_{label(hi)}"))
    return expr.otherwise(F.lit(f"{label(edges[-1])}_plus"))


def conversion_by_temperature_band(
    enriched: DataFrame, edges: Sequence[float] = TEMPERATURE_EDGES
) -> DataFrame:
    return completion_rows(enriched, [temperature_band(F.col("temperature_c"), edges).alias("band")])


def completion_lulls(hourly: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Hours with at least min_sessions sessions and a completion rate below the overall rate.

    hourly is the output of conversion_hourly: at most 25 rows, so the overall rate is
    a window over that tiny table.
    """
    hours = hourly.where(F.col("hour").isNotNull())
    everything = Window.partitionBy()
    overall = ratio(F.sum("completed").over(everything), F.sum("sessions").over(everything))
    return (
        hours.withColumn("overall_rate", overall)
        .where((F.col("sessions") >= F.lit(min_sessions)) & (F.col("completion_rate") < F.col("overall_rate")))
        .select(
            "hour",
            "sessions",
            "completed",
            "completion_rate",
            "overall_rate",
            (F.col("overall_rate") - F.col("completion_rate")).alias("gap"),
        )
    )


def conversion_cube(enriched: DataFrame) -> DataFrame:
    """Completion for every subset of (platform, device, condition), with grouping_id."""
    return (
        enriched.cube("platform", "device", "condition")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("completed")).alias("completed"),
        )
        .withColumn("completion_rate", ratio("completed", "sessions"))
    )


def step_reach_by_month(sessions: DataFrame, n_steps: int = len(DEFAULT_STEPS)) -> DataFrame:
    """Sessions reaching each step per calendar month, and the share of the month's starters."""
    month = F.trunc(F.to_date("session_start"), "month").alias("month")
    reached = [F.count_if(F.col("max_step") >= F.lit(k)).alias(f"_r{k}") for k in range(1, n_steps + 1)]
    counts = sessions.groupBy(month).agg(*reached)
    rows = F.array(
        *[
            F.struct(
                F.col("month"),
                F.lit(k).alias("step"),
                F.col(f"_r{k}").alias("sessions_reached"),
                F.col("_r1").alias("_starters"),
            )
            for k in range(1, n_steps + 1)
        ]
    )
    return counts.select(F.inline(rows)).select(
        "month", "step", "sessions_reached", ratio("sessions_reached", "_starters").alias("reach_rate")
    )


def platform_weekly_conversion(sessions: DataFrame) -> DataFrame:
    return completion_rows(
        sessions, ["platform", monday_of(F.to_date("session_start")).alias("week_start")]
    )


def platform_share_daily(sessions: DataFrame) -> DataFrame:
    """Each platform's share of a day's sessions and orders."""
    started = sessions.where(F.col("session_start").isNotNull())
    per = started.groupBy(F.to_date("session_start").alias("day"), "platform").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("completed")).alias("orders")
    )
    # The per-(day, platform) table is small; a window over each day gives the totals.
    day = Window.partitionBy("day")
    return per.select(
        "day",
        "platform",
        "sessions",
        "orders",
        ratio(F.col("sessions"), F.sum("sessions").over(day)).alias("session_share"),
        ratio(F.col("orders"), F.sum("orders").over(day)).alias("order_share"),
    )


def weekly_completion_drivers(
    enriched: DataFrame, dimensions: Sequence[str] = ("platform", "device", "area", "condition")
) -> DataFrame:
    """Splits each week's change in completion rate into changed shares and changed rates.

    Per value of each dimension, mix_effect is what its changed share of sessions contributed and
    rate_effect what its changed completion rate did; within a week and dimension they add up to the
    whole change. Only weeks whose preceding calendar week has sessions are compared.
    """
    week = monday_of(F.to_date("session_start"))
    values = F.array(
        *[F.struct(week.alias("_week"), "completed", F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]
    )
    weekly = (
        enriched.where(F.col("session_start").isNotNull())
        .select(F.inline(values))
        .groupBy("_week", "dimension", "value")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("completed").alias("_done"))
    )
    # Each week's counts serve as that week's own and as the next week's "before".
    roles = F.array(
        F.struct(F.col("_week").alias("week_start"), F.lit(True).alias("_after"), "dimension", "value", "_n", "_done"),
        F.struct(F.date_add("_week", 7).alias("week_start"), F.lit(False).alias("_after"), "dimension", "value", "_n", "_done"),
    )

    def total(column: str, after: bool) -> Column:
        return F.sum(F.when(F.col("_after") == F.lit(after), F.col(column)).otherwise(0))

    counts = (
        weekly.select(F.inline(roles))
        .groupBy("week_start", "dimension", "value")
        .agg(
            total("_n", False).alias("_n0"),
            total("_n", True).alias("_n1"),
            total("_done", False).alias("_done0"),
            total("_done", True).alias("_done1"),
        )
    )
    whole = Window.partitionBy("week_start", "dimension")
    for c in ("_n0", "_n1", "_done0", "_done1"):
        counts = counts.withColumn(f"_all{c}", F.sum(c).over(whole))
    before, after = ratio("_done0", "_n0"), ratio("_done1", "_n1")
    rated = counts.where((F.col("_all_n0") > 0) & (F.col("_all_n1") > 0)).select(
        "week_start",
        "dimension",
        "value",
        ratio("_n0", "_all_n0").alias("share_before"),
        ratio("_n1", "_all_n1").alias("share_after"),
        F.coalesce(before, after).alias("rate_before"),
        F.coalesce(after, before).alias("rate_after"),
        ((ratio("_all_done0", "_all_n0") + ratio("_all_done1", "_all_n1")) / 2).alias("_overall"),
    )
    mix = (F.col("share_after") - F.col("share_before")) * (
        (F.col("rate_before") + F.col("rate_after")) / 2 - F.col("_overall")
    )
    rate = (F.col("share_before") + F.col("share_after")) / 2 * (F.col("rate_after") - F.col("rate_before"))
    return rated.withColumn("mix_effect", mix).withColumn("rate_effect", rate).drop("_overall")
