"""Forecasts of the orders that each platform will bring, hour by hour."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.dimensions import broadcast_if_small, weather_by_date

HISTORY_DAYS = 364  # before the forecast that are learned from
HALF_LIFE = 56  # days after which an hour counts half as much
SHRINKAGE = 4.0  # orders' worth of evidence that an effect must outweigh


def _one_hot(values: pd.Series) -> np.ndarray:
    return pd.get_dummies(values, dtype=float).to_numpy()


def _effects(hours: pd.DataFrame, known: np.ndarray) -> np.ndarray:
    """One row per hour: the hour of the day, the weekday, both together, and the day's weather (all zero where unknown)."""
    weekday = pd.to_datetime(hours["day"]).dt.dayofweek
    warmth = hours["temperature_c"].astype(float)
    seen = warmth[known]
    spread = seen.std(ddof=0)
    if spread > 0:  # warmer or colder days than any learned from count as the warmest or coldest
        warmth = (warmth.clip(seen.min(), seen.max()) - seen.mean()) / spread
    else:
        warmth = warmth * 0
    warmth = warmth.fillna(0).to_numpy()[:, None]
    return np.hstack([_one_hot(hours["hour"]), _one_hot(weekday), _one_hot(weekday * 24 + hours["hour"]), _one_hot(hours["condition"]), warmth, warmth**2])


def expected_counts(effects: np.ndarray, counts: np.ndarray, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Expected counts for the wanted rows, from a Poisson regression whose effects are shrunk towards none."""
    if not counts.any():
        return np.zeros(len(wanted))
    x = np.hstack([np.ones((len(effects), 1)), effects])
    penalty = np.diag([0.0] + [SHRINKAGE] * effects.shape[1])
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(np.average(counts, weights=weights))
    for _ in range(50):
        mean = np.exp(np.clip(x @ beta, -20, 20))
        step = np.linalg.solve((x.T * (weights * mean)) @ x + penalty, x.T @ (weights * (counts - mean)) - penalty @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return np.exp(np.clip(beta[0] + wanted @ beta[1:], -20, 20))


def forecast_hourly_orders(facts: DataFrame, weather: DataFrame, fees: DataFrame, start: dt.date, days: int) -> DataFrame:
    """(platform, day, hour, expected_orders): the orders to expect in each hour of the days from start on.

    facts: session_facts. An order is a completed session with a start time, on a platform with fee terms. Only sessions begun before start are
    learned from, of the last HISTORY_DAYS days; weather also covers the forecast days, and days without it count as average. A platform without
    orders is expected to have none. Sessions are counted by hour first, so the task that fits a platform takes a year of hours at most.
    """
    platforms = fees.select("platform").where("platform is not null").distinct()
    first = start - dt.timedelta(days=HISTORY_DAYS)
    orders = (
        facts.where(F.col("completed") & (F.col("session_start") >= F.lit(first)) & (F.col("session_start") < F.lit(start)))
        .groupBy("platform", F.to_date("session_start").alias("day"), F.hour("session_start").alias("hour"))
        .agg(F.count("*").alias("orders"))
    )
    calendar = platforms.select(
        "platform", F.explode(F.sequence(F.lit(first), F.lit(start + dt.timedelta(days=days - 1)))).alias("day")
    ).select("platform", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    daily = broadcast_if_small(weather_by_date(weather).select(F.col("date").alias("day"), "condition", F.col("temperature_c").cast("double")))
    hours = calendar.join(orders, ["platform", "day", "hour"], "left").join(daily, "day", "left")

    def forecast(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values(["day", "hour"], ignore_index=True)
        ahead = (hours["day"] >= start).to_numpy()
        opened = hours["day"].where(hours["orders"].notna()).dropna().min()
        known = ~ahead & (hours["day"] >= opened).to_numpy() if isinstance(opened, dt.date) else np.zeros(len(hours), bool)
        out = hours.loc[ahead, ["platform", "day", "hour"]]
        if not known.any():
            return out.assign(expected_orders=0.0)
        effects = _effects(hours, known)
        age = (pd.Timestamp(start) - pd.to_datetime(hours["day"][known])).dt.days.to_numpy()
        counts = hours["orders"][known].fillna(0).to_numpy(float)
        return out.assign(expected_orders=expected_counts(effects[known], counts, 0.5 ** (age / HALF_LIFE), effects[ahead]))

    return hours.groupBy("platform").applyInPandas(forecast, "platform string, day date, hour int, expected_orders double")
