"""Periods between which a platform's completion rate truly changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-9
PRICE = 3  # of a cut, in units of the noise between neighbouring days times ln(days)


def cut_series(weights: np.ndarray, completed: np.ndarray) -> list[int]:
    """First days of the periods into which a daily series is cut at the lowest cost.

    The cost is the weighted squared distance of the daily rates from their period's rate, plus a price per cut. Costs within TIE are equal; then
    fewer cuts win, then the earlier first differing one. Time grows with the square of the days.
    """
    w, n = np.asarray(weights, float), len(weights)
    y = np.asarray(completed, float) / w
    noise = np.mean((y[1:] - y[:-1]) ** 2 / (1 / w[1:] + 1 / w[:-1])) if n > 1 else 0.0
    price = PRICE * noise * np.log(n)
    sums = np.concatenate([[0], np.cumsum(w)]), np.concatenate([[0], np.cumsum(w * y)]), np.concatenate([[0], np.cumsum(w * y * y)])
    cost, cuts, after = np.zeros(n + 1), np.full(n + 1, -1), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        total, mean, square = (s[start + 1 :] - s[start] for s in sums)
        whole = np.maximum(square - mean**2 / total, 0) + cost[start + 1 :] + price * (cuts[start + 1 :] >= 0)
        best = np.flatnonzero(whole <= whole.min() + TIE)
        best = best[cuts[start + 1 + best] == cuts[start + 1 + best].min()]
        after[start] = start + 1 + best[0]
        cost[start], cuts[start] = whole[best[0]], cuts[after[start]] + 1
    starts = [0] if n else []
    while starts and after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def completion_rate_periods(facts: DataFrame) -> DataFrame:
    """(platform, start_day, end_day, days, sessions, completed, completion_rate, is_lull): one row per period of each platform.

    A lull is a period whose completion rate is below the platform's own over all its days. One task takes one
    platform's days, which are few however many sessions there are.
    """
    daily = facts.where(F.col("session_start").isNotNull()).groupBy("platform", F.to_date("session_start").alias("day"))
    daily = daily.agg(F.count("*").alias("sessions"), F.count_if("completed").alias("completed"))

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day").reset_index(drop=True)
        starts = cut_series(days["sessions"].to_numpy(), days["completed"].to_numpy())
        number = np.searchsorted(starts, np.arange(len(days)), "right")
        out = days.groupby(number).agg(
            start_day=("day", "first"), end_day=("day", "last"), days=("day", "size"), sessions=("sessions", "sum"), completed=("completed", "sum")
        )
        out["completion_rate"] = out["completed"] / out["sessions"]
        out["is_lull"] = out["completed"] * days["sessions"].sum() < days["completed"].sum() * out["sessions"]
        out.insert(0, "platform", days["platform"].iloc[0])
        return out

    schema = "platform string, start_day date, end_day date, days long, sessions long, completed long, completion_rate double, is_lull boolean"
    return daily.groupBy("platform").applyInPandas(periods, schema)
