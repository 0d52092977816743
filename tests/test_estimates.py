"""Reports over sessions against hand-worked values and plain versions; rows are made up unless read from the test tables."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.operators import cleaning, estimates, periods
from funnelkit.operators.customers import abandoned_session_recovery
from funnelkit.plans import behaviour


def test_waiting_curve_with_ties_and_leavers(spark):
    # From step 1: waits of 5, 5 and 20 minutes, one customer watched for 5 minutes and one for 9; one without a time.
    sessions = {"a": (1, 5, 2), "b": (1, 5, 2), "c": (1, 20, 2), "d": (1, 5, 1), "e": (1, 9, 1), "f": (1, None, 2)}
    at = lambda m: None if m is None else f"2026-01-05 10:{m:02d}"
    rows = [(s, 1, at(0)) for s in sessions] + [(s, furthest, at(wait)) for s, (_, wait, furthest) in sessions.items()]
    cleaned = spark.createDataFrame(rows, "session_id string, funnel_step_num int, timestamp_std string")
    facts = spark.createDataFrame([(s, None, v[2]) for s, v in sessions.items()], "session_id string, platform string, max_step int")
    found = {r["minutes"]: tuple(r)[3:] for r in estimates.next_step_waiting_curve(cleaned, facts).where("from_step = 1").collect()}
    assert found == {5: (5, 2, 1, 0.6), 9: (2, 0, 1, 0.6), 20: (1, 1, 0, 0.0)}


def test_weather_without_an_effect_of_its_own(spark):
    # Sunday completes 3 of 4, Monday 1 of 4, whatever the weather; rain falls mostly on Monday.
    rows = []
    for day, share, counts in ((4, 3, {"Rain": 1, "Sunny": 5}), (5, 1, {"Rain": 6, "Sunny": 2})):
        for condition, blocks in counts.items():
            rows += [(condition, dt.datetime(2026, 1, day, 10), i < share) for _ in range(blocks) for i in range(4)]
    rows.append(("Fog", dt.datetime(2026, 1, 6, 3), True))
    found = estimates.weather_effect_adjusted(spark.createDataFrame(rows, "condition string, session_start timestamp_ntz, completed boolean"))
    found = {r["condition"]: tuple(r)[1:] for r in found.collect()}
    assert found["Rain"][1] < -0.2 and abs(found["Rain"][2]) < 1e-12 and math.isclose(found["Rain"][3], 1)
    assert found["Fog"][0] == 1 and found["Fog"][2:] == (None, None)


def test_ranges_hold_the_rate(spark, sf_small):
    for r in behaviour.completion_confidence_ranges(spark, sf_small).collect():
        n, c, rate = r["sessions"], r["completed"], r["completion_rate"]
        s = math.sqrt(rate * (1 - rate) / n)
        assert 0 <= r["lower"] <= rate <= r["upper"] <= 1 and (0 < c < n or r["lower"] == r["upper"] == rate)
        if min(c, n - c) >= 50:
            assert abs(r["lower"] - rate + 1.96 * s) <= 0.5 * s and abs(r["upper"] - rate - 1.96 * s) <= 0.5 * s


def cheapest(weights, completed):
    """The plain version: every way to cut the series."""
    w, y, n = np.array(weights, float), np.array(completed) / np.array(weights), len(weights)
    price = 3 * np.mean([(b - a) ** 2 / (1 / u + 1 / v) for a, b, u, v in zip(y, y[1:], w, w[1:])]) * math.log(n)
    options = []
    for size in range(n):
        for cuts in itertools.combinations(range(1, n), size):
            parts = [slice(a, b) for a, b in zip((0, *cuts), (*cuts, n))]
            cost = sum((w[p] * (y[p] - (w[p] * y[p]).sum() / w[p].sum()) ** 2).sum() for p in parts) + price * size
            options.append((round(cost, 9), size, cuts))
    return [0, *min(options)[2]]


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(1)
    for n in range(2, 11):
        weights = random.integers(5, 60, n)
        completed = random.binomial(weights, np.where(np.arange(n) < n // 2, 0.7, 0.2))
        assert periods.cut_series(weights, completed) == cheapest(weights, completed)
    weights = random.integers(180, 220, 120)
    planted = np.where((np.arange(120) >= 50) & (np.arange(120) < 80), 0.2, 0.4)
    found = periods.cut_series(weights, random.binomial(weights, planted))
    assert len(found) == 3 and abs(found[1] - 50) <= 1 and abs(found[2] - 80) <= 1
    assert periods.cut_series([10] * 50, [4] * 50) == [0] and periods.cut_series([3], [1]) == [0]


def test_shared_customers_are_near_the_exact_numbers(spark, sf_small):
    log = cleaning.standardize_timestamps(spark.read.parquet(f"{sf_small}/order_events.parquet").where("user_id <> 'GUEST'"))
    exact = defaultdict(set)
    for user, platform, day in log.select("user_id", "platform", F.to_date("parsed_ts")).distinct().collect():
        if day:
            for period in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
                exact[(*period, platform)].add(user)
    found = behaviour.shared_customers_by_period(spark, sf_small).collect()
    assert len(found) == len({k[:2] for k in exact if k[2] in ("FeastGo", "QuickPlate")})
    for r in found:
        a, b = (exact.get((r["grain"], r["period_start"], r[f"platform_{x}"]), set()) for x in "ab")
        for name, users, of in (("users_a", a, a), ("users_b", b, b), ("users_both", a & b, a | b), ("users_either", a | b, a | b)):
            assert abs(r[name] - len(users)) <= max(2, 0.05 * len(of))


def test_the_next_order_of_a_customer_decides(spark):
    at = lambda h, m=0: dt.datetime(2026, 1, 5) + dt.timedelta(hours=h, minutes=m)
    rows = [
        ("a", "U1", "X", at(0), 3, False), ("b", "U1", "Y", at(24), 5, True), ("c", "U1", "X", at(30), 5, True), ("d", "U1", "X", at(5, 59), 2, False),
        ("e", "U2", "X", at(0), 3, False), ("f", "U2", "X", at(24, 1), 5, True), ("g", "U3", "X", at(1), 3, False), ("h", "U3", "Z", at(1), 5, True),
        ("i", "GUEST", "X", at(1), 3, False), ("j", "GUEST", "X", at(2), 5, True), ("k", "U4", "X", None, 3, False),
    ]
    facts = spark.createDataFrame(rows, "session_id string, user_id string, platform string, session_start timestamp_ntz, max_step int, completed boolean")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in abandoned_session_recovery(facts).select("platform", "last_step", "order_platform", "sessions", "share").collect()}
    assert found == {("X", 3, "Y"): (1, 1 / 3), ("X", 3, None): (1, 1 / 3), ("X", 3, "Z"): (1, 1 / 3), ("X", 2, "Y"): (1, 1.0)}
