"""The order forecast and the anonymous funnel; rows are made up unless read from the test tables."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from funnelkit.operators import anonymous, forecast
from funnelkit.plans import behaviour, publishing
from funnelkit.plans.inputs import stored

FACTS = "session_id string, user_id string, platform string, device string, area string, session_start timestamp_ntz, max_step int, completed boolean"
START = dt.date(2026, 6, 1)


def squared_errors(expected, facts):
    """Mean squared error of a forecast, and of repeating the last seven days."""
    orders = defaultdict(int)
    for r in facts:
        if r["completed"] and r["session_start"]:
            orders[r["platform"], r["session_start"].date(), r["session_start"].hour] += 1
    ours, repeated = [], []
    for p, day, hour, value in expected:
        actual = orders[p, day, hour]
        ours.append((value - actual) ** 2)
        repeated.append((orders[p, START - dt.timedelta(days=7 - (day - START).days % 7), hour] - actual) ** 2)
    return np.mean(ours), np.mean(repeated)


def test_forecast_beats_last_week(spark, odd_dir):
    expected = behaviour.forecast_hourly_orders(spark, odd_dir).collect()
    assert len({tuple(r)[:3] for r in expected}) == len(expected) == 2 * 30 * 24
    assert all(r["expected_orders"] >= 0 for r in expected)
    ours, repeated = squared_errors(expected, behaviour.Inputs(spark, odd_dir).facts.collect())
    assert ours <= 0.75 * repeated


def test_forecast_learns_weekdays_and_rain_but_nothing_from_later(spark):
    # Five orders at noon, ten on Saturdays, none in the rain; from the start on, everything is different.
    rows, weather = [], []
    for n in range(-84, 14):
        day = START + dt.timedelta(days=n)
        weather.append((day, "Rain" if n % 5 == 0 else "Sunny", None))
        count = 50 if n >= 0 else 0 if n % 5 == 0 else 10 if day.weekday() == 5 else 5
        rows += [(f"{n}-{i}", "U1", "A", None, None, dt.datetime.combine(day, dt.time(12, 5)), 5, True) for i in range(count)]
    rows += [("x", "U1", "Z", None, None, dt.datetime(2026, 5, 1), 5, True), ("y", "U1", "A", None, None, None, 5, True)]
    fees = spark.createDataFrame([("A",), ("B",), ("A",), (None,)], "platform string")
    made = spark.createDataFrame(weather, "date date, condition string, temperature_c double")
    found = forecast.forecast_hourly_orders(spark.createDataFrame(rows, FACTS), made, fees, START, 14).collect()
    assert len(found) == 2 * 14 * 24 and all(r["expected_orders"] == 0 for r in found if r["platform"] == "B")
    noon = {(r["day"] - START).days: r["expected_orders"] for r in found if r["platform"] == "A" and r["hour"] == 12}
    assert abs(noon[1] - 5) < 1 and abs(noon[12] - 10) < 2 and noon[10] < 1.5
    assert all(r["expected_orders"] < 0.5 for r in found if r["hour"] != 12)
    empty = forecast.forecast_hourly_orders(spark.createDataFrame([], FACTS), made.limit(0), fees, START, 1).collect()
    assert len(empty) == 48 and {r["expected_orders"] for r in empty} == {0.0}


def test_counts_of_a_single_effect():
    # Without shrinkage the expected count is the mean; with it, it lies between the group's mean and the overall one.
    effects = np.array([[1.0], [1.0], [0.0], [0.0]])
    both = forecast.expected_counts(effects, np.array([8.0, 12.0, 2.0, 2.0]), np.ones(4), np.array([[1.0], [0.0]]))
    assert 6 < both[0] < 10 and 2 < both[1] < 6 and math.isclose(2 * both.sum(), 24, rel_tol=1e-6)


def test_small_groups_move_up_until_enough_customers_share_them(spark):
    day = dt.datetime(2026, 1, 31, 10)  # a Saturday; its week's Sunday lies in February
    session = lambda user, area, device="ios", n=0, step=3, platform="A": (
        f"{user}{area}{n}", user, platform, device, area, day + dt.timedelta(days=n), step, step == 5)
    rows = [session(f"u{i}", "north", step=i + 1) for i in range(5)]  # level 1
    rows += [session("GUEST", "south", n=0) for _ in range(9)] + [session(f"v{i}", "south", n=i % 2) for i in range(3)] + [session(None, "south")]  # level 2
    rows += [session(f"w{i}", None if i < 2 else f"area {i}") for i in range(5)]  # level 3
    rows += [session(f"x{i}", "north", None, n=-7 * (i % 2)) for i in range(5)]  # level 4
    rows += [session(f"y{i}", "north", f"device {i}") for i in range(5)]  # level 5
    rows += [session(f"z{i % 4}", "north", platform=None) for i in range(8)]  # four customers: withheld
    rows.append(("t", "u9", "A", "ios", "north", None, 5, True))
    *levels, withheld = anonymous.anonymous_groups(spark.createDataFrame(rows, FACTS), 5, stored)
    found = [tuple(r) for groups in levels for r in groups.collect()]
    saturday, monday, month = dt.date(2026, 1, 31), dt.date(2026, 1, 26), dt.date(2026, 1, 1)
    assert found == [
        (1, saturday, "A", "ios", "north", 5, 4, 3, 2, 1),
        (2, monday, "A", "ios", "south", 13, 13, 13, 0, 0),
        (3, monday, "A", "ios", None, 5, 5, 5, 0, 0),
        (4, month, "A", None, None, 5, 5, 5, 0, 0),
        (5, month, "A", None, None, 5, 5, 5, 0, 0),
    ]
    assert withheld.collect()[0][0] == 8


def test_every_session_is_published_once_or_withheld(spark, sf_small):
    published = publishing.publish_anonymous_funnel(spark, sf_small).groupBy().sum("sessions").collect()[0][0]
    withheld = spark.table("anonymous_funnel_withheld").collect()[0][0]
    assert published + withheld == publishing.Inputs(spark, sf_small).facts.where("session_start is not null").count()
