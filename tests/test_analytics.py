"""Analytics on small hand-built sessions, checked against brute-force Python."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.operators import conversion, customers, paths, sketches
from funnelkit.operators.sessions import SESSION_FACT_COLUMNS

FACT_SCHEMA = (
    "session_id string, user_id string, platform string, device string, area string, "
    "session_start timestamp_ntz, max_step int, completed boolean"
)


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _t(day, hour=12):
    return dt.datetime(2026, 1, day, hour, 0)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        ("a", "U1", "QuickPlate", "ios", "North", _t(5, 12), 5, True),
        ("b", "U1", "QuickPlate", "ios", "North", _t(6, 18), 3, False),
        ("c", "U2", "FeastGo", "web", None, _t(6, 9), 1, False),
        ("d", "GUEST", "FeastGo", None, "South", _t(12, 12), 5, True),
        ("e", "GUEST", " QuickPlate", "web", "South", None, 2, False),
        ("f", "U3", None, "android", "North", _t(13, 23), 4, False),
    ]
    return _facts(spark, rows)


def test_transition_rows_brute_force(facts):
    got = {r.from_step: r for r in conversion.funnel_conversion(facts).collect()}
    steps = [r.max_step for r in facts.collect()]
    for k in range(1, 5):
        reached, nxt = sum(s >= k for s in steps), sum(s >= k + 1 for s in steps)
        assert (got[k].sessions_from, got[k].sessions_to) == (reached, nxt)
        assert got[k].conversion_rate == (nxt / reached if reached else None)


def test_transitions_emit_unreached_steps(spark):
    only_views = _facts(spark, [("x", "U", "P", "d", "a", _t(5), 1, False)])
    rows = conversion.funnel_conversion(only_views).orderBy("from_step").collect()
    assert [r.sessions_from for r in rows] == [1, 0, 0, 0]
    assert rows[1].conversion_rate is None


def test_dropoff_rank_puts_nulls_last(facts):
    rows = conversion.dropoff_by_platform(facts).where(F.col("platform") == "FeastGo").orderBy("dropoff_rank").collect()
    rates = [r.dropoff_rate for r in rows]
    known = [x for x in rates if x is not None]
    assert known == sorted(known, reverse=True) and rates[len(known):] == [None] * (4 - len(known))
    assert sum(r.sessions_from for r in conversion.dropoff_by_platform(facts).where("from_step = 1").collect()) == 6


def test_completion_by_time(facts):
    hourly = {r.hour: (r.sessions, r.completed) for r in conversion.conversion_hourly(facts).collect()}
    assert hourly == {12: (2, 2), 18: (1, 0), 9: (1, 0), 23: (1, 0), None: (1, 0)}
    peak = {r.is_peak: r.sessions for r in conversion.conversion_peak_vs_offpeak(facts).collect()}
    assert peak == {True: 3, False: 2, None: 1}
    weeks = {r.week_start: r.sessions for r in conversion.conversion_weekly(facts).collect()}
    assert weeks == {dt.date(2026, 1, 5): 3, dt.date(2026, 1, 12): 2, None: 1}
    dow = {r.day_of_week: r.sessions for r in conversion.conversion_by_day_of_week(facts).collect()}
    assert dow == {1: 2, 2: 3, None: 1}


def test_completion_lulls(spark):
    hourly = spark.createDataFrame(
        [(9, 20, 2, 0.1), (12, 20, 10, 0.5), (18, 5, 0, 0.0), (None, 100, 0, 0.0)],
        "hour int, sessions bigint, completed bigint, completion_rate double",
    )
    rows = conversion.completion_lulls(hourly).collect()
    assert [(r.hour, round(r.overall_rate, 6)) for r in rows] == [(9, round(12 / 45, 6))]


def test_cube_grouping_ids(facts, spark):
    wx = facts.withColumn("condition", F.lit("Rain"))
    cube = conversion.conversion_cube(wx)
    total = cube.where("grouping_id = 7").collect()
    assert len(total) == 1 and total[0].sessions == 6
    assert cube.where("grouping_id = 3").count() == facts.select("platform").distinct().count()


def test_new_vs_returning(facts):
    got = {r.is_returning: (r.sessions, r.completed) for r in customers.new_vs_returning_conversion(facts).collect()}
    # Users with a start: U1 (a then b), U2 (c), GUEST (d), U3 (f).
    assert got == {False: (4, 2), True: (1, 0)}


def test_repeat_customers_and_cohorts(spark):
    rows = [
        ("a", "U1", "P", None, None, dt.datetime(2026, 1, 5), 5, True),
        ("b", "U1", "P", None, None, dt.datetime(2026, 3, 5), 5, True),
        ("c", "U2", "P", None, None, dt.datetime(2026, 2, 5), 5, True),
        ("d", "GUEST", "P", None, None, dt.datetime(2026, 1, 9), 5, True),
        ("e", "U3", "Q", None, None, dt.datetime(2026, 1, 9), 2, False),
    ]
    facts = _facts(spark, rows)
    rep = {r.platform: (r.customers, r.repeat_customers) for r in customers.repeat_customer_rate(facts).collect()}
    assert rep == {"P": (2, 1)}
    got = {(r.cohort_month, r.month_offset): (r.users, r.cohort_size) for r in customers.user_cohort_retention(facts).collect()}
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert got == {(jan, 0): (1, 1), (jan, 1): (0, 1), (jan, 2): (1, 1), (feb, 0): (1, 1), (feb, 1): (0, 1)}


CLEANED_SCHEMA = (
    "session_id string, user_id string, event_type string, funnel_step int, timestamp_std string, "
    "timestamp_funnel_aligned string, item_id int, platform string, device string, area string, "
    "order_value decimal(10,2), funnel_row_num bigint, funnel_step_num int"
)


def _cleaned(spark, sessions):
    names = ["menu_view", "item_added", "cart_review", "payment_attempt", "order_complete"]
    rows = []
    for sid, events in sessions.items():
        for i, (step, item, minute, value) in enumerate(events, 1):
            t = None if minute is None else f"2026-01-05 10:{minute:02d}"
            name = names[step - 1] if step else "promo_click"
            rows.append((sid, "U1", name, step or 999, t, t, item, "QuickPlate", "ios", "N",
                         None if value is None else Decimal(value), i, step))
    return spark.createDataFrame(rows, CLEANED_SCHEMA)


@pytest.fixture(scope="module")
def carts(spark):
    return _cleaned(
        spark,
        {
            "s1": [(1, None, 0, None), (2, 101, 1, None), (2, 102, 2, None), (2, 101, 3, None), (3, None, 4, None)],
            "s2": [(1, None, 0, None), (2, 102, 1, None), (2, 103, 2, None), (3, None, 3, None), (4, None, 4, None),
                   (5, None, 5, "20.00"), (5, None, 6, "20.00")],
            "s3": [(1, None, 0, None), (2, 999, 1, None), (2, 101, 2, None), (None, None, 3, None)],
            "s4": [(1, None, 0, None)],
        },
    )


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame(
        [(101, "Mains", "Burger", Decimal("10.00"), True, "Lunch"),
         (102, "Sides", "Fries", Decimal("4.50"), False, "Lunch"),
         (103, "Drinks", "Tea", Decimal("2.25"), False, "Brunch"),
         (104, "Drinks", "Coffee", Decimal("3.00"), True, "Brunch")],
        "item_id int, category string, name string, price decimal(6,2), is_popular boolean, menu_type string",
    )


def test_markov_brute_force(spark):
    cleaned = _cleaned(spark, {"a": [(1, None, 0, None), (2, None, 1, None), (5, None, 2, "1.00")],
                               "b": [(1, None, 0, None), (2, None, 1, None)],
                               "c": [(1, None, 0, None), (1, None, 1, None)]})
    facts = spark.createDataFrame([("a", True), ("b", False), ("c", False)], "session_id string, completed boolean")
    got = {r.state: r for r in paths.funnel_markov_completion(spark, cleaned, facts).collect()}
    # Moves out of menu_view: 2 to item_added, 1 to itself, 1 to exit; item_added: 1 converted, 1 exit.
    p_item = 0.5
    p_menu = (2 * p_item) / 3  # p = (2/4)*p_item + (1/4)*p, solved
    assert math.isclose(got["item_added"].completion_probability, p_item)
    assert math.isclose(got["menu_view"].completion_probability, p_menu)
    assert got["menu_view"].visits == 4 and math.isclose(got["item_added"].removal_effect, 1.0)


def test_path_counts_collapse_repeats(spark):
    cleaned = _cleaned(spark, {"a": [(1, None, 0, None), (1, None, 1, None), (2, None, 2, None), (None, None, None, None)]})
    facts = spark.createDataFrame([("a", False)], "session_id string, completed boolean")
    assert [r.path for r in paths.funnel_path_counts(cleaned, facts).collect()] == ["menu_view>item_added>promo_click"]


def test_sketches_on_the_log(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/order_events.parquet")
    users = sketches.approx_distinct_users_daily(events).collect()
    assert users and all(r.users > 0 and r.events >= r.users for r in users)
    heavy = {r.user_id: r.rows_estimate for r in sketches.approx_heavy_users(events).collect()}
    n = events.count()
    exact = {r.user_id: r["count"] for r in events.groupBy("user_id").count().collect()}
    assert all(u in heavy for u, c in exact.items() if c >= 0.01 * n)
    assert all(exact[u] >= 0.005 * n and abs(heavy[u] - exact[u]) <= 0.001 * n for u in heavy)


def test_sample_is_whole_sessions_and_repeatable(carts):
    a = sketches.sample_sessions(carts, fraction=0.5, seed=3)
    b = sketches.sample_sessions(carts, fraction=0.5, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    chosen = {r.session_id for r in a.collect()}
    sizes = {r.session_id: r["count"] for r in carts.groupBy("session_id").count().collect()}
    assert a.count() == sum(sizes[s] for s in chosen)


def test_fact_columns():
    assert SESSION_FACT_COLUMNS[0] == "session_id" and len(SESSION_FACT_COLUMNS) == 8


def test_previous_row_heavy_route_matches_window(spark, sf_small):
    from funnelkit.operators import cleaning

    cleaned = cleaning.clean_events(spark.read.parquet(f"{sf_small}/order_events.parquet"))
    rows = cleaned.select("session_id", "event_type", "timestamp_std", "funnel_row_num")
    a = paths.previous_in_session(rows, "event_type")
    b = paths.previous_in_session(rows, "event_type", heavy_session_rows=1)
    assert a.count() == rows.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
