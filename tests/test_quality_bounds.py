"""Jobs whose result is approximate or learned, checked against their stated bounds at sf0.01."""

import math
import os

import pytest
from pyspark.sql import functions as F

from funnelkit.plans import behaviour, commerce
from funnelkit.plans.inputs import Inputs


@pytest.fixture(scope="module")
def mid(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


def test_propensity_model_ranks_and_is_calibrated(spark, mid):
    scored = behaviour.completion_propensity_model(spark, mid)
    facts = Inputs(spark, mid).facts.select("session_id", "completed")
    rows = scored.join(facts, "session_id").select("p_complete", F.col("completed").cast("int").alias("y")).toPandas()
    assert len(rows) >= 2000 and rows.p_complete.between(0, 1).all()
    pos, neg = rows[rows.y == 1].p_complete.values, rows[rows.y == 0].p_complete.values
    ranks = rows.p_complete.rank()
    auc = (ranks[rows.y == 1].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.60
    assert abs(rows.p_complete.mean() - rows.y.mean()) <= 0.05


def test_distinct_users_within_bounds(spark, mid):
    approx = {r.day: r for r in behaviour.approx_distinct_users_daily(spark, mid).collect()}
    std = Inputs(spark, mid).events.join(
        Inputs(spark, mid).standardized.select("timestamp", "event_type", "parsed_ts").distinct(),
        ["timestamp", "event_type"],
    )
    exact = {
        r.day: (r.events, r.users)
        for r in std.groupBy(F.to_date("parsed_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
        .where("day is not null")
        .collect()
    }
    assert set(approx) == set(exact)
    for day, (events, users) in exact.items():
        assert approx[day].events == events
        assert abs(approx[day].users - users) <= max(0.05 * users, 2)


def test_percentiles_within_rank_error(spark, mid):
    i = Inputs(spark, mid)
    got = {r.platform: r for r in commerce.order_value_percentiles(spark, mid).collect()}
    values = (
        i.valued_facts.where(F.col("completed") & F.col("order_value").isNotNull())
        .groupBy("platform")
        .agg(F.sort_array(F.collect_list("order_value")).alias("v"))
        .collect()
    )
    for r in values:
        n = len(r.v)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            val = got[r.platform][field]
            positions = [k + 1 for k, x in enumerate(r.v) if x == val]
            assert positions and min(abs(p / n - q) for p in positions) <= 0.01 + 1 / n


def test_sample_size_per_platform(spark, mid):
    i = Inputs(spark, mid)
    sample = behaviour.sample_sessions(spark, mid).select("session_id").distinct()
    chosen = {r.platform: r["count"] for r in i.facts.join(sample, "session_id").groupBy("platform").count().collect()}
    for r in i.facts.groupBy("platform").count().collect():
        n, f = r["count"], 0.01
        assert abs(chosen.get(r.platform, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 2
