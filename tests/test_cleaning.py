import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.steps import mask_is_complete_prefix
from funnelkit.operators import cleaning, sessions
from funnelkit.plans import audits as audit_plans
from funnelkit.plans.inputs import Inputs
from helpers import event_log, rows_of, same_rows

# Hand-written sessions: one row per event as (session, event type, item, raw time).
GOLDEN = [
    ("s01", "menu_view", None, "2026-01-05 11:30"),
    ("s01", "menu_view", None, "2026-01-05 11:30"),
    ("s01", "item_added", 101, "2026-01-05T11:32:59"),
    ("s01", "cart_review", None, "11:35AM, January 5th 2026"),
    ("s01", "payment_attempt", None, "2026-01-05 11:59"),
    ("s01", "order_complete", None, "12:01pm, January 5th 2026"),
    ("s02", "menu_view", None, "2026-01-06 18:10"),
    ("s02", "item_added", 301, "2026-01-06 18:05"),
    ("s02", "cart_review", None, "2026-01-06 18:12"),
    ("s03", "menu_view", None, "2026-01-06 09:00"),
    ("s03", "cart_review", None, "2026-01-06 09:05"),
    ("s04", "item_added", 201, "2026-01-06 13:00"),
    ("s05", "menu_view", None, "2026-01-07 10:00"),
    ("s05", "review_cart", None, "2026-01-07 09:50"),
    ("s06", "refund", None, "2026-01-07 10:00"),
    ("s07", "menu_view", None, "2026-01-08 14:00"),
    ("s07", "item_added", 201, "2:30pm, January 8th 2026"),
    ("s07", "item_added", None, "2026-01-08 14:10"),
    ("s07", "item_added", 202, "2026-01-08 14:10"),
    ("s08", "menu_view", None, "2026-01-09 08:00"),
    ("s08", "menu_view", None, "2026-01-09T08:00:00"),
    ("s09", "menu_view", None, "2026/01/09 08:00"),
    (None, "menu_view", None, "2026-01-09 08:00"),
]

# Expected cleaned rows: (session, event type, item, funnel_step, funnel_row_num, aligned time).
EXPECTED_CLEANED = [
    ("s01", "menu_view", None, 1, 1, "2026-01-05 11:30"),
    ("s01", "item_added", 101, 2, 2, "2026-01-05 11:32"),
    ("s01", "cart_review", None, 3, 3, "2026-01-05 11:35"),
    ("s01", "payment_attempt", None, 4, 4, "2026-01-05 11:59"),
    ("s01", "order_complete", None, 5, 5, "2026-01-05 12:01"),
    ("s02", "menu_view", None, 1, 1, "2026-01-06 18:10"),
    ("s02", "item_added", 301, 2, 2, "2026-01-06 18:10"),
    ("s02", "cart_review", None, 3, 3, "2026-01-06 18:12"),
    ("s05", "menu_view", None, 1, 1, "2026-01-07 10:00"),
    ("s05", "review_cart", None, 999, 2, "2026-01-07 10:00"),
    ("s07", "menu_view", None, 1, 1, "2026-01-08 14:00"),
    ("s07", "item_added", 202, 2, 2, "2026-01-08 14:10"),
    ("s07", "item_added", None, 2, 3, "2026-01-08 14:10"),
    ("s07", "item_added", 201, 2, 4, "2026-01-08 14:10"),
    ("s08", "menu_view", None, 1, 1, "2026-01-09 08:00"),
    ("s08", "menu_view", None, 1, 2, "2026-01-09 08:00"),
    ("s09", "menu_view", None, 1, 1, None),
]

COLS = ("session_id", "event_type", "item_id", "funnel_step", "funnel_row_num", "timestamp_funnel_aligned")


@pytest.fixture(scope="module")
def golden(spark):
    return event_log(spark, GOLDEN)


def test_golden_sessions(golden):
    cleaned = cleaning.clean_events(golden)
    assert rows_of(cleaned, *COLS) == sorted(EXPECTED_CLEANED, key=repr)


def test_staged_equals_fused(golden):
    staged = cleaning.filter_valid_funnels(
        cleaning.order_funnel_events(cleaning.standardize_timestamps(cleaning.dedupe_events(golden)))
    )
    fused = cleaning.clean_events(golden)
    assert staged.exceptAll(fused).count() == 0 and fused.exceptAll(staged).count() == 0


def test_heavy_session_route_matches_window_route(golden, spark, sf_small):
    # Every session with more than one row takes the chunked route.
    for events in (golden, spark.read.parquet(f"{sf_small}/order_events.parquet")):
        normal = cleaning.clean_events(events)
        chunked = cleaning.clean_events(events, heavy_session_rows=1)
        assert normal.exceptAll(chunked).count() == 0 and chunked.exceptAll(normal).count() == 0
        std = cleaning.standardize_timestamps(cleaning.dedupe_events(events))
        a = cleaning.order_funnel_events(std)
        b = cleaning.order_funnel_events(std, heavy_session_rows=1)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_null_session_is_one_group_in_ordering(golden):
    ordered = cleaning.order_funnel_events(cleaning.standardize_timestamps(cleaning.dedupe_events(golden)))
    nulls = ordered.where(F.col("session_id").isNull()).collect()
    assert [r.funnel_row_num for r in nulls] == [1]


def test_dedupe_ignores_received_at_and_keeps_time_text(golden, spark):
    twice = golden.unionByName(golden.withColumn("received_at", F.col("received_at") + F.expr("interval 1 hour")))
    unique = cleaning.dedupe_events(twice)
    assert unique.count() == len(set(GOLDEN))
    assert unique.select("rn").distinct().collect()[0].rn == 1


def test_copies_input_order_and_partitions_change_nothing(golden):
    base = cleaning.clean_events(golden)
    shuffled = golden.unionByName(golden).repartition(7).orderBy(F.rand(3))
    again = cleaning.clean_events(shuffled)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_row_numbers_and_alignment_laws(spark, sf_small):
    cleaned = cleaning.clean_events(spark.read.parquet(f"{sf_small}/order_events.parquet"))
    per = cleaned.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("funnel_row_num").alias("hi"), F.countDistinct("funnel_row_num").alias("k")
    )
    assert per.where((F.col("n") != F.col("hi")) | (F.col("k") != F.col("n"))).count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("session_id").orderBy("funnel_row_num")
    lagged = cleaned.withColumn("_prev", F.lag("timestamp_funnel_aligned").over(w))
    assert lagged.where(F.col("_prev") > F.col("timestamp_funnel_aligned")).count() == 0
    steps = cleaned.where(F.col("funnel_step_num").isNotNull()).groupBy("session_id").agg(
        F.min("funnel_step_num").alias("lo"), F.max("funnel_step_num").alias("hi"),
        F.countDistinct("funnel_step_num").alias("k"),
    )
    assert steps.where((F.col("lo") != 1) | (F.col("k") != F.col("hi"))).count() == 0


def test_mask_rule_agrees_with_min_and_distinct_on_every_subset(spark):
    subsets = [s for k in range(0, 6) for s in itertools.combinations(range(1, 6), k)]
    rows = [(sum(1 << (i - 1) for i in s) or None, bool(s) and min(s) == 1 and len(s) == max(s)) for s in subsets]
    df = spark.createDataFrame(rows, "mask long, expected boolean")
    got = df.select(mask_is_complete_prefix(F.col("mask")).alias("m"), "expected").collect()
    assert all(r.m == r.expected for r in got) and len(got) == 32


def test_session_facts_of_golden(golden):
    facts = {r.session_id: r for r in sessions.session_facts(cleaning.clean_events(golden)).collect()}
    assert set(facts) == {"s01", "s02", "s05", "s07", "s08", "s09"}
    assert facts["s01"].completed and facts["s01"].max_step == 5
    assert facts["s09"].session_start is None and facts["s09"].max_step == 1
    assert str(facts["s02"].session_start) == "2026-01-06 18:10:00"


def test_session_quality_of_golden(golden):
    ordered = cleaning.order_funnel_events(cleaning.standardize_timestamps(cleaning.dedupe_events(golden)))
    q = {r.session_id: (r.min_step, r.max_step, r.distinct_steps) for r in cleaning.session_quality(ordered).collect()}
    assert q["s03"] == (1, 3, 2) and q["s07"] == (1, 2, 2) and "s06" not in q and q[None] == (1, 1, 1)


def test_one_exchange_for_ordinary_sessions(golden):
    plan = cleaning.clean_events(golden)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    ordinary = cleaning._clean_ordinary(golden.select(*cleaning.LOG_COLUMNS), cleaning.DEFAULT_STEPS, "error")
    text = ordinary._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1


def test_mixed_heavy_and_ordinary_sessions(spark, sf_small):
    # A made-up crawler session: menu views over many minutes, with copies and an
    # unknown event, large enough to be routed as heavy next to ordinary sessions.
    crawl = [("ses_crawler", "menu_view", None, f"2026-02-{1 + i // 1440:02d} {(i // 60) % 24:02d}:{i % 60:02d}")
             for i in range(0, 4000, 2)]
    crawl += crawl[:50] + [("ses_crawler", "promo_click", None, "2026-02-01 00:00"), ("ses_crawler", "item_added", 7, None)]
    crawler = event_log(spark, crawl)
    log = spark.read.parquet(f"{sf_small}/order_events.parquet").unionByName(crawler)
    normal, heavy = cleaning.split_by_size(log.select(*cleaning.LOG_COLUMNS), heavy_session_rows=1000)
    assert heavy is not None and [r.session_id for r in heavy.select("session_id").distinct().collect()] == ["ses_crawler"]
    mixed = cleaning.clean_events(log, heavy_session_rows=1000)
    plain = cleaning.clean_events(log)
    assert mixed.count() == plain.count()
    assert mixed.exceptAll(plain).count() == 0 and plain.exceptAll(mixed).count() == 0
    crawler_rows = mixed.where(F.col("session_id") == "ses_crawler")
    assert crawler_rows.count() == 2002 and crawler_rows.agg(F.max("funnel_row_num")).first()[0] == 2002


def test_parts_with_heavy_sessions_give_the_same_stages(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/order_events.parquet")
    parted = Inputs(spark, sf_small)
    parted.heavy = cleaning.stored_heavy_sessions(log, 8)
    assert len(parted.parts) == 2
    ordered = cleaning.order_funnel_events(cleaning.standardize_timestamps(cleaning.dedupe_events(log)))
    assert same_rows(parted.ordered, ordered)
    valid = [cleaning.filter_valid_funnels(part, in_chunks=n > 0) for n, part in enumerate(parted.ordered_parts)]
    assert same_rows(cleaning.together(valid), cleaning.filter_valid_funnels(ordered))


def test_audits_of_sessions_move_ordinary_sessions_once(spark, sf_small):
    for audit in (audit_plans.audit_session_attribute_conflicts, audit_plans.audit_post_parse_duplicates, audit_plans.audit_duplicates):
        plan = audit(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1, audit


def test_heavy_sessions_are_found_in_full_buckets_only(spark, monkeypatch):
    # Seven sessions of 1 to 7 rows and ten rows without a session, in two buckets and in one for each.
    log = spark.createDataFrame([(f"s{n}",) for n in range(1, 8) for _ in range(n)] + [(None,)] * 10, "session_id string")
    for buckets in (2, 16_384):
        monkeypatch.setattr(cleaning, "COUNT_BUCKETS", buckets)
        for least, heavy in ((5, {"s6", "s7", None}), (10, set())):
            assert {r[0] for r in cleaning.stored_heavy_sessions(log, least).collect()} == heavy
    counted = []
    plain = cleaning.heavy_sessions
    monkeypatch.setattr(cleaning, "heavy_sessions", lambda events, *a: counted.append(events.count()) or plain(events, *a))
    cleaning.stored_heavy_sessions(log, 10)
    assert counted == [0]


def test_cleaning_goes_over_each_session_in_one_window(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/order_events.parquet")
    plan = cleaning.clean_events(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Window [") == 1
