"""Physical-plan properties the jobs rely on at scale."""

import re

from funnelkit.operators import cleaning, sessions
from funnelkit.plans import audits, behaviour, funnels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_heavy_session_list_reads_only_session_id(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/order_events.parquet")
    assert _read_schemas(_plan(cleaning.heavy_sessions(events))) == ["session_id:string"]


def test_time_reading_jobs_read_only_the_columns_they_use(spark, sf_small):
    schemas = _read_schemas(_plan(behaviour.approx_distinct_users_daily(spark, sf_small)))
    assert schemas and all(set(s.split(",")) == {"user_id:string", "timestamp:string", "event_type:string"} for s in schemas)
    schemas = _read_schemas(_plan(audits.late_arrival_report(spark, sf_small)))
    assert all("order_value" not in s and "item_id" not in s for s in schemas)


def test_cleaning_has_no_python_and_skips_the_arrival_column(spark, sf_small):
    plan = _plan(cleaning.clean_events(spark.read.parquet(f"{sf_small}/order_events.parquet")))
    assert "Python" not in plan
    assert "FileScan parquet" in plan and "received_at" not in plan


def test_dimensions_are_broadcast(spark, sf_small):
    plan = _plan(funnels.enrich_weather(spark, sf_small))
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan
    plan = _plan(funnels.enrich_items(spark, sf_small))
    assert re.search(r"BroadcastHashJoin .*LeftOuter", plan)


def test_session_facts_is_a_partial_aggregate(spark, sf_small):
    cleaned = cleaning.clean_events(spark.read.parquet(f"{sf_small}/order_events.parquet"))
    plan = _plan(sessions.session_facts(cleaned))
    assert re.search(r"partial_min_by|partial_min", plan) or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" in plan


def test_the_log_is_deduplicated_once(spark, sf_small, monkeypatch):
    counted = []
    plain = cleaning.heavy_sessions
    monkeypatch.setattr(cleaning, "heavy_sessions", lambda events, *a: counted.append(_read_schemas(_plan(plain(events, *a)))) or plain(events, *a))
    for job in (audits.audit_invalid_funnels, audits.cleaning_report, behaviour.funnel_path_counts):
        counted.clear()
        job(spark, sf_small)
        assert counted == [["session_id:string"]]


def test_cleaning_report_reads_the_log_alike_for_all_its_figures(spark, sf_small):
    # Equal reads share one shuffle; a filter in one of them would make them differ.
    assert set(re.findall(r"PushedFilters: \[([^\]]*)\]", _plan(audits.cleaning_report(spark, sf_small)))) == {""}


def test_the_markov_model_goes_over_stored_events(spark, sf_small, monkeypatch):
    given = []
    monkeypatch.setattr(behaviour.paths, "funnel_markov_completion", lambda spark, cleaned, facts, heavy: given.extend([cleaned, facts]))
    behaviour.funnel_markov_completion(spark, sf_small)
    assert len(given) == 2 and all("Window" not in _plan(df) for df in given)
