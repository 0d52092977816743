"""The summary of findings and the sequences before leaving, against plain versions over the test tables."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from funnelkit.operators.findings import dropoff_step_sequences, funnel_findings
from funnelkit.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, sf_small):
    return Inputs(spark, sf_small)


def test_sequences_equal_a_plain_count(inputs):
    cleaned = inputs.cleaned.where("session_id < 'ses_3' and session_id <> 'ses_5c1e0ffa7d20b94e'")
    sessions = defaultdict(list)
    for r in cleaned.collect():
        sessions[r["session_id"]].append((r["timestamp_std"] is None, r["timestamp_std"] or "", r["funnel_row_num"], r["event_type"], r["funnel_step_num"] or 0))
    held, left, all_of, all_left = Counter(), Counter(), Counter(), Counter()
    for rows in sessions.values():
        rows.sort()
        furthest = max(r[4] for r in rows)
        for step in range(1, min(furthest, 4) + 1):
            done = tuple(r[3] for r in itertools.takewhile(lambda r: r[4] <= step, rows))
            all_of[step] += 1
            all_left[step] += furthest == step
            own = {()}
            for kind in done:
                own |= {(*s, kind) for s in own}
            for sequence in own - {()}:
                held[step, ">".join(sequence)] += 1
                left[step, ">".join(sequence)] += furthest == step
    want = {
        k: (n, left[k], left[k] / n, all_left[k[0]] / all_of[k[0]]) for k, n in held.items() if left[k] >= 5 and left[k] >= 0.02 * all_left[k[0]]
    }
    found = {tuple(r)[:2]: tuple(r)[2:] for r in dropoff_step_sequences(cleaned, min_share=0.02, min_sessions=5).collect()}
    assert found == want and max(k[1].count(">") for k in want) >= 2


def test_findings_equal_a_plain_search(inputs):
    platforms = {r[0] for r in inputs.fees.select("platform").collect()}
    menu = {r["item_id"]: r["category"] for r in inputs.items.collect()}
    carts = defaultdict(set)
    for r in inputs.cleaned.where("funnel_step_num = 2").select("session_id", "item_id").collect():
        carts[r[0]] |= {menu[r[1]]} if r[1] in menu else set()
    groups, topics = defaultdict(list), defaultdict(list)
    for r in inputs.weathered.collect():
        start = r["session_start"]
        values = {"platform": {r["platform"]} & platforms, "condition": {r["condition"]} - {None}, "category": carts[r["session_id"]]}
        if start:
            monday = start.date() - dt.timedelta(days=start.weekday())
            values |= {"hour": {str(start.hour)}, "week": {str(monday)}, "quarter": {f"{start.year}-Q{(start.month + 2) // 3}"}}
        for topic, own in values.items():
            topics[topic] += [r["max_step"]] * bool(own)
            for value in own:
                groups[topic, value].append(r["max_step"])
    rate = lambda steps: steps.count(5) / len(steps)
    want = {}
    for topic, steps in topics.items():
        value = min((rate(own), v) for (t, v), own in groups.items() if t == topic and len(own) >= 10)[1]
        own = groups[topic, value]
        reach = {k: sum(s >= k for s in own) for k in range(1, 6)}
        worst = max((k for k in range(2 if topic == "category" else 1, 5) if reach[k]), key=lambda k: ((reach[k] - reach[k + 1]) / reach[k], -k))
        want[topic] = (value, len(own), rate(own), rate(steps), pytest.approx((rate(steps) - rate(own)) * len(own)), worst)
    found = funnel_findings(inputs.cleaned, inputs.weathered, inputs.items, inputs.fees)
    assert {r["topic"]: tuple(r)[1:] for r in found.collect()} == want and len(want) == 6
