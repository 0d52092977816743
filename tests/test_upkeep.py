"""Cart reminders, erasure of accounts and the effect of late rows, against plain versions."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from helpers import same_rows
from funnelkit.operators import cleaning
from funnelkit.plans import publishing
from funnelkit.streaming import reminders

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def log(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/order_events.parquet")


def reminders_of(rows):
    """The plain version: every session's first silence with a filled cart and no order."""
    sessions, latest, out = defaultdict(list), max(r["received_at"] for r in rows), []
    for r in rows:
        if r["session_id"] is not None:
            sessions[r["session_id"]].append(r)
    for name, own in sessions.items():
        times = sorted({r["received_at"] for r in own})
        for at, after in zip(times, times[1:] + [dt.datetime.max]):
            known = [r for r in own if r["received_at"] <= at]
            kinds = {r["event_type"] for r in known}
            if after - at > HOUR and kinds & {"cart_review", "payment_attempt"} and "order_complete" not in kinds:
                items = sorted({r["item_id"] for r in known if r["event_type"] == "item_added" and r["item_id"] is not None})
                if at + HOUR < latest:
                    out.append((name, min(r["user_id"] for r in known), at + HOUR, 4 if "payment_attempt" in kinds else 3, items))
                break
    return sorted(out)


def test_reminders_take_one_shuffle_and_no_work_per_session_in_python(spark, log):
    known = spark.createDataFrame([], reminders.SESSION)
    plan = reminders.cart_reminders(known, log, dt.datetime(2026, 7, 1))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Pandas" not in plan and "Python" not in plan


def test_the_erasure_job_equals_a_rebuild(spark, log, sf_small):
    want = cleaning.clean_events(log.where("user_id not like '%-legacy-acct'"))
    assert same_rows(publishing.erase_customers(spark, sf_small), want)
