"""Hand-worked cases for unread and impossible times, large counts, and per-area and per-device reports."""

import decimal

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.timestamps import with_event_time
from funnelkit.operators import conversion
from funnelkit.operators.paths import recorded_last


def test_an_unread_time_is_the_last_of_its_session(spark):
    rows = spark.createDataFrame(
        [("s", "menu_view", "2026-01-01 10:00", 1), ("s", "cart_review", None, 2), ("s", "item_added", "2026-01-01 10:05", 3)],
        "session_id string, event_type string, timestamp_std string, funnel_row_num int",
    )
    assert recorded_last(rows, "event_type").first()["_last"] == "cart_review"


@pytest.mark.parametrize("kept", ["parsed_ts", "timestamp_std"])
def test_an_impossible_time_stops_the_job_whichever_result_is_read(spark, kept):
    # Made up: there is no 30 February.
    rows = spark.createDataFrame([("2026-02-30 10:00", "menu_view")], "timestamp string, event_type string")
    with pytest.raises(Exception, match="impossible event time"):
        with_event_time(rows).select(kept).collect()


def test_pair_dropoff_stands_beside_its_platform_and_device(spark, sf_small):
    from funnelkit.plans.inputs import Inputs

    facts = Inputs(spark, sf_small).facts
    pairs = conversion.platform_device_dropoff(facts).cache()
    whole = {(r["platform"], r["from_step"]): r for r in conversion.dropoff_by_platform(facts).collect()}
    assert whole
    for r in pairs.groupBy("platform", "from_step").agg(F.sum("dropped").alias("d"), F.max("platform_dropoff_rate").alias("rate")).collect():
        one = whole[r["platform"], r["from_step"]]
        assert r["d"] == one["dropped"] and r["rate"] == one["dropoff_rate"]
