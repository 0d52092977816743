"""What the reports come to: the weakest spot of each topic, and the actions that precede leaving."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rates import ratio
from funnelkit.functions.timestamps import monday_of
from funnelkit.operators.dimensions import broadcast_if_small
from funnelkit.operators.items import ADD_STEP, session_menu_values
from funnelkit.schemas import DEFAULT_STEPS
from funnelkit.session import checkpoint_root

SEPARATOR = ">"


def funnel_findings(
    cleaned: DataFrame, weathered: DataFrame, items: DataFrame, fees: DataFrame, min_sessions: int = 10, n_steps: int = len(DEFAULT_STEPS)
) -> DataFrame:
    """Per topic, the value with the lowest completion rate, its worst step, and the orders that it costs against the topic's overall rate.

    Topics are platform (those with fee terms), condition, menu category in the cart, and the start's hour, week and quarter. Values with fewer than min_sessions
    sessions are passed over; equal rates go to the first value, equal drop-offs to the lower step.
    """
    start = F.col("session_start")
    known = broadcast_if_small(fees.select(F.col("platform").alias("known")).distinct())
    carts = session_menu_values(cleaned, items, "category").select("session_id", F.col("values").alias("categories"))
    sessions = weathered.join(known, F.col("platform") == F.col("known"), "left").join(carts, "session_id", "left")
    values = {
        "platform": F.array("known"),
        "condition": F.array("condition"),
        "category": F.coalesce("categories", F.expr("cast(array() as array<string>)")),
        "hour": F.array(F.hour(start).cast("string")),
        "week": F.array(monday_of(F.to_date(start)).cast("string")),
        "quarter": F.array(F.concat(F.year(start).cast("string"), F.lit("-Q"), F.quarter(start).cast("string"))),
    }
    # A session with values of a topic also counts once for the whole topic, under a null value.
    named = lambda topic: lambda v: F.struct(F.lit(topic).alias("topic"), v.alias("value"))
    present = {topic: F.filter(v, lambda x: x.isNotNull()) for topic, v in values.items()}
    whole = F.array(F.lit(None).cast("string"))
    rows = [F.transform(F.when(F.size(v) > 0, F.concat(v, whole)).otherwise(v), named(topic)) for topic, v in present.items()]
    reached = [F.count_if(F.col("max_step") >= k).alias(f"r{k}") for k in range(1, n_steps + 1)]
    counts = sessions.select("max_step", "completed", F.explode(F.concat(*rows)).alias("of")).groupBy("of.topic", "of.value")
    counts = counts.agg(F.count("*").alias("sessions"), F.count_if("completed").alias("completed"), *reached).withColumn("completion_rate", ratio("completed", "sessions"))
    dropoffs = [
        F.when((F.col("topic") != "category") | F.lit(k >= ADD_STEP), F.struct(ratio(F.col(f"r{k}") - F.col(f"r{k + 1}"), F.col(f"r{k}")).alias("rate"), F.lit(-k).alias("step")))
        for k in range(1, n_steps)
    ]
    counts = counts.withColumn("overall_rate", F.max(F.when(F.col("value").isNull(), F.col("completion_rate"))).over(Window.partitionBy("topic")))
    place = F.row_number().over(Window.partitionBy("topic").orderBy("completion_rate", "value"))
    weakest = counts.where(F.col("value").isNotNull() & (F.col("sessions") >= min_sessions)).withColumn("place", place).where("place = 1")
    lost = (F.col("overall_rate") - F.col("completion_rate")) * F.col("sessions")
    worst = -F.array_max(F.array(*dropoffs))["step"]
    return weakest.select("topic", "value", "sessions", "completion_rate", "overall_rate", lost.alias("lost_orders"), worst.alias("worst_step"))


def dropoff_step_sequences(cleaned: DataFrame, min_share: float = 0.01, min_sessions: int = 10, n_steps: int = len(DEFAULT_STEPS)) -> DataFrame:
    """Sequences of actions, gaps allowed, that sessions did before they left at a step, against those that did the same and went on.

    Columns: from_step, sequence, sessions, dropped, dropoff_rate, step_dropoff_rate. Sequences of any length are reported that at least min_sessions of the sessions that
    left at the step did, and at least min_share of them. They grow by one action at a time: what follows a sequence's first occurrence in a
    session is all that matters further on, so sessions with equal remainders are counted as one, and only frequent sequences grow. A session's actions are one
    row's list.
    """
    checkpoint_root(cleaned.sparkSession)
    event = F.struct(F.col("timestamp_std").isNull().alias("untimed"), "timestamp_std", "funnel_row_num", "event_type", F.coalesce("funnel_step_num", F.lit(0)).alias("step"))
    lists = cleaned.groupBy("session_id").agg(F.sort_array(F.collect_list(event)).alias("events"), F.max("funnel_step_num").alias("max_step"))
    steps = F.explode(F.sequence(F.lit(1), F.least(F.col("max_step"), F.lit(n_steps - 1)))).alias("from_step")
    before = F.expr("slice(events, 1, cast(array_position(transform(events, e -> e.step > from_step), true) as int) - 1)")
    rest = F.when(F.col("max_step") > F.col("from_step"), before).otherwise(F.col("events"))["event_type"].alias("rest")
    left = (F.col("max_step") == F.col("from_step")).alias("left")
    state = lists.select("max_step", "events", steps).select("from_step", rest, left)
    sums = [F.sum("sessions").alias("sessions"), F.sum("dropped").alias("dropped")]
    state = state.groupBy("from_step", "rest").agg(F.count("*").alias("sessions"), F.count_if("left").alias("dropped")).checkpoint()
    totals = state.groupBy("from_step").agg(*sums)
    totals = F.broadcast(totals.select("from_step", ratio("dropped", "sessions").alias("step_dropoff_rate"), (F.col("dropped") * min_share).alias("least")))
    state, found = state.withColumn("sequence", F.lit(None).cast("string")), []
    while True:
        grown = state.select("*", F.explode(F.array_distinct("rest")).alias("kind")).select(
            "from_step", F.concat_ws(SEPARATOR, "sequence", "kind").alias("sequence"), "sessions", "dropped",
            F.expr("slice(rest, cast(array_position(rest, kind) as int) + 1, size(rest))").alias("rest"),
        )
        state = grown.groupBy("from_step", "sequence", "rest").agg(*sums).checkpoint()
        counts = state.groupBy("from_step", "sequence").agg(*sums).join(totals, "from_step")
        counts = counts.where((F.col("dropped") >= min_sessions) & (F.col("dropped") >= F.col("least"))).checkpoint()
        found.append(counts)
        if counts.isEmpty():
            break
        state = state.join(broadcast_if_small(counts.select("from_step", "sequence")), ["from_step", "sequence"], "left_semi")
    return reduce(DataFrame.unionAll, found).select(
        "from_step", "sequence", "sessions", "dropped", ratio("dropped", "sessions").alias("dropoff_rate"), "step_dropoff_rate"
    )
