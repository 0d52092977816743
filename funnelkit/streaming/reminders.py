"""Reminders for customers who left a filled cart and went silent, while events stream in.

A session goes silent when none of its rows arrives for longer than `silence`. A reminder is due then if the session has
reviewed its cart or tried to pay and never ordered. Only a session's first reminder is sent. Each batch joins its rows to what
is known of their sessions, in one pass of windows over each session, and stores the sessions anew beside the stream's progress.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelkit.sources.storage import child_names, is_committed, path_exists, remove
from funnelkit.streaming.jobs import run_batches, write_batch_once

SILENCE = dt.timedelta(minutes=60)
REMINDER = "session_id string, user_id string, due_at timestamp_ntz, last_step int, items array<int>"
# What a session had done by received_at. closed: it has ordered or was reminded, so nothing more can come of it.
SESSION = "session_id string, user_id string, received_at timestamp_ntz, last_step int, items array<int>, closed boolean"


def session_rows(events: DataFrame) -> DataFrame:
    """Log rows in the form of SESSION, each as a session that did nothing else."""
    kind = F.col("event_type")
    return events.where("session_id is not null and received_at is not null").select(
        "session_id",
        "user_id",
        "received_at",
        F.when(kind == "payment_attempt", 4).when(kind == "cart_review", 3).otherwise(0).alias("last_step"),
        F.when((kind == "item_added") & F.col("item_id").isNotNull(), F.array("item_id")).alias("items"),
        kind.eqNullSafe("order_complete").alias("closed"),
    )


def cart_reminders(known: DataFrame, events: DataFrame, clock: dt.datetime | None, silence: dt.timedelta = SILENCE) -> DataFrame:
    """The known sessions (SESSION) after the rows of events, received up to clock, with due_at where a reminder has become due."""
    by_time = Window.partitionBy("session_id").orderBy("received_at")
    so_far, before = by_time.rowsBetween(Window.unboundedPreceding, 0), by_time.rowsBetween(Window.unboundedPreceding, -1)
    silent_from = F.col("received_at") + F.lit(silence)
    pause = F.coalesce(F.lead("received_at").over(by_time), F.lit(clock).cast("timestamp_ntz")) > silent_from
    left_cart = (F.max("last_step").over(so_far) > 0) & ~F.max("closed").over(so_far)
    rows = known.unionByName(session_rows(events)).withColumn("due", F.coalesce(pause & left_cart, F.lit(False)))
    # What comes after the first reminder changes nothing.
    return (
        rows.withColumn("reminded", F.coalesce(F.max("due").over(before), F.lit(False)))
        .where("not reminded")
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.max("received_at").alias("received_at"),
            F.max("last_step").alias("last_step"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.max(F.col("closed") | F.col("due")).alias("closed"),
            F.max(F.when(F.col("due"), silent_from)).alias("due_at"),
        )
    )


def _stored_sessions(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The sessions as the last batch before batch_id left them; closed ones keep no more than their name and time."""
    numbers = sorted(int(n.partition("=")[2]) for n in child_names(spark, root) if n.startswith("batch_id="))
    last = next((n for n in reversed(numbers) if n < batch_id and is_committed(spark, f"{root}/batch_id={n}")), None)
    if last is None:
        return spark.createDataFrame([], SESSION)
    kept = [F.when(~F.col("closed"), F.col(c)).alias(c) for c in ("user_id", "last_step", "items")]
    return spark.read.schema(SESSION).parquet(f"{root}/batch_id={last}").select("session_id", "received_at", "closed", *kept)


def cart_reminders_stream(stream: DataFrame, target: str, checkpoint: str, silence: dt.timedelta = SILENCE, available_now: bool = True) -> StreamingQuery:
    """Append the reminders of a stream of log rows, which arrive in received_at order, to the Parquet folder target, each once.

    Rows without a session only move the clock. What is known of the sessions is kept in the checkpoint folder.
    """
    root = f"{checkpoint.rstrip('/')}/sessions"
    written: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = batch.agg(F.max("received_at")).first()[0]
        sessions = cart_reminders(_stored_sessions(spark, root, batch_id), batch, clock, silence)
        written.append(write_batch_once(sessions, root, batch_id))
        due = spark.read.schema(sessions.schema).parquet(written[-1]).where("due_at is not null")
        if path_exists(spark, target):
            # A batch that was stopped halfway runs again: what it has sent stays sent.
            due = due.join(spark.read.schema(REMINDER).parquet(target).select("session_id"), "session_id", "left_anti")
        due.select("session_id", "user_id", "due_at", "last_step", "items").write.mode("append").parquet(target)
        for path in written[:-2]:
            remove(spark, path)
            written.remove(path)

    return run_batches(stream, handle, checkpoint, available_now)
