"""Navigation paths through the funnel by recorded time, a Markov model of them, and
session length profiles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.functions.rates import ratio
from funnelkit.operators.cleaning import HEAVY_SESSION_ROWS, split_by_size
from funnelkit.schemas import DEFAULT_STEPS

PATH_SEPARATOR = ">"


def previous_in_session(
    df: DataFrame,
    value: str,
    minute: str = "timestamp_std",
    seq: str = "funnel_row_num",
    heavy_session_rows: int = HEAVY_SESSION_ROWS,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Adds _previous: `value` of the preceding row of the session, in recorded order
    (minute ascending with nulls last, then seq), null for a session's first row.

    Ordinary sessions use one lag window per session. Heavy sessions (see
    cleaning.heavy_sessions) are cut into one-minute chunks: rows take the previous
    value inside their chunk, and a chunk's first row takes the last value of the
    session's previous chunk, found by a window over the chunk table (bounded by the
    session's span in minutes). seq must be unique within a session.
    """
    normal, heavy = split_by_size(df, heavy_session_rows, heavy)
    w = Window.partitionBy("session_id").orderBy(F.col(minute).asc_nulls_last(), F.col(seq).asc())
    ordinary = normal.withColumn("_previous", F.lag(value).over(w))
    if heavy is None:
        return ordinary
    chunk = ["session_id", minute]
    inside = Window.partitionBy(*chunk).orderBy(F.col(seq).asc())
    ranked = heavy.withColumn("_prev_in_chunk", F.lag(value).over(inside)).withColumn(
        "_first_in_chunk", F.row_number().over(inside) == 1
    )
    across = Window.partitionBy("session_id").orderBy(F.col(minute).asc_nulls_last())
    lasts = (
        heavy.groupBy(*chunk)
        .agg(F.max_by(value, seq).alias("_chunk_last"))
        .select(
            F.col("session_id").alias("_c_session"),
            F.col(minute).alias("_c_minute"),
            F.lag("_chunk_last").over(across).alias("_prev_chunk_last"),
        )
    )
    cond = F.col("session_id").eqNullSafe(F.col("_c_session")) & F.col(minute).eqNullSafe(F.col("_c_minute"))
    chunked = ranked.join(lasts, cond).withColumn(
        "_previous", F.when(F.col("_first_in_chunk"), F.col("_prev_chunk_last")).otherwise(F.col("_prev_in_chunk"))
    )
    return ordinary.unionByName(chunked.select(*df.columns, "_previous"))


def recorded_last(df: DataFrame, value: str, minute: str = "timestamp_std", seq: str = "funnel_row_num") -> DataFrame:
    """(session_id, _last): `value` of each session's last row in recorded order, unread times last (a partial aggregate)."""
    key = F.struct(F.col(minute).isNull().alias("_untimed"), F.col(minute), F.col(seq))
    return df.groupBy("session_id").agg(F.max_by(value, key).alias("_last"))


def funnel_path_counts(cleaned: DataFrame, facts: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Distinct recorded-time paths (repeats of one event type collapsed), how many
    sessions follow each and how many of those completed.

    Only the rows where the event type changes are kept, so the list gathered per
    session is the path itself, not the session's rows.
    """
    rows = cleaned.select("session_id", "event_type", "timestamp_std", "funnel_row_num")
    changes = previous_in_session(rows, "event_type", heavy=heavy).where(
        F.col("_previous").isNull() | (F.col("_previous") != F.col("event_type"))
    )
    paths = changes.groupBy("session_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("timestamp_std").isNull().alias("_late"),
                    F.col("timestamp_std"),
                    F.col("funnel_row_num"),
                    F.col("event_type"),
                )
            )
        ).alias("_steps")
    )
    named = paths.select(
        "session_id", F.array_join(F.col("_steps.event_type"), PATH_SEPARATOR).alias("path")
    )
    return (
        named.join(facts.select("session_id", "completed"), "session_id")
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("completed").alias("completed"))
        .withColumn("completion_rate", ratio("completed", "sessions"))
    )


START, CONVERTED, EXIT = "start", "converted", "exit"


def markov_moves(cleaned: DataFrame, facts: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """(from_state, to_state, moves) over all sessions' recorded paths of known steps."""
    known = cleaned.where(F.col("funnel_step_num").isNotNull()).select(
        "session_id", "event_type", "timestamp_std", "funnel_row_num"
    )
    moves = previous_in_session(known, "event_type", heavy=heavy).select(
        F.coalesce(F.col("_previous"), F.lit(START)).alias("from_state"), F.col("event_type").alias("to_state")
    )
    ends = (
        recorded_last(known, "event_type")
        .join(facts.select("session_id", "completed"), "session_id")
        .select(
            F.col("_last").alias("from_state"),
            F.when(F.col("completed"), F.lit(CONVERTED)).otherwise(F.lit(EXIT)).alias("to_state"),
        )
    )
    return moves.unionByName(ends).groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("moves"))


def absorption_probability(states: list[str], moves: dict[tuple[str, str], int], removed: str | None = None) -> dict[str, float]:
    """Probability of reaching CONVERTED from each transient state of the move counts.

    With `removed`, every move into that state goes to EXIT instead. Solved exactly
    with a linear system (I - Q) p = r over the transient states.
    """
    transient = [s for s in states if s not in (CONVERTED, EXIT)]
    index = {s: i for i, s in enumerate(transient)}
    n = len(transient)
    q = np.zeros((n, n))
    r = np.zeros(n)
    for s in transient:
        out = {t: c for (f, t), c in moves.items() if f == s}
        total = sum(out.values())
        if total == 0:
            continue
        for t, c in out.items():
            target = EXIT if t == removed else t
            if target == CONVERTED:
                r[index[s]] += c / total
            elif target in index:
                q[index[s], index[target]] += c / total
    p = np.linalg.lstsq(np.eye(n) - q, r, rcond=None)[0]
    return {s: float(p[index[s]]) for s in transient}


def funnel_markov_completion(spark: SparkSession, cleaned: DataFrame, facts: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Per visited step: visits, probability of ending in an order, and removal effect.

    The move counts are aggregated on the cluster; the resulting matrix has one row
    per state (the funnel's event types plus start, converted and exit), so the
    absorbing-chain solve runs on the driver over that bounded matrix.
    """
    counts = markov_moves(cleaned, facts, heavy).collect()
    visits = (
        cleaned.where(F.col("funnel_step_num").isNotNull())
        .groupBy(F.col("event_type").alias("state"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .collect()
    )
    moves = {(r.from_state, r.to_state): int(r.moves) for r in counts}
    states = sorted({s for pair in moves for s in pair} | {START})
    base = absorption_probability(states, moves)
    p_start = base.get(START, 0.0)
    rows = []
    for r in sorted(visits, key=lambda x: x.state):
        removed = absorption_probability(states, moves, removed=r.state).get(START, 0.0)
        effect = None if p_start == 0 else 1.0 - removed / p_start
        rows.append((r.state, int(r.visits), base.get(r.state), effect))
    schema = T.StructType(
        [
            T.StructField("state", T.StringType()),
            T.StructField("visits", T.LongType()),
            T.StructField("completion_probability", T.DoubleType()),
            T.StructField("removal_effect", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


DURATION_BANDS = (("0_to_5", 5), ("5_to_30", 30), ("30_to_120", 120))


def session_length_distribution(cleaned: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """Sessions and completions by (number of events, recorded-duration band)."""
    per = cleaned.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp_std").alias("_first"),
        F.max("timestamp_std").alias("_last"),
        (F.max("funnel_step_num") == F.lit(len(steps))).alias("completed"),
    )
    fmt = F.lit("yyyy-MM-dd HH:mm")
    minutes = F.timestamp_diff("MINUTE", F.to_timestamp_ntz("_first", fmt), F.to_timestamp_ntz("_last", fmt))
    band = F.when(F.col("_first").isNull(), F.lit("no_time"))
    for name, limit in DURATION_BANDS:
        band = band.when(minutes < F.lit(limit), F.lit(name))
    band = band.otherwise(F.lit("over_120"))
    return per.groupBy("events", band.alias("duration_band")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.coalesce("completed", F.lit(False))).alias("completed")
    )
