"""The cleaning job: raw event log -> analysis-ready sessions in funnel order.

Stages, in order (each is also usable alone):

    dedupe_events           drop exact copies over the nine log columns
    standardize_timestamps  read the mixed time texts into one minute-precision form
    order_funnel_events     number each session's events in funnel order and move
                            times forward so they never decrease along that order
    filter_valid_funnels    keep the sessions whose known steps are exactly 1..k

Deduplication compares the raw time text, so one event written in two time formats
survives twice; it is deliberately not repeated after parsing.

Scale. Sessions are the unit of every window, so a session is always processed
whole. Ordinary sessions are hash-partitioned by session_id once: that single
shuffle serves deduplication, the ordering window and the validity test. A session
larger than `heavy_session_rows` (a crawler, a stuck client, a shared id) would make
one task sort it alone, so such sessions take a second route: they are cut into
chunks of one funnel step and one minute, each chunk is ranked on its own, and the
chunks' row counts and latest times are turned into per-chunk offsets by a small
window over the chunk table. Every heavy session takes this route, however many
there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.steps import (
    funnel_step,
    known_step,
    mask_is_complete_prefix,
    step_bit,
)
from funnelkit.functions.timestamps import with_event_time
from funnelkit.schemas import DEFAULT_STEPS, LOG_COLUMNS
from funnelkit.session import checkpoint_root

# Sessions with more rows than this are ranked in (step, minute) chunks.
HEAVY_SESSION_ROWS = 1_000_000

# Rows are counted per bucket of sessions before any session is counted by itself.
COUNT_BUCKETS = 16_384

# Order of a session's events: funnel step, recorded minute, then the remaining
# columns as tie-breakers so that the numbering is deterministic.
TIE_BREAK_COLUMNS = ["user_id", "item_id", "event_type", "platform", "device", "area", "order_value"]
FUNNEL_ORDER = ["funnel_step", "timestamp_std", *TIE_BREAK_COLUMNS]

ORDERED_COLUMNS = [
    "session_id",
    "user_id",
    "event_type",
    "funnel_step",
    "timestamp_std",
    "timestamp_funnel_aligned",
    "item_id",
    "platform",
    "device",
    "area",
    "order_value",
    "funnel_row_num",
]
CLEANED_COLUMNS = [*ORDERED_COLUMNS, "funnel_step_num"]


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


# ---------------------------------------------------------------- stage 1: dedupe


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct nine-column log row (nulls equal), plus rn = 1.

    Runs as a hash aggregate, so copies collapse map-side before the shuffle.
    """
    return events.select(*LOG_COLUMNS).dropDuplicates().withColumn("rn", F.lit(1).cast("long"))


# ---------------------------------------------------------------- stage 2: times


def standardize_timestamps(unique: DataFrame, on_invalid: str = "error") -> DataFrame:
    """Adds parsed_ts (timestamp_ntz) and timestamp_std ('yyyy-MM-dd HH:mm' text).

    Drops no row. Texts in no known shape give nulls; texts in a known shape that name
    no real time fail the job (on_invalid='error') or give nulls (on_invalid='null').
    """
    return with_event_time(unique, on_invalid)


# ---------------------------------------------------------------- stage 3: order


def heavy_sessions(events: DataFrame, min_rows: int = HEAVY_SESSION_ROWS) -> DataFrame:
    """The sessions with more than min_rows rows.

    Per-session counts are a partial aggregate, one small row per session and map task.
    """
    return (
        events.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(min_rows))
        .select(F.col("session_id").alias("_heavy_session"))
    )


def split_sessions(df: DataFrame, heavy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of ordinary sessions, rows of heavy sessions); a null session_id is a session."""
    cond = F.col("session_id").eqNullSafe(F.col("_heavy_session"))
    return df.join(heavy, cond, "left_anti"), df.join(heavy, cond, "left_semi")


def stored_heavy_sessions(events: DataFrame, min_rows: int = HEAVY_SESSION_ROWS) -> DataFrame:
    """The list of heavy_sessions, stored, so that jobs over the same log can share it.

    Only a bucket of sessions with more than min_rows rows can hold a heavy session, so the sessions of all
    other buckets are never counted one by one.
    """
    checkpoint_root(events.sparkSession)
    bucket = F.pmod(F.xxhash64("session_id"), F.lit(COUNT_BUCKETS)).cast("int")
    full = events.groupBy(bucket.alias("_bucket")).count().where(F.col("count") > F.lit(min_rows)).select("_bucket").checkpoint()
    return heavy_sessions(events.join(F.broadcast(full), bucket == F.col("_bucket"), "left_semi"), min_rows).checkpoint()


def split_by_size(
    df: DataFrame, heavy_session_rows: int = HEAVY_SESSION_ROWS, heavy: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """(ordinary rows, heavy rows or None when no session is heavy).

    The heavy list is stored first, so a log without heavy sessions gets a plan with no
    heavy route at all, and Spark knows the list's size when it plans the joins. Pass the
    raw log's list as heavy where df is derived from it: otherwise df is worked out once more to count it.
    """
    heavy = stored_heavy_sessions(df, heavy_session_rows) if heavy is None else heavy
    return (df, None) if heavy.isEmpty() else split_sessions(df, heavy)


def session_parts(
    events: DataFrame, heavy_session_rows: int = HEAVY_SESSION_ROWS, heavy: DataFrame | None = None
) -> list[DataFrame]:
    """A log cut into one or two parts that hold whole sessions: the ordinary sessions, each in
    one partition, and the heavy ones, if there are any.

    Whatever groups or orders the first part by session_id, or by more columns with it, moves no row again.
    """
    normal, heavy = split_by_size(events, heavy_session_rows, heavy)
    return [normal.repartition("session_id"), *([] if heavy is None else [heavy])]


def together(parts: Sequence[DataFrame]) -> DataFrame:
    """All rows of the parts."""
    return reduce(DataFrame.unionByName, parts)


def with_funnel_step(df: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    return df.withColumn("funnel_step", funnel_step(F.col("event_type"), steps))


def steps_seen(step_num: Column) -> Column:
    """Aggregate: bit k-1 set when known step k is among the rows."""
    return F.bit_or(step_bit(step_num))


def rank_by_window(df: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """funnel_row_num and timestamp_funnel_aligned with one window per whole session.

    The same pass gives _mask, the session's known steps (see steps_seen).
    """
    w = Window.partitionBy("session_id").orderBy(*_asc(FUNNEL_ORDER))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.select(
        "*",
        F.row_number().over(w).cast("long").alias("funnel_row_num"),
        F.max("timestamp_std").over(running).alias("timestamp_funnel_aligned"),
        steps_seen(known_step(F.col("funnel_step"), steps)).over(whole).alias("_mask"),
    )


def rank_by_chunks(df: DataFrame) -> DataFrame:
    """Same result as rank_by_window without sorting any session in one task.

    A chunk is one (session, funnel_step, minute). Rows are numbered inside their
    chunk; each chunk gets the number of rows in earlier chunks of its session and the
    latest minute up to and including it (a window over the chunk table, whose size
    per session is bounded by steps x minutes of the session's span, not by its rows).
    Every row of a chunk shares the chunk's aligned time, since times only move forward.
    """
    chunk = ["session_id", "funnel_step", "timestamp_std"]
    inside = Window.partitionBy(*chunk).orderBy(*_asc(TIE_BREAK_COLUMNS))
    ranked = df.withColumn("_rank_in_chunk", F.row_number().over(inside))
    across = Window.partitionBy("session_id").orderBy(
        F.col("funnel_step").asc(), F.col("timestamp_std").asc_nulls_last()
    )
    offsets = (
        df.groupBy(*chunk)
        .agg(F.count(F.lit(1)).alias("_chunk_rows"))
        .select(
            F.col("session_id").alias("_c_session"),
            F.col("funnel_step").alias("_c_step"),
            F.col("timestamp_std").alias("_c_minute"),
            F.coalesce(
                F.sum("_chunk_rows").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_rows_before"),
            F.max("timestamp_std")
            .over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            .alias("timestamp_funnel_aligned"),
        )
    )
    cond = (
        F.col("session_id").eqNullSafe(F.col("_c_session"))
        & (F.col("funnel_step") == F.col("_c_step"))
        & F.col("timestamp_std").eqNullSafe(F.col("_c_minute"))
    )
    return ranked.join(offsets, cond).select(
        *df.columns,
        (F.col("_rows_before") + F.col("_rank_in_chunk")).cast("long").alias("funnel_row_num"),
        "timestamp_funnel_aligned",
    )


def order_funnel_events(
    standardized: DataFrame,
    steps: Sequence[str] = DEFAULT_STEPS,
    sort: bool = False,
    heavy_session_rows: int = HEAVY_SESSION_ROWS,
    heavy: DataFrame | None = None,
    in_chunks: bool | None = None,
    with_mask: bool = False,
) -> DataFrame:
    """Numbers each session's events in funnel order and aligns their times.

    funnel_step is 1..n for the funnel's event types and 999 otherwise. Within a
    session (null session_id rows form one group), rows are ordered by funnel_step,
    timestamp_std, user_id, item_id, event_type, platform, device, area, order_value,
    ascending, nulls last. funnel_row_num is the 1-based position;
    timestamp_funnel_aligned is the running maximum of timestamp_std in that order.
    heavy: the heavy sessions, if they are known (see split_by_size). in_chunks: True for a part that holds only
    heavy sessions and False for one that holds none (see session_parts); by default they are told apart here.
    with_mask: keep each session's _mask for filter_valid_funnels; only where in_chunks is False.
    """
    df = with_funnel_step(standardized, steps)
    if in_chunks is None:
        normal, heavy = split_by_size(df, heavy_session_rows, heavy)
        out = rank_by_window(normal, steps).drop("_mask")
        if heavy is not None:
            out = out.unionByName(rank_by_chunks(heavy))
    else:
        out = rank_by_chunks(df) if in_chunks else rank_by_window(df, steps)
    out = out.select(*ORDERED_COLUMNS, *(["_mask"] if with_mask else []))
    return out.orderBy("session_id", "funnel_row_num") if sort else out


# ---------------------------------------------------------------- stage 4: validity


def with_step_num(df: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    return df.withColumn("funnel_step_num", known_step(F.col("funnel_step"), steps))


def step_masks(df: DataFrame) -> DataFrame:
    """(session_id, _mask): bit k-1 set when the session has known step k."""
    return (
        df.where(F.col("funnel_step_num").isNotNull())
        .groupBy("session_id")
        .agg(steps_seen(F.col("funnel_step_num")).alias("_mask"))
    )


def filter_valid_funnels(
    ordered: DataFrame, steps: Sequence[str] = DEFAULT_STEPS, in_chunks: bool = True
) -> DataFrame:
    """Keeps every row of the sessions whose known steps are exactly 1..k.

    Time order and repeats do not matter; a lone first step is valid; a session with
    no known step, and rows with a null session_id, are dropped. Unknown-event rows of
    a valid session stay. The per-session mask is a partial aggregate, so heavy
    sessions pre-aggregate before the shuffle; the semi join is left to AQE, which
    splits skewed partitions. With in_chunks=False, for rows without heavy sessions, a window
    over each session takes their place, which moves no row of a session that is in one partition. Rows
    that bring their session's _mask need no window.
    """
    df = with_step_num(ordered, steps)
    if not in_chunks:
        if "_mask" not in df.columns:
            df = df.withColumn("_mask", steps_seen(F.col("funnel_step_num")).over(Window.partitionBy("session_id")))
        kept = F.col("session_id").isNotNull() & mask_is_complete_prefix(F.col("_mask"))
        return df.where(kept).select(*CLEANED_COLUMNS)
    valid = (
        step_masks(df.where(F.col("session_id").isNotNull()))
        .where(mask_is_complete_prefix(F.col("_mask")))
        .select(F.col("session_id").alias("_valid_session"))
    )
    return df.join(valid, F.col("session_id") == F.col("_valid_session"), "left_semi").select(*CLEANED_COLUMNS)


def session_quality(ordered: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """(session_id, min_step, max_step, distinct_steps) over each session's known steps."""
    df = with_step_num(ordered, steps).where(F.col("funnel_step_num").isNotNull())
    return df.groupBy("session_id").agg(
        F.min("funnel_step_num").alias("min_step"),
        F.max("funnel_step_num").alias("max_step"),
        F.bit_count(F.bit_or(step_bit(F.col("funnel_step_num")))).cast("long").alias("distinct_steps"),
    )


# ---------------------------------------------------------------- the whole job


def _clean_part(unique: DataFrame, steps: Sequence[str], on_invalid: str, in_chunks: bool) -> DataFrame:
    ordered = order_funnel_events(standardize_timestamps(unique, on_invalid), steps, in_chunks=in_chunks, with_mask=not in_chunks)
    return filter_valid_funnels(ordered, steps, in_chunks)


def _clean_ordinary(raw: DataFrame, steps: Sequence[str], on_invalid: str, deduplicated: bool = False) -> DataFrame:
    # One hash partitioning by session_id serves the dedupe aggregate (its keys include
    # session_id), both ordering windows and the validity window: a single shuffle.
    spread = raw.repartition("session_id")
    return _clean_part(spread if deduplicated else dedupe_events(spread), steps, on_invalid, in_chunks=False)


def _clean_heavy(raw: DataFrame, steps: Sequence[str], on_invalid: str, deduplicated: bool = False) -> DataFrame:
    return _clean_part(raw if deduplicated else dedupe_events(raw), steps, on_invalid, in_chunks=True)


def clean_events(
    events: DataFrame,
    steps: Sequence[str] = DEFAULT_STEPS,
    on_invalid: str = "error",
    heavy_session_rows: int = HEAVY_SESSION_ROWS,
    deduplicated: bool = False,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Raw log -> cleaned events: dedupe, standardise times, order and align, keep valid funnels.

    Equal to filter_valid_funnels(order_funnel_events(standardize_timestamps(
    dedupe_events(events)))), planned so that ordinary sessions need one shuffle.
    deduplicated: events hold no repeated row, so that stage is left out.
    """
    raw = events.select(*LOG_COLUMNS)
    normal, heavy = split_by_size(raw, heavy_session_rows, heavy)
    cleaned = _clean_ordinary(normal, steps, on_invalid, deduplicated)
    if heavy is not None:
        cleaned = cleaned.unionByName(_clean_heavy(heavy, steps, on_invalid, deduplicated))
    return cleaned


__all__ = [
    "CLEANED_COLUMNS",
    "ORDERED_COLUMNS",
    "clean_events",
    "dedupe_events",
    "filter_valid_funnels",
    "heavy_sessions",
    "order_funnel_events",
    "rank_by_chunks",
    "rank_by_window",
    "session_parts",
    "session_quality",
    "split_by_size",
    "split_sessions",
    "standardize_timestamps",
    "stored_heavy_sessions",
    "together",
]
