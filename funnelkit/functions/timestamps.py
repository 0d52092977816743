"""Reading the mixed event-time texts of the log.

Apps wrote event times in four shapes. The first shape a whole text matches wins:

    canonical  2026-01-05 11:30
    iso        2026-01-05T11:32:59
    upper      11:35AM, January 5th 2026      (12-hour clock, English month, ordinal day)
    lower      12:01pm,  January 5th 2026     (lower-case am/pm and loose spacing;
                                               accepted on order_complete events only)

A text in none of these shapes is "unparsed" and yields null. A text in one of the
shapes that names no real time (30 February, hour 25, month "Smarch") is "impossible":
the strict reading fails the job on it, the lenient reading yields null.

A 24-hour text that has its shape is cast as it stands. The fields of a 12-hour text are taken out by a
regular expression and go through integer arithmetic and make_timestamp_ntz. All times are zone-less, so no
session time zone or daylight-saving rule can shift a wall-clock time.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-text, case-sensitive shapes (\d is an ASCII digit, (?U:\s) any white space).
CANONICAL_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"
ISO_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
UPPER_RE = r"^\d{1,2}:\d{2}[AP]M, [A-Za-z]+ \d{1,2}(st|nd|rd|th) \d{4}\z"
LOWER_RE = r"^\d{1,2}:\d{2}(?U:\s)*[ap]m,(?U:\s)*[A-Za-z]+(?U:\s)+\d{1,2}(st|nd|rd|th)(?U:\s)+\d{4}\z"

# Field extraction for both 12-hour shapes (only applied to texts already classified).
TWELVE_HOUR_FIELDS_RE = r"^(\d{1,2}):(\d{2})(?U:\s)*([APap])[Mm],(?U:\s)*([A-Za-z]+)(?U:\s)+(\d{1,2})(?:st|nd|rd|th)(?U:\s)+(\d{4})\z"

# English month names, matched case-insensitively.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

FORMAT_CLASSES = ("canonical", "iso", "upper", "lower", "unparsed")

LOWER_SHAPE_EVENT = "order_complete"


def time_format(text: Column, event_type: Column) -> Column:
    """Name of the first shape the whole text matches, or 'unparsed'."""
    return (
        F.when(text.rlike(CANONICAL_RE), F.lit("canonical"))
        .when(text.rlike(ISO_RE), F.lit("iso"))
        .when(text.rlike(UPPER_RE), F.lit("upper"))
        .when((event_type == F.lit(LOWER_SHAPE_EVENT)) & text.rlike(LOWER_RE), F.lit("lower"))
        .otherwise(F.lit("unparsed"))
    )


def _int(c: Column) -> Column:
    # try_cast: Spark may evaluate a branch's fields for texts of another shape.
    return c.try_cast("int")


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def _month_number(name: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(months, F.lower(name))


def is_24h(fmt: Column) -> Column:
    """True for the shapes that Spark reads by itself."""
    return fmt.isin("canonical", "iso")


def time_parts(text: Column, fmt: Column) -> Column:
    """[year, month, day, hour, minute, a or p] of a classified 12-hour text, else null."""
    fields = F.regexp_replace(text, F.lit(TWELVE_HOUR_FIELDS_RE), F.lit("$6 $4 $5 $1 $2 $3"))
    return F.when(~is_24h(fmt) & (fmt != "unparsed"), F.split(fields, " "))


def time_fields(parts: Column) -> Column:
    """Struct(year, month, day, hour, minute) from the time_parts of a 12-hour text."""
    hour = _int(F.get(parts, 3))
    pm = F.upper(F.get(parts, 5)) == F.lit("P")
    return F.when(parts.isNotNull(), F.struct(
        _int(F.get(parts, 0)).alias("year"),
        _month_number(F.get(parts, 1)).alias("month"),
        _int(F.get(parts, 2)).alias("day"),
        F.when(hour.between(1, 12), (hour % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))).alias("hour"),
        _int(F.get(parts, 4)).alias("minute"),
    ))


def fields_are_real(fields: Column) -> Column:
    """True when the extracted fields name a real wall-clock time."""
    y, mo, d = fields["year"], fields["month"], fields["day"]
    h, mi = fields["hour"], fields["minute"]
    ok = (
        y.isNotNull()
        & mo.between(1, 12)
        & h.between(0, 23)
        & mi.between(0, 59)
        & (d >= 1)
    )
    return F.coalesce(ok & (d <= _days_in_month(y, mo)), F.lit(False))


def with_event_time(
    df: DataFrame,
    on_invalid: str = "error",
    text: str = "timestamp",
    event_type: str = "event_type",
    keep_format: bool = False,
) -> DataFrame:
    """Adds parsed_ts (timestamp_ntz) and timestamp_std ('yyyy-MM-dd HH:mm') read from text.

    parsed_ts keeps seconds where the text has them; timestamp_std is the time cut to
    the minute. on_invalid='error' fails on impossible times, 'null' turns them into
    nulls. With keep_format the shape class is kept as column time_format.

    The reading is staged in separate projections (shape, then fields, then time),
    each referring to the previous stage's columns, so every regular expression runs
    once per row and the expression trees stay small.
    """
    if on_invalid not in ("error", "null"):
        raise ValueError("on_invalid must be 'error' or 'null'")
    stages = _reading_stages(text, event_type, on_invalid)
    staged = df
    for columns in stages:
        staged = staged.withColumns(columns)
    out = staged
    if keep_format:
        out = out.withColumnRenamed("_fmt", "time_format")
    return out.drop("_fmt", "_parts", "_tf", "_read", "_time")


_STAGE_CACHE: dict[tuple, list[dict[str, Column]]] = {}


def _reading_stages(text: str, event_type: str, on_invalid: str) -> list[dict[str, Column]]:
    """The column expressions of each reading stage, built once per Spark context.

    Building them takes hundreds of calls into the JVM; the finished expressions are
    unresolved and can be reused by any DataFrame with the same column names.
    """
    active = SparkContext._active_spark_context
    key = (id(active._jsc) if active is not None else None, text, event_type, on_invalid)
    if key not in _STAGE_CACHE:
        f, fmt = F.col("_tf"), F.col("_fmt")
        made = F.when(fields_are_real(f), F.make_timestamp_ntz(f["year"], f["month"], f["day"], f["hour"], f["minute"], F.lit(0)))
        read = F.when(is_24h(fmt), F.col(text).try_cast("timestamp_ntz")).when(f.isNotNull(), made)
        time = F.col("_read")
        if on_invalid == "error":
            # Raised in the stage that both results are read from, so it cannot be pruned away.
            message = F.concat(F.lit("impossible event time: "), F.col(text))
            time = F.when(time.isNull() & (fmt != "unparsed"), F.raise_error(message).cast("timestamp_ntz")).otherwise(time)
        # 24-hour texts hold the standard form already, but for the T between day and time.
        written = F.format_string("%04d-%02d-%02d %02d:%02d", f["year"], f["month"], f["day"], f["hour"], f["minute"])
        iso = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 5))
        std = F.when(F.col("_time").isNotNull(), F.when(fmt == "canonical", F.col(text)).when(fmt == "iso", iso).otherwise(written))
        _STAGE_CACHE[key] = [
            {"_fmt": time_format(F.col(text), F.col(event_type))},
            {"_parts": time_parts(F.col(text), fmt)},
            {"_tf": time_fields(F.col("_parts"))},
            {"_read": read},
            {"_time": time},
            {"parsed_ts": F.col("_time"), "timestamp_std": std},
        ]
    return _STAGE_CACHE[key]


def text_to_ntz(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm' text (as written by timestamp_std) to a zone-less timestamp."""
    return F.make_timestamp_ntz(
        _int(F.substring(text, 1, 4)),
        _int(F.substring(text, 6, 2)),
        _int(F.substring(text, 9, 2)),
        _int(F.substring(text, 12, 2)),
        _int(F.substring(text, 15, 2)),
        F.lit(0),
    )


def monday_of(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def iso_day_of_week(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(day) + 5) % 7) + 1
