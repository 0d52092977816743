"""Validating loaders: read a raw table with its declared schema, keep passing rows in a
typed table and set the rest aside with a reason.

Validation is a per-row projection (no shuffle) for the event log; dimension tables
also check their key, which they can afford since they are small by nature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.functions.rates import numeric_bound
from funnelkit.schemas import LOG_COLUMNS, TABLE_RULES, TABLE_SCHEMAS, TableRules
from funnelkit.sources.sinks import CSV_READ_OPTIONS, write_snapshot


@dataclass
class LoadResult:
    accepted: DataFrame
    rejected: DataFrame
    report: DataFrame
    missing_dates: DataFrame | None = None


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with a declared schema, never inferring one.

    fmt is 'parquet' or 'csv'. CSV files need a header naming the declared columns
    (checked, in any line ending); a value that does not fit its declared type fails
    the read instead of silently turning into null.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def _too_long(col: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(col)) > F.lit(limit), F.lit(False))


def _out_of_range(col: str, precision: int, scale: int) -> Column:
    bound = numeric_bound(precision, scale)
    return F.coalesce(F.abs(F.col(col)) >= bound, F.lit(False))


# Order of the event-log rules; a quarantined row carries the first one it breaks.
EVENT_RULE_ORDER = (
    "null_session",
    "long_session",
    "long_user",
    "long_event_type",
    "long_platform",
    "long_device",
    "long_area",
    "order_value_range",
)


def event_reason(rules: TableRules = TABLE_RULES["order_events"]) -> Column:
    """The first declared limit an event row breaks, or null when it passes."""
    lim = rules.max_length
    checks = [
        ("null_session", F.col("session_id").isNull()),
        ("long_session", _too_long("session_id", lim["session_id"])),
        ("long_user", _too_long("user_id", lim["user_id"])),
        ("long_event_type", _too_long("event_type", lim["event_type"])),
        ("long_platform", _too_long("platform", lim["platform"])),
        ("long_device", _too_long("device", lim["device"])),
        ("long_area", _too_long("area", lim["area"])),
        ("order_value_range", _out_of_range("order_value", *rules.numeric_range["order_value"])),
    ]
    expr = None
    for name, broken in checks:
        expr = (F.when if expr is None else expr.when)(broken, F.lit(name))
    return expr


def validate_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows typed with order_value decimal(8,2), quarantined rows with reason)."""
    cols = [*LOG_COLUMNS, "received_at"]
    checked = raw.select(*cols, event_reason().alias("reason"))
    passing = checked.where(F.col("reason").isNull()).select(
        *[F.col(c).try_cast("decimal(8,2)").alias(c) if c == "order_value" else F.col(c) for c in cols]
    )
    quarantined = checked.where(F.col("reason").isNotNull())
    return passing, quarantined


def load_order_events(
    spark: SparkSession, source: str, target: str, quarantine: str, fmt: str = "parquet"
) -> LoadResult:
    """Validate the raw log at source into a typed table and a quarantine.

    A CSV log may lack received_at, which is then null. Both targets are snapshots: an existing one is never overwritten. Every input row
    lands in exactly one of them.
    """
    schema = TABLE_SCHEMAS["order_events"]
    if fmt == "csv" and "received_at" not in spark.read.option("header", "true").csv(source).columns:
        nine = T.StructType([f for f in schema if f.name != "received_at"])
        raw = read_declared(spark, source, nine, fmt).withColumn("received_at", F.lit(None).cast(schema["received_at"].dataType))
    else:
        raw = read_declared(spark, source, schema, fmt)
    passing, quarantined = validate_events(raw)
    write_snapshot(passing, target)
    write_snapshot(quarantined, quarantine)
    accepted = spark.read.parquet(target)
    rejected = spark.read.parquet(quarantine)
    report = (
        accepted.select(F.lit("passed").alias("outcome"))
        .unionByName(rejected.select(F.col("reason").alias("outcome")))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return LoadResult(accepted, rejected, report)


MALFORMED = "malformed"
PASSED = "passed"


def read_delivered_log(spark: SparkSession, source: str) -> DataFrame:
    """The nine-column CSV log, typed, with `record`, the text of a malformed record, whose other columns are null.

    source is a file or a folder of files. Each file's header names the nine columns, in the order of the first file's; one that lacks a column stops the
    load. A record is malformed if it has not nine fields, or an item_id or order_value that is no number. Quoted line
    breaks belong to their field, so a file is read by one task: deliver large logs as many files.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    names = reader.csv(source).columns
    if sorted(names) != sorted(LOG_COLUMNS):
        raise ValueError(f"the header must name the columns {', '.join(LOG_COLUMNS)}; it names {', '.join(names)}")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_broken"]])
    rows = reader.schema(schema).option("enforceSchema", "false").option("columnNameOfCorruptRecord", "_broken").csv(source)
    types = {f.name: f.dataType for f in TABLE_SCHEMAS["order_events"]} | {"order_value": T.DecimalType(38, 2)}
    typed = {n: F.col(n) if types[n] == T.StringType() else F.col(n).try_cast(types[n]) for n in LOG_COLUMNS}
    unread = [F.col(n).isNotNull() & typed[n].isNull() for n in ("item_id", "order_value")]
    record = F.when(F.col("_broken").isNotNull(), F.col("_broken")).when(unread[0] | unread[1], F.to_csv(F.struct(*names)))
    rows = rows.withColumn("record", record)
    return rows.select(*[F.when(F.col("record").isNull(), typed[n]).alias(n) for n in LOG_COLUMNS], "record")


def load_order_events_csv(spark: SparkSession, source: str, target: str) -> LoadResult:
    """Load the delivered CSV log into target in one pass, partitioned by outcome: passed, malformed, or the first rule that a record breaks.

    target is a snapshot: an existing one is never overwritten. Every record lands in exactly one partition. Passing rows have
    order_value as decimal(8,2); quarantined ones keep their values as CSV text in `record`.
    """
    rows = read_delivered_log(spark, source)
    outcome = F.when(F.col("record").isNotNull(), F.lit(MALFORMED)).otherwise(F.coalesce(event_reason(), F.lit(PASSED)))
    checked = rows.withColumn("outcome", outcome)
    text = F.when((F.col("outcome") != PASSED) & F.col("record").isNull(), F.to_csv(F.struct(*LOG_COLUMNS))).otherwise(F.col("record"))
    checked = checked.withColumns({"record": text, "order_value": F.col("order_value").try_cast("decimal(8,2)")})
    write_snapshot(checked, target, partition_by=("outcome",))
    stored = spark.read.schema(checked.schema).parquet(target)
    accepted = stored.where(F.col("outcome") == PASSED).select(*LOG_COLUMNS)
    rejected = stored.where(F.col("outcome") != PASSED).select(F.col("outcome").alias("reason"), "record")
    return LoadResult(accepted, rejected, stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")))


def dimension_reason(df: DataFrame, rules: TableRules) -> Column:
    """First broken rule of a dimension row: nulls, lengths, numeric ranges, then key."""
    expr = None

    def add(cond: Column, name: str) -> None:
        nonlocal expr
        expr = (F.when if expr is None else expr.when)(cond, F.lit(name))

    for c in rules.not_null:
        add(F.col(c).isNull(), f"null_{c}")
    for c, limit in rules.max_length.items():
        add(_too_long(c, limit), f"long_{c}")
    for c, (p, s) in rules.numeric_range.items():
        add(_out_of_range(c, p, s), f"{c}_range")
    if rules.primary_key:
        add(F.col("_key_rows") > 1, "duplicate_key")
    return expr


def validate_dimension(raw: DataFrame, rules: TableRules) -> tuple[DataFrame, DataFrame]:
    """(accepted distinct rows, rejected distinct rows with reason) of a dimension table.

    Exact repeats collapse to one row; a key found in more than one distinct row
    rejects all of them.
    """
    cols = raw.columns
    rows = raw.distinct()
    if rules.primary_key:
        rows = rows.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(rules.primary_key)))
    checked = rows.withColumn("reason", dimension_reason(rows, rules))
    accepted = checked.where(F.col("reason").isNull()).select(*cols)
    rejected = checked.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return accepted, rejected


def load_dimension(
    spark: SparkSession, name: str, source: str, target: str, rejects: str, fmt: str = "parquet"
) -> LoadResult:
    """Validate a dimension table into a typed table and a rejects table (both snapshots)."""
    raw = read_declared(spark, source, TABLE_SCHEMAS[name], fmt)
    accepted, rejected = validate_dimension(raw, TABLE_RULES[name])
    write_snapshot(accepted, target)
    write_snapshot(rejected, rejects)
    acc = spark.read.parquet(target)
    rej = spark.read.parquet(rejects)
    report = (
        acc.select(F.lit("accepted").alias("outcome"))
        .unionByName(rej.select(F.col("reason").alias("outcome")))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    gaps = missing_dates(acc) if name == "daily_weather" else None
    return LoadResult(acc, rej, report, gaps)


def missing_dates(weather: DataFrame) -> DataFrame:
    """Calendar dates between the first and last weather date that have no row."""
    bounds = weather.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    every = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias("date")
    )
    return every.join(weather.select("date").distinct(), "date", "left_anti")
