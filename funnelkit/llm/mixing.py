"""Mix sources to target weights, by apportioning equal-token blocks to them.

Targets are shared out by weight; the budget becomes blocks of BLOCK_WORDS words, which the
sources receive one by one for their highest quotient target / (2 * blocks + 1) (the Sainte-Laguë
method). Each source passes its blocks on to its shards in the same way, by shard size. A shard's
documents stand in a seeded random order that cuts its words into blocks; the first ones are taken,
after all blocks have been taken as often as the quota allows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.columns import beside_own_columns

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 4_000_000  # so many words are put in order by one task
MAX_REPEATS = 3


def apportion(weights: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Integer shares of seats by highest quotients weight / (2 * share + 1), none above `most`.

    Equal quotients go to the earlier entry. Starts from the rounded exact shares, which are
    near the result, and hands out or takes back the difference.
    """
    weights, most = np.asarray(weights, float), np.asarray(most, np.int64)
    seats = int(min(seats, most[weights > 0].sum()))
    if seats <= 0:
        return np.zeros(len(weights), np.int64)
    share = np.minimum(np.floor(weights / weights.sum() * seats + 0.5).astype(np.int64), most)
    missing = seats - int(share.sum())
    if missing > 0:
        queue = [(-w / (2 * s + 1), i) for i, (w, s, m) in enumerate(zip(weights, share, most)) if w > 0 and s < m]
    else:
        queue = [(w / (2 * s - 1), -i) for i, (w, s) in enumerate(zip(weights, share)) if s > 0]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        _, i = heapq.heappop(queue)
        i = abs(i)
        share[i] += 1 if missing > 0 else -1
        if missing > 0 and share[i] < most[i]:
            heapq.heappush(queue, (-weights[i] / (2 * share[i] + 1), i))
        elif missing < 0 and share[i] > 0:
            heapq.heappush(queue, (weights[i] / (2 * share[i] - 1), -i))
    return share


def share_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float = MAX_REPEATS) -> np.ndarray:
    """Share the sum of sizes by weight; what a source would get above max_repeats times its size goes to the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    most, target, free = sizes * max_repeats, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        left = sizes.sum() - target[~free].sum()
        target[free] = left * weights[free] / weights[free].sum()
        above = free & (target > most)
        if not above.any():
            break
        target[above] = most[above]
        free &= ~above
    return target


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Words, a never-null name of the source, and the seeded place in line of every row."""
    return (
        docs.withColumn("_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-")))
        .withColumn("_line", F.xxhash64(F.lit(seed), "doc_id", "_size"))
    )


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """One row per shard of a source: what the mix takes of it.

    Sources in order of code points, null last, have the weights in turn. Columns: _source,
    _shards (of the source), _shard, source_size, target, _rounds (times that every document is
    taken), and _cut and _cut_words: documents with a smaller _line are taken once more, those at
    the cut by so many words. One row per source passes through the driver, as the table of weights does.
    """
    spark = docs.sparkSession
    sized = _sized(docs, seed).groupBy("_source", "_line").agg(F.sum("_size").alias("words"), F.count("*").alias("rows"))
    sized = sized.checkpoint()
    sources = sized.groupBy("_source").agg(F.sum("words").alias("size")).toPandas()
    sources = sources.sort_values("_source", key=lambda s: s.map(lambda x: (x == "-", x))).reset_index(drop=True)
    sources["target"] = share_targets(sources["size"], np.resize(np.array(weights, float), len(sources)))
    blocks = -(-sources["size"].to_numpy() // BLOCK_WORDS)
    most = blocks * MAX_REPEATS
    full = sources["target"].to_numpy() >= MAX_REPEATS * sources["size"].to_numpy()
    quota = np.where(full, most, 0)
    rest = sources["target"].to_numpy()[~full]
    quota[~full] = apportion(rest, max(round(rest.sum() / BLOCK_WORDS), int(rest.sum() > 0)), most[~full])
    plan = spark.createDataFrame(
        [
            (s, int(n), float(t), int(q), max(1, -(-int(n) // SHARD_WORDS)))
            for s, n, t, q in zip(sources["_source"], sources["size"], sources["target"], quota)
        ],
        "_source string, source_size long, target double, quota long, _shards int",
    )
    lined = sized.join(plan, "_source").withColumn("_shard", F.pmod("_line", "_shards").cast("int"))
    keys = ["_source", "_shard"]
    shards = lined.groupBy(*keys, "_shards", "source_size", "target", "quota").agg(F.sum("words").alias("words"))

    def to_shards(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("_shard")
        blocks = -(-source["words"].to_numpy() // BLOCK_WORDS)
        source["blocks"] = apportion(source["words"].to_numpy(), int(source["quota"].iloc[0]), blocks * MAX_REPEATS)
        return source

    shards = shards.groupBy("_source").applyInPandas(to_shards, shards.withColumn("blocks", F.lit(0).cast("long")).schema)
    all_blocks = F.ceil(F.col("words") / BLOCK_WORDS)
    shards = shards.withColumn("_rounds", F.when(all_blocks > 0, F.floor(F.col("blocks") / all_blocks)).otherwise(0)).withColumn(
        "extra", (F.col("blocks") - F.col("_rounds") * all_blocks) * BLOCK_WORDS
    )
    before = F.coalesce(F.sum("words").over(Window.partitionBy(*keys).orderBy("_line").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (
        lined.select(*keys, "_line", "words", "rows")
        .withColumn("before", before)
        .join(shards.select(*keys, "extra"), keys)
        .where((F.col("before") <= F.col("extra")) & (F.col("before") + F.col("words") > F.col("extra")))
        .groupBy(*keys)
        .agg(F.min(F.struct("_line", F.floor((F.col("extra") - F.col("before")) / F.col("rows")).alias("words"))).alias("cut"))
    )
    return shards.join(cut, keys, "left").select(
        *keys, "_shards", "source_size", "target", F.col("_rounds").cast("int"), F.col("cut._line").alias("_cut"), F.col("cut.words").alias("_cut_words")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """docs with the columns size, source_size, target and taken, the words that the mix takes of each row.

    docs has doc_id, text and source. A null text has no words. A source's rows are taken up to
    its target, at most MAX_REPEATS times each, and the same ones on every run; rows with the same doc_id
    and size are taken alike. Columns named like the new ones are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("size", "source_size", "target", "taken")])
    plan = plan_mix(docs, weights, seed).checkpoint()
    counts = plan.select("_source", "_shards").distinct()
    rows = _sized(docs, seed).join(counts, "_source").withColumn("_shard", F.pmod("_line", "_shards").cast("int"))
    once_more = (
        F.when(F.col("_cut").isNull(), 0)
        .when(F.col("_line") < F.col("_cut"), F.col("_size"))
        .when(F.col("_line") == F.col("_cut"), F.least("_size", "_cut_words"))
        .otherwise(0)
    )
    return (
        rows.join(plan.drop("_shards"), ["_source", "_shard"])
        .withColumn("taken", (F.col("_rounds") * F.col("_size") + once_more).cast("long"))
        .select(*docs.columns, F.col("_size").alias("size"), "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """The mixed documents themselves, with the columns of docs: a row for every time one is taken.

    The few documents at the edge of a quota are cut after the last word taken; an n_chars
    column follows the text. Documents without words are kept once. Other columns of docs stay as they are.
    """
    return beside_own_columns(docs, ("doc_id", "text", "source", "n_chars"), lambda d: _mixed_documents(d, weights, seed))


def _mixed_documents(docs: DataFrame, weights: tuple[float, ...], seed: int) -> DataFrame:
    mixed = mix_sources(docs, weights, seed)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    lengths = F.concat(F.array_repeat(F.lit(-1), whole), F.when(part > 0, F.array(part)).otherwise(F.expr("array()")).cast("array<int>"))
    word_ends = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    cut = F.when(F.col("_words") < 0, F.col("text")).otherwise(F.array_join(F.slice(F.split("text", word_ends), 1, F.greatest("_words", F.lit(1))), ""))
    out = mixed.withColumn("_words", F.explode(lengths)).withColumn("text", cut)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_words") < 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
