"""Nearest neighbours with a permutation index.

Every vector is represented by the order in which it sees a set of pivots, nearest first.
Vectors that are close see the pivots in nearly the same order. The index has one inverted file
per pivot, which posts the vectors that see this pivot first. A query reads the files of its own
nearest pivots only, ranks what they post by the footrule distance (the summed differences of
places), and measures the best of them exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.session import scratch_path

N_PIVOTS = 256
SAMPLE = 4 * N_PIVOTS  # vectors that pivots are taken from; the only sampled part, every vector is indexed
READ_SHARE = 0.6  # of all vectors, in the files that a query reads; vectors with clear clusters need far less
READ_LEAST = 2_000
MEASURED_SHARE = 0.1  # of a file's vectors that are measured exactly
MEASURED_LEAST = 50
SLICE_ROWS = 32_768


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct (id, vector) rows without null, zero or non-finite vectors."""
    good = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & F.coalesce(good, F.lit(False)))
        .distinct()
    )


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to N_PIVOTS different vectors from a sample of SAMPLE rows, the same on every run."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    different = {tuple(r["vector"]): None for r in sample}
    return np.array(list(different)[:N_PIVOTS])


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's pivots, nearest first (equal distances: lower pivot first)."""
    return np.argsort((pivots**2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable")


def pivot_places(order: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order."""
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return places


def files_to_read(posted: np.ndarray, k: int, read_share: float) -> Callable[[pd.Series, np.ndarray], pd.Series]:
    """For each query the files of its nearest pivots, as many as hold read_share of all vectors and more than k."""
    enough = min(posted.sum(), max(read_share * posted.sum(), READ_LEAST, k + 1))

    def files(vectors: pd.Series, pivots: np.ndarray) -> pd.Series:
        order = pivot_order(np.stack(vectors), pivots)
        read = np.argmax(np.cumsum(posted[order], axis=1) >= enough, axis=1) + 1
        return pd.Series([o[:n][posted[o[:n]] > 0].tolist() for o, n in zip(order, read)])

    return files


def nearest_in_file(queries: pd.DataFrame, file: pd.DataFrame, pivots: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest vectors of one file to each query, by footrule first and then exactly."""
    file = file.sort_values("id")
    ids, vectors = file["id"].to_numpy(), np.stack(file["vector"])
    # One row per pivot: the sum over pivots then runs along whole rows. It is at most N_PIVOTS squared / 2.
    places = np.ascontiguousarray(pivot_places(pivot_order(vectors, pivots)).T)
    wanted = np.stack(queries["vector"])
    asked = pivot_places(pivot_order(wanted, pivots)).T
    measured = min(len(ids), max(MEASURED_LEAST, int(np.ceil(MEASURED_SHARE * len(ids))), k + 1))
    apart = np.empty_like(places)
    rows, scores, lengths = [], [], []
    for q, query_id in enumerate(queries["id"]):
        np.abs(np.subtract(places, asked[:, q : q + 1], out=apart), out=apart)
        footrule = apart.sum(0, dtype=np.uint16).astype(np.int64)
        # Ties go to the smaller id, which comes first.
        best = np.argpartition(footrule * len(ids) + np.arange(len(ids)), measured - 1)[:measured]
        best = best[ids[best] != query_id]
        distance = np.sqrt(((vectors[best] - wanted[q]) ** 2).sum(1))
        top = np.lexsort((ids[best], distance))[:k]
        rows.append(best[top])
        scores.append(distance[top])
        lengths.append(len(top))
    return pd.DataFrame({"query_id": np.repeat(queries["id"].to_numpy(), lengths), "vec_id": ids[np.concatenate(rows)], "score": np.concatenate(scores)})


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    read_share: float = READ_SHARE,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query, by Euclidean distance.

    Both inputs have the same two columns; others are ignored. A query does not find its own id.
    Equal distances go to the smaller id. Rows whose vector is null, all zero, or holds null or
    non-finite numbers take no part, nor do vectors of another length than most; repeated rows count
    once. Fewer than k vectors: all are returned.

    The usable vectors are stored once in the session's shared folder. A file of more than about
    SLICE_ROWS vectors is cut into slices, and queries into blocks of that size: a task holds one
    slice and one block, whatever the input's size, and returns k rows per query.
    """
    spark = vectors.sparkSession
    stored = scratch_path(spark, "vectors")
    usable_vectors(vectors, id_column, vector_column).write.parquet(stored)
    vectors = spark.read.parquet(stored)
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("vector") == lengths["n"])
    queries = usable_vectors(queries, id_column, vector_column).where(F.size("vector") == lengths["n"])

    pivots = choose_pivots(vectors)
    first_pivot = F.pandas_udf(lambda v: pd.Series(pivot_order(np.stack(v), pivots)[:, 0]) if len(v) else pd.Series([], dtype=int), "int")
    indexed = vectors.withColumn("file", first_pivot("vector"))
    posted = np.zeros(len(pivots), np.int64)
    for row in indexed.groupBy("file").count().collect():
        posted[row["file"]] = row["count"]
    files = files_to_read(posted, k, read_share)
    own_files = F.pandas_udf(lambda v: files(v, pivots) if len(v) else pd.Series([], dtype=object), "array<int>")

    slices = F.get(F.lit([int(n) for n in -(-posted // SLICE_ROWS)]), F.col("file"))
    n_blocks = -(-queries.count() // SLICE_ROWS) or 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    indexed = indexed.withColumn("slice", F.pmod(F.xxhash64("id"), slices)).withColumn("block", numbers(F.lit(n_blocks)))
    asked = queries.withColumn("file", F.explode(own_files("vector"))).withColumn("slice", numbers(slices))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))

    def search(_key, asked: pd.DataFrame, file: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or file.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_file(asked, file, pivots, k)

    part = ["file", "slice", "block"]
    near = asked.groupBy(*part).cogroup(indexed.groupBy(*part)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
