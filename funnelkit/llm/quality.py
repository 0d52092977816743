"""Quality of documents from random-indexing word vectors and a small neural network.

Every word has an index vector, a few signs at places chosen by its hash. Its word vector is the sum
of the index vectors of the words around it, wherever it stands in the corpus, so words that are used
alike have similar vectors. A document is the pool of its words' vectors, which a two-layer
network turns into a probability; the last labelled documents set the network's temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.words import LETTERS, NOT_SPACE, find_words, in_pieces, mix

TABLE = 1 << 14  # words are numbered by their hash, so the vectors of any corpus have this many rows
SIZE = 32
SIGNS = 2  # of an index vector
REACH = 2  # words on either side that count as around a word
POOLED = SIZE + 2
HIDDEN = 32
SAMPLE_ROWS = 20_000  # at most so many labelled documents are learned from
ROUNDS = 400


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, first): the words of all texts in order, text i's being numbers[first[i]:first[i + 1]].

    Runs of letters and digits are words, and so are runs of signs between them.
    """
    kinds = [find_words(texts, LETTERS), find_words(texts, NOT_SPACE & ~LETTERS)]
    start = np.concatenate([k.start for k in kinds])
    order = np.argsort(start, kind="stable")
    numbers = (np.concatenate([k.hashes for k in kinds]) & np.uint64(TABLE - 1)).astype(np.int32)
    return numbers[order], kinds[0].first + kinds[1].first


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """(places, signs) of every word number's index vector, a row per sign."""
    drawn = mix(np.arange(TABLE, dtype=np.uint64) + np.arange(1, SIGNS + 1, dtype=np.uint64)[:, None] * np.uint64(TABLE))
    return (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1, -1)


def surroundings(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the index vectors around every word number, over some texts."""
    places, signs = _index_vectors()
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cells, values = [], []
    for step in range(1, REACH + 1):
        together = rows[step:] == rows[:-step]
        a, b = numbers[:-step][together].astype(np.int64), numbers[step:][together].astype(np.int64)
        for word, near in ((a, b), (b, a)):
            for k in range(SIGNS):
                cells.append(word * SIZE + places[k][near])
                values.append(signs[k][near])
    return np.bincount(np.concatenate(cells), np.concatenate(values), TABLE * SIZE).astype(np.int64).reshape(TABLE, SIZE)


def unit_vectors(sums: np.ndarray) -> np.ndarray:
    """Word vectors of length 1 without what all words have in common: their mean surroundings, which common words make up."""
    length = np.sqrt((sums.astype(float) ** 2).sum(1, keepdims=True))
    vectors = sums / np.maximum(length, 1)
    vectors -= (vectors * length).sum(0) / max(length.sum(), 1)
    return (vectors / np.maximum(np.sqrt((vectors**2).sum(1, keepdims=True)), 1e-9)).astype(np.float32)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """The word vectors of all whole texts, of unit length. TABLE rows reach the driver, whatever the corpus."""
    names = [f"v{i}" for i in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TABLE, SIZE), np.int64)
        for batch in batches:
            for _, part in in_pieces(batch.column(0)):
                total += surroundings(*numbered_words(part))
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["word", *names])

    parts = docs.select("text").mapInArrow(run, ", ".join(f"{n} long" for n in ["word", *names]))
    sums = parts.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((TABLE, SIZE), np.int64)
    if sums.num_rows:
        vectors[sums["word"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], 1)
    return unit_vectors(vectors)


def pool(numbers: np.ndarray, first: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A row per text: the mean of its words' vectors, its length, and how alike neighbours are. Texts without words are all 0."""
    pooled = np.zeros((len(first) - 1, POOLED), np.float32)
    filled = np.diff(first) > 0
    if not filled.any():
        return pooled
    at, count = first[:-1][filled], np.diff(first)[filled]
    alike = np.zeros(len(numbers), np.float32)
    # One dimension after the other, so that the vectors' values stay in the processor's cache.
    for i, values in enumerate(np.ascontiguousarray(vectors.T)):
        own = values[numbers]
        pooled[filled, i] = np.add.reduceat(own, at) / count
        alike[1:] += own[1:] * own[:-1]
    alike[at] = 0
    pooled[:, SIZE] = np.sqrt((pooled[:, :SIZE] ** 2).sum(1))
    pooled[filled, SIZE + 1] = np.add.reduceat(alike, at) / np.maximum(count - 1, 1)
    return pooled


@dataclass
class QualityModel:
    """Word vectors and a network of two layers; temperature divides its output before it becomes a probability."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, pooled: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ inner + inner_bias) @ outer + outer_bias

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(pooled) / self.temperature, -30, 30)))


def _loss(output: np.ndarray, good: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(good, -output, output)).mean())


def fit_network(vectors: np.ndarray, pooled: np.ndarray, good: np.ndarray, seed: int = 11) -> QualityModel:
    """Learn from pooled documents. Every fifth is kept from the layers and sets the temperature."""
    good = np.asarray(good, bool)
    random = np.random.default_rng(seed)
    share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
    layers = [random.normal(0, 1 / 8, (POOLED, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    pooled = np.asarray(pooled, float).reshape(len(good), POOLED)
    last = np.arange(len(good)) % 5 == 4
    x, y = pooled[~last], good[~last]
    model = QualityModel(vectors, x.mean(0) if len(x) else np.zeros(POOLED), (x.std(0) if len(x) else 0) + np.full(POOLED, 1e-3), layers)
    if not 0 < y.sum() < len(y):
        return model
    x = (x - model.mean) / model.scale
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for t in range(1, ROUNDS + 1):
        inner, inner_bias, outer, outer_bias = layers
        hidden = np.tanh(x @ inner + inner_bias)
        wrong = (1 / (1 + np.exp(-np.clip(hidden @ outer + outer_bias, -30, 30))) - y) / len(y)
        back = wrong[:, None] * outer * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * inner, back.sum(0), hidden.T @ wrong + 1e-4 * outer, wrong.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] = layers[i] - 0.01 * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    model.layers = layers
    if last.any():
        output = model.output(pooled[last])
        model.temperature = float(min(np.geomspace(0.5, 10, 60), key=lambda t: _loss(output / t, good[last])))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Word vectors of all docs, and a network fitted on a repeatable sample of at most sample_rows labelled ones.

    labels has doc_id and quality (0 or 1; null: unlabelled). Only pooled vectors of the sample reach the driver.
    """
    vectors = learn_word_vectors(docs)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in in_pieces(batch.column(2)):
                rows = pool(*numbered_words(part), vectors)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, len(part)) for c in batch.columns[:2]), pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "quality", "pooled"]
                )

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
    rows = chosen.mapInArrow(run, "doc_id long, quality int, pooled binary").orderBy(F.xxhash64("doc_id"), "doc_id", "pooled").toArrow()
    pooled = np.frombuffer(b"".join(rows["pooled"].to_pylist()), np.float32).reshape(-1, POOLED)
    return fit_network(vectors, pooled, rows["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """docs with `score`, the probability that a document is good.

    Only the text is looked at, all of it. Null and empty texts have no words and share one score. A column named score is replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c != "score"])
    schema = docs.withColumn("score", F.lit(None).cast("double")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(pool(*numbered_words(part), model.vectors)) for _, part in in_pieces(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], schema.names)

    return docs.mapInArrow(run, schema)
