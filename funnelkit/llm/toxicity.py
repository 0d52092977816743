"""Toxic spans and scores from a linear-chain conditional random field.

The field tags each word of a sentence as clean or toxic from the word, its beginnings of
several lengths, and its neighbours' tags. Documents carry the labels; their words get theirs
by how clearly a word, or a beginning, keeps to toxic documents. Forward-backward marginals
give the spans, and their sums and maxima the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.words import LETTERS, Words, find_words, in_pieces

SAMPLE_ROWS = 3000  # at most so many labelled documents are learned from, half of them toxic if there are as many
BEGINNINGS = (4, 5, 6, 8, 10)  # bytes
SENTENCE_WORDS = 200  # longer sentences are cut
TABLE = 1 << 20  # features are numbered by their hash
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def word_features(words: Words) -> np.ndarray:
    """One row per feature kind: the number of each word's feature."""
    kinds = [words.hashes, *(words.prefix_hashes(n) for n in BEGINNINGS)]
    return np.stack([(k & np.uint64(TABLE - 1)).astype(np.int32) for k in kinds])


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of every sentence, in words; none crosses from one text to the next."""
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    after = words.data[np.minimum(words.end, len(words.data) - 1)]
    first = np.append(True, _STOP[after[:-1]])
    first[words.first[:-1][words.first[:-1] < len(first)]] = True
    start = np.flatnonzero(first)
    length = np.diff(np.append(start, len(first)))
    place = np.arange(len(first)) - np.repeat(start, length)
    start = np.flatnonzero(place % SENTENCE_WORDS == 0)
    return start, np.diff(np.append(start, len(first)))


def forward_backward(odds: np.ndarray, start: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of `toxic` at each word given the words up to it, and given those after it.

    odds: what each word itself says; moves[i, j]: weight of tag j after tag i. All sentences
    advance one word at a time, the longest first, so that those still running stand together.
    """
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    running = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), "right")
    ahead, back = np.empty_like(odds), np.ones_like(odds)
    (stay, turn), (calm, keep) = moves
    for t, n in enumerate(running):
        at = start[:n] + t
        if t:
            before = ahead[at - 1]
            ahead[at] = np.minimum(odds[at] * (turn + keep * before) / (stay + calm * before), 1e30)
        else:
            ahead[at] = odds[at]
    for t in range(len(running) - 1, 0, -1):
        at = start[: running[t]] + t
        later = odds[at] * back[at]
        back[at - 1] = (calm + keep * later) / (stay + turn * later)
    return ahead, back


@dataclass
class ToxicTagger:
    """Weights of the field (features not listed weigh 0) and of the document score."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    score_weights: np.ndarray

    def marginals(self, features: np.ndarray, start: np.ndarray, length: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Probability of `toxic` at each word, given its features and the sentences."""
        odds = np.full(features.shape[1], self.bias)
        for kind in features:
            odds += table[kind]
        ahead, back = forward_backward(np.exp(np.clip(odds, -30, 30)), start, length, self.moves)
        product = ahead * back
        return product / (1 + product)

    def table(self) -> np.ndarray:
        table = np.zeros(TABLE)
        table[self.features] = self.weights
        return table


def summaries(marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a document's score looks at: expected toxic words, the surest one, and their share of the text."""
    sums = np.concatenate([[0.0], np.cumsum(marginals)])
    expected = np.maximum(sums[first[1:]] - sums[first[:-1]], 0)
    filled = np.diff(first) > 0
    surest = np.zeros(len(first) - 1)
    if filled.any():
        surest[filled] = np.maximum.reduceat(marginals, first[:-1][filled])
    share = expected / np.sqrt(np.maximum(np.diff(first), 1))
    return np.stack([np.ones(len(surest)), np.log1p(expected), surest, share], 1)


def _fit_scores(x: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (toxic - p)) - 0.01 * w
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return w


def fit_tagger(texts: pa.Array, toxic: np.ndarray, importance: np.ndarray) -> ToxicTagger:
    """Learn from whole labelled texts; importance weighs them for the document score alone."""
    toxic = np.asarray(toxic, bool)
    counts = np.full((2, TABLE), 0.5)
    parts = []
    for at, part in in_pieces(texts):
        words = find_words(pa.compute.utf8_lower(part), LETTERS)
        features, rows = word_features(words), words.rows
        for label in (0, 1):
            chosen = toxic[at : at + len(part)][rows] == label
            pairs = np.unique((rows[chosen].astype(np.int64) * TABLE + features[:, chosen]).ravel())
            np.add.at(counts[label], pairs % TABLE, 1)
        start, length = sentences(words)
        parts.append((features, toxic[at : at + len(part)][rows], start, length, words.first))
    # How surely a feature keeps to toxic documents: log ratio of its shares, less one and a half standard errors.
    n = np.array([max((~toxic).sum(), 1), max(toxic.sum(), 1)]) + 1.0
    surely = np.log(counts[1] / n[1]) - np.log(counts[0] / n[0]) - 1.5 * np.sqrt(1 / counts[0] + 1 / counts[1])
    used = np.flatnonzero(surely > 0.5)
    number = np.full(TABLE, len(used), np.int32)
    number[used] = np.arange(len(used), dtype=np.int32)
    # Sentences with a telling feature, and every tenth of the others.
    xs, ys, lengths = [], [], []
    for features, in_toxic, start, length, _ in parts:
        if not len(start):
            continue
        own = number[features]
        tells = np.maximum.reduceat((own < len(used)).any(0), start) | (np.arange(len(start)) % 10 == 0)
        chosen = np.repeat(tells, length)
        xs.append(own[:, chosen])
        ys.append((in_toxic & (surely[features].max(0) > 1))[chosen])
        lengths.append(length[tells])
    weights, bias, moves = np.zeros(len(used) + 1), -4.0, np.zeros((2, 2))
    if xs and len(used):
        x, y, length = np.concatenate(xs, 1), np.concatenate(ys), np.concatenate(lengths)
        start = np.cumsum(length) - length
        weights, bias, moves = _fit_field(x, y, start, length, len(used))
    tagger = ToxicTagger(used, weights[:-1], bias, np.exp(moves), np.zeros(4))
    table = tagger.table()
    seen = [summaries(tagger.marginals(features, start, length, table), first) for features, _, start, length, first in parts]
    tagger.score_weights = _fit_scores(np.concatenate(seen), toxic, importance) if seen else np.array([-4.0, 0, 0, 0])
    return tagger


def _fit_field(x, y, start, length, n_features, rounds: int = 80) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximise the likelihood of the words' tags with Adam; the last feature number stands for none."""
    inner = np.ones(len(y), bool)
    inner[start] = False
    here = np.flatnonzero(inner)
    moved = np.zeros((2, 2))
    np.add.at(moved, (y[here - 1].astype(int), y[here].astype(int)), 1)
    p = np.zeros(n_features + 1 + 1 + 4)
    p[n_features + 1] = -4
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, rounds + 1):
        moves = np.exp(p[-4:].reshape(2, 2))
        odds = np.exp(np.clip(p[: n_features + 1][x].sum(0) + p[n_features + 1], -30, 30))
        ahead, back = forward_backward(odds, start, length, moves)
        marginal = ahead * back / (1 + ahead * back)
        left = y - marginal
        slope = np.zeros_like(p)
        for kind in x:
            slope[: n_features + 1] += np.bincount(kind, left, n_features + 1)
        slope[n_features] = 0
        slope[n_features + 1] = left.sum()
        later = odds[here] * back[here]
        joint = np.stack([moves[0, 0] + 0 * later, moves[0, 1] * later, moves[1, 0] * ahead[here - 1], moves[1, 1] * ahead[here - 1] * later])
        slope[-4:] = moved.ravel() - (joint / joint.sum(0)).sum(1)
        slope -= 0.1 * p
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        p += 0.2 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    p[n_features] = 0
    return p[: n_features + 1], float(p[n_features + 1]), p[-4:].reshape(2, 2)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicTagger:
    """Fit a tagger on a repeatable sample of at most sample_rows labelled documents.

    labels has doc_id and toxic (0 or 1; null: unlabelled). Only the sampled documents' texts reach the driver.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.xxhash64("doc_id")
    half = sample_rows // 2
    chosen = [known.where(F.col("toxic") == k).orderBy(place, "doc_id").limit(half) for k in (0, 1)]
    sample = chosen[0].unionAll(chosen[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy(place, "doc_id", "text").select("text", "toxic").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    taken = np.array([min(totals.get(k, 0), half) or 1 for k in (0, 1)])
    importance = np.array([totals.get(k, 0) for k in (0, 1)]) / taken
    texts = pa.compute.fill_null(rows["text"].combine_chunks(), "")
    return fit_tagger(texts, toxic, importance[toxic.astype(int)])


def score_toxicity(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """docs with `score` (0 to 1) and `spans`, the toxic words' character offsets with their marginals.

    Only the text is looked at, all of it. Null and empty texts get the score of a text without toxic words.
    Columns named score or spans are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("score", "spans")])
    new = "array<struct<start:int, end:int, marginal:double>>"
    schema = docs.withColumns({"score": F.lit(None).cast("double"), "spans": F.lit(None).cast(new)}).schema
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("marginal", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tagger.table()
        for batch in batches:
            scores, starts, ends, sure, per_row = [], [], [], [], []
            for _, part in in_pieces(batch.column("text")):
                words = find_words(pa.compute.utf8_lower(part), LETTERS)
                marginals = tagger.marginals(word_features(words), *sentences(words), table)
                scores.append(1 / (1 + np.exp(-np.clip(summaries(marginals, words.first) @ tagger.score_weights, -30, 30))))
                hit = np.flatnonzero(marginals >= 0.5)
                characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                row = np.searchsorted(words.first, hit, "right") - 1
                begin = characters[words.row_start[row]]
                starts.append(characters[words.start[hit]] - begin)
                ends.append(characters[words.end[hit]] - begin)
                sure.append(marginals[hit])
                per_row.append(np.bincount(row, minlength=len(part)))
            if not scores:
                continue
            values = [pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(sure))]
            spans = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(np.concatenate(per_row))]), pa.int32()), pa.StructArray.from_arrays(values, fields=list(span))
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores)), spans], schema.names)

    return docs.mapInArrow(run, schema)
