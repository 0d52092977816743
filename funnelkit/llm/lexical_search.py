"""Ranked lexical search for many queries at once, with exact integer scores.

Queries share terms, and a query's score is a sum over its terms, so sums that several queries need are
worked out once. Pairs of terms that stand together in most queries become one node, then pairs of such nodes, until no pair is
shared: a graph of partial sums. Every batch of documents fills the graph's nodes from the terms up,
and each query adds up the few nodes that are left to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.words import LETTERS, Words, find_words, in_pieces

QUERIES = 1000  # are answered in one pass over the documents
BATCH_DOCS = 512  # have their partial sums in memory at a time
LAST_ID = np.iinfo(np.int64).max  # stands for a missing doc_id


def terms_of(texts: pa.Array) -> Words:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; only A to Z are lower-cased."""
    return find_words(pc.ascii_lower(pc.fill_null(texts, "")), LETTERS)


@dataclass
class SharedSums:
    """Queries as sums of shared nodes.

    terms: sorted hashes of all query terms. copies: the term behind each of the lowest nodes; a term that a query repeats has
    several. joins: per round, the pairs of nodes that make the next nodes. nodes and first: query i adds up nodes[first[i]:first[i + 1]].
    """

    terms: np.ndarray
    copies: np.ndarray
    joins: list[np.ndarray]
    nodes: np.ndarray
    first: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """A row per query from a row of values per term; columns are documents."""
        sums = np.empty((len(self.copies) + sum(map(len, self.joins)), values.shape[1]), np.int64)
        done = len(self.copies)
        sums[:done] = values[self.copies]
        for pairs in self.joins:
            sums[done : done + len(pairs)] = sums[pairs[:, 0]] + sums[pairs[:, 1]]
            done += len(pairs)
        out = np.zeros((len(self.first) - 1, values.shape[1]), np.int64)
        filled = np.diff(self.first) > 0
        if filled.any():
            out[filled] = np.add.reduceat(sums[self.nodes], self.first[:-1][filled], axis=0)
        return out


def share_sums(queries: list[np.ndarray]) -> SharedSums:
    """Find the graph of partial sums for queries given by their terms' hashes, with repeats."""
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *queries]))
    uses: dict[tuple[int, int], list[int]] = {}
    for i, query in enumerate(queries):
        for term, count in zip(*np.unique(np.searchsorted(terms, query), return_counts=True)):
            for copy in range(count):
                uses.setdefault((int(term), copy), []).append(i)
    copies = np.array([term for term, _ in uses], np.int64)
    shared = [k for k, by in enumerate(uses.values()) if len(by) > 1]
    needs = np.zeros((len(shared), len(queries)), np.float32)
    for row, k in enumerate(shared):
        needs[row, list(uses.values())[k]] = 1
    numbers, joins, next_node = np.array(shared, np.int64), [], len(copies)
    left: list[tuple[int, np.ndarray]] = [(k, np.array(by)) for k, by in enumerate(uses.values()) if len(by) == 1]
    while len(needs):
        together = needs @ needs.T
        np.fill_diagonal(together, 0)
        free, pairs = np.ones(len(needs), bool), []
        for a in np.argsort(-together.max(1), kind="stable"):
            b = int(np.argmax(together[a] * free)) if free[a] else a
            if b != a and free[b] and together[a, b] > 1:
                free[[a, b]] = False
                pairs.append((a, b))
        if not pairs:
            break
        a, b = np.array(pairs).T
        both = needs[a] * needs[b]
        needs[a] -= both
        needs[b] -= both
        joins.append(np.stack([numbers[a], numbers[b]], 1))
        needs = np.concatenate([needs, both])
        numbers = np.concatenate([numbers, next_node + np.arange(len(pairs))])
        next_node += len(pairs)
        used = needs.sum(1)
        left += [(int(numbers[k]), np.flatnonzero(needs[k])) for k in np.flatnonzero(used == 1)]
        needs, numbers = needs[used > 1], numbers[used > 1]
    left += [(int(k), np.flatnonzero(row)) for k, row in zip(numbers, needs)]
    owner = np.concatenate([np.zeros(0, np.int64), *(by for _, by in left)]).astype(np.int64)
    node = np.repeat(np.array([k for k, _ in left], np.int64), [len(by) for _, by in left])
    order = np.argsort(owner, kind="stable")
    return SharedSums(terms, copies, joins, node[order], np.searchsorted(owner[order], np.arange(len(queries) + 1)))


def _counted(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): length in terms of every document that has any, and how often it has which query terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in in_pieces(batch.column(1)):
                words = terms_of(part)
                hashes, rows = words.hashes, words.rows
                found = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                hit = terms[found] == hashes
                keys, counts = np.unique(rows[hit] * len(terms) + found[hit], return_counts=True)
                first = np.searchsorted(keys, np.arange(len(part) + 1) * len(terms))
                term, counts = (keys % len(terms)).astype(np.int32), counts.astype(np.int32)
                lists = [pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()) for x in (term, counts)]
                n = np.diff(words.first)
                out = pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])
                yield out.filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n long, terms binary, counts binary")


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The int32 numbers packed in a binary column, and the row of each."""
    lengths = pc.binary_length(column).to_numpy(zero_copy_only=False) // 4
    return np.frombuffer(b"".join(column.to_pylist()), np.int32), np.repeat(np.arange(len(column)), lengths)


def _documents_with(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each query term. One row per term reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column(0))[0], minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms)), pa.array(total)], ["term", "documents"])

    rows = counted.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(n_terms, np.int64)
    out[rows["term"].to_numpy()] = rows["documents"].to_numpy()
    return out


def best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Which of the candidates are the k best of their query: by score, then the smaller doc."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return order[place < k]


def _ranked(counted: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_all: int, k: int) -> DataFrame:
    """(query, doc_id, score): every task's k best documents of each query."""
    n_queries = len(sums.first) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [np.zeros(0, np.int64)] * 3
        least = np.zeros(n_queries, np.int64)  # a later document needs as much to be among the k best
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCS):
                batch = whole.slice(at, BATCH_DOCS)
                (term, row), (count, _) = _numbers(batch.column(2)), _numbers(batch.column(3))
                size = 100 - 75 + (75 * batch.column(1).to_numpy() * n_docs) // n_all
                count = count.astype(np.int64)
                values = np.zeros((len(sums.terms), batch.num_rows), np.int64)
                values[term, row] = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * size[row]))
                scores = sums.scores(values)
                query, doc = np.nonzero((scores > 0) & (scores >= least[:, None]))
                ids = pc.fill_null(batch.column(0), LAST_ID).to_numpy()
                top = [np.concatenate(pair) for pair in zip(top, (query, scores[query, doc], ids[doc]))]
                kept = best(*top, k)
                top = [x[kept] for x in top]
                full = np.bincount(top[0], minlength=n_queries) == k
                last = np.searchsorted(top[0], np.arange(n_queries), "right") - 1
                least[full] = top[1][last[full]]
        query, score, doc = top
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(doc, mask=doc == LAST_ID), pa.array(score)], ["query", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    rows = queries.toArrow()
    words = terms_of(rows["text"].combine_chunks())
    sums = share_sums(np.split(words.hashes, words.first[1:-1]))
    names = queries.sparkSession.createDataFrame(rows.drop_columns("text").append_column("query", pa.array(np.arange(rows.num_rows))))
    if not len(sums.terms):
        sums.terms = np.zeros(1, np.uint64)  # no term has this hash in practice, so nothing is found
    counted = _counted(docs, sums.terms).checkpoint()
    n_docs, n_all = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in _documents_with(counted, len(sums.terms))], np.int64)
    found = _ranked(counted, sums, weights, n_docs, max(n_all, 1), k)
    # Tasks' lists meet in parts first, so that no task gets those of a whole cluster for one query.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    for keys in (["query", part], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores above 0 for the text of every item.

    A document's score is the sum, over the item's terms with their repeats, of how rare a term is times how much of
    the document it makes up, in whole numbers, so runs agree to the last digit. Equal scores go to the smaller doc_id, a missing one last. Texts of items that
    share an item_id count as one text; a null item_id is an id like others. Null texts have no terms; an item without terms and an empty table give no rows. Terms are
    compared by 64-bit hashes.
    """
    texts = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    n_parts = -(-texts.count() // QUERIES) or 1
    parts = [_search(docs, texts.where(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == i), k) for i in range(n_parts)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found
