"""The dataset manifest and lexical search against plain versions, and the quality classifier on held-out labels.

Unless read from the test tables, rows are made up for the tests.
"""

import os
import re
from collections import Counter
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import quality
from funnelkit.llm.dataset_manifest import dataset_manifest, fold, row_digest
from funnelkit.llm.lexical_search import search_documents, share_sums
from test_operators import sentence

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()
FIELDS = ("doc_id", "lang", "n_chars", "text")


def leaf(row, **changes):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in ({**row, **changes}[f] for f in FIELDS)])


def root_and_proofs(nodes):
    """The plain version: the root and every node's siblings from below."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, node in enumerate(nodes):
            if (i ^ 1) < len(nodes):
                for leaf_number in owners[i]:
                    proofs[leaf_number].append(nodes[i ^ 1])
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        owners = [sum(owners[i : i + 2], []) for i in range(0, len(owners), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("steps", [1, 3, 12])
def test_manifest_equals_a_plain_tree(spark, steps):
    langs = ["en"] * 37 + ["fr"] * 8 + ["é"] + [None] * 3 + ["de"] * 5
    rows = [{"doc_id": 3 * i - 50 if i else None, "lang": l, "n_chars": i if i % 5 else None, "text": f"text é {i}" if i % 7 else None} for i, l in enumerate(langs)]
    rows.append(dict(rows[9]))  # a repeated row
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], "doc_id long, lang string, n_chars long, text string").repartition(5)
    docs = docs.withColumns({"group": F.lit("clash"), "place": F.lit("clash")})
    received = F.when(F.col("doc_id") % 4 == 0, row_digest("doc_id", "lang", F.col("n_chars") + 1, "text"))
    found = dataset_manifest(docs, row_digest(*FIELDS), received, keep_proofs=True, steps=steps).collect()
    by_lang, proofs = {}, {}
    for lang in sorted(set(langs), key=lambda l: (l is not None, (l or "").encode())):
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
        by_lang[lang], inner = root_and_proofs([leaf(r) for r in own])
        proofs[lang] = [(r, p) for r, p in zip(own, inner)]
    root, outer = root_and_proofs(list(by_lang.values()))
    want = []
    for (lang, own), above in zip(proofs.items(), outer):
        for row, proof in own:
            changed = row["doc_id"] is not None and row["doc_id"] % 4 == 0 and row["n_chars"] is not None
            want.append((row["doc_id"], leaf(row), by_lang[lang], root, H(*proof, *above), not changed))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r[:5]) + (r["verified"],)) for r in found)
    assert all(r["verified"] == (r["folded_root"] == root) and fold(r["leaf"], r["proof"]) == root for r in found)
    assert dataset_manifest(docs.limit(0), row_digest(*FIELDS)).count() == 0


def ranking(docs, items, k):
    """The plain version of the search."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(words(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, n_all = len(counts), sum(sum(c.values()) for c in counts.values())
    having = Counter(w for c in counts.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // n_all
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * having[w] + 1))) * (1000000000 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text))
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


def test_search_equals_a_plain_ranking(spark):
    docs = [(i, sentence(i % 70, 5 + i % 40) + (" The the É-é 1a_b" if i % 3 else " THE end")) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "the " * 3000)]
    items = [(i, f"{sentence(i, 30)} the the end {'É é' if i % 2 else ''}") for i in range(40)] + [(50, "nowhere"), (51, ""), (52, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7).withColumn("score", F.lit("clash"))
    found = search_documents(table, spark.createDataFrame(items, "item_id int, text string"), 10)
    assert sorted(tuple(r) for r in found.collect()) == ranking(docs, items, 10)
    assert search_documents(table.limit(0), spark.createDataFrame(items, "item_id int, text string")).count() == 0


def test_shared_sums_are_worked_out_once():
    rng = np.random.default_rng(5)
    queries = [np.sort(rng.integers(0, 60, 40)).astype(np.uint64) for _ in range(30)] + [np.zeros(0, np.uint64)]
    sums = share_sums(queries)
    values = rng.integers(0, 1000, (len(sums.terms), 9))
    plain = [sum((values[np.searchsorted(sums.terms, t)] for t in q), np.zeros(9, np.int64)) for q in queries]
    assert (sums.scores(values) == np.stack(plain)).all()
    assert len(sums.nodes) + sum(map(len, sums.joins)) < sum(map(len, queries)) / 1.5


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.learn_quality(docs, labels.where(~held))
    rows = quality.score_quality(docs, model).join(labels.where(held), "doc_id").select("score", "quality").collect()
    kept = {q: [r["score"] >= 0.3 for r in rows if r["quality"] == q] for q in (0, 1)}
    assert np.mean(kept[1]) > 0.95 and np.mean(kept[0]) < 0.3
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "x " * 50000)], "doc_id long, text string").withColumn("score", F.lit("clash"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(odd, model).collect()}
    assert scores[1] == scores[2] == scores[3] and all(0 <= s <= 1 for s in scores.values())
    assert quality.score_quality(odd.limit(0), model).count() == 0
    unlearned = quality.learn_quality(docs.limit(0), labels.limit(0))
    assert 0 <= quality.score_quality(odd, unlearned).first()["score"] <= 1
