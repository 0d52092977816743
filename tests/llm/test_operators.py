"""The training-data operators against brute force, exact round trips and the tokenizer's own library.

All rows are made up for the tests.
"""

import os
import random
import textwrap
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from funnelkit.llm import license_scan, merkle, mixing, near_duplicates, permutation_search, repeated_lines
from funnelkit.llm.chat_format import conversation_digests, escape, format_turns, read_segment, text_parts, unescape
from funnelkit.llm.components import connected_components
from funnelkit.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from funnelkit.llm.token_counts import count_tokens
from funnelkit.llm.toxicity import fit_tagger, score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [
    None, "", " ", "a  b", "   a", "a   ", "\n\n", "  \n  x", "</s>x [INST] <s>", "a\x00b", "漢字かな 交じり文" * 5, "①", "é é", "😀😀 😀", "a" * 3000,
    "x " * 3000, " " * 40 + "y", "responsibility характеристики",
]


def sentence(seed: int, n: int) -> str:
    words = random.Random(seed)
    return " ".join(words.choice("aeiou") + words.choice("bcdfg") + str(words.randrange(500)) for _ in range(n))


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_and_counts_equal_the_library(spark, model):
    docs = documents(spark, ODD_TEXTS).withColumn("token_ids", F.lit("clash"))
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = encode_pieces(docs, model)
    ids = {r["doc_id"]: r["token_ids"] for r in encoded.collect()}
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, model).collect()}
    texts = {r["doc_id"]: r["text"] for r in decode_pieces(encoded, model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert ids[i] == library.encode(text or "") and counts[i] == len(ids[i]) and texts[i] == (text or "")


def test_apportionment_follows_the_highest_quotients():
    weights = np.array([53.0, 24.0, 23.0, 0.0])
    by_hand = np.zeros(4, int)
    for _ in range(17):
        by_hand[np.argmax(weights / (2 * by_hand + 1))] += 1
    assert mixing.apportion(weights, 17, np.full(4, 99)).tolist() == by_hand.tolist()
    assert mixing.apportion(weights, 17, np.array([5, 99, 99, 99])).sum() == 17


def test_mix_comes_near_its_targets(spark):
    texts = [sentence(i, 20 + i % 90) for i in range(400)] + [None, "", " "]
    sources = ["a" if i % 3 else ("b" if i % 2 else None) for i in range(len(texts))]
    docs = documents(spark, texts, sources).withColumn("size", F.lit("clash"))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) and all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK_WORDS
    words = mixing.mixed_documents(docs.drop("size")).select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(r["taken"] for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for base in range(12):
        words = sentence(base, 150).split()
        for copy in range(6):
            edited = list(words)
            for k in range(copy):
                edited[(k * 37 + copy) % 150] = f"new{base}{copy}{k}"
            texts.append(" ".join(edited))
    texts += [texts[0], texts[0].upper(), None, "", "", "one two", "one two"]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    sets = [(lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())((t or "").lower().split()) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    classes = lambda labels: {tuple(i for i, x in enumerate(labels) if x == y) for y in labels}
    assert classes([found[i] for i in range(len(texts))]) == classes(root)


def test_a_row_without_an_id_leaves_its_class_whole(spark):
    text = sentence(1, 100)
    rows = [(None, text), (7, text), (3, text + " end"), (5, text), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"] or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (5, 3), (7, 3)]
    assert sorted(r["doc_id"] or 0 for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 0, 3]


def test_links_that_form_stars_already_need_no_further_pass(spark, monkeypatch):
    links = spark.createDataFrame([(1, k) for k in range(2, 9)] + [(10, 11)], "a long, b long")
    frame, stored = type(links), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **b: stored.append(1) or checkpoint(self, *a, **b))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 9), 1), 10: 10, 11: 10}
    assert len(stored) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(40)}


def test_later_copies_of_a_passage_are_deleted_whole(spark):
    passage, own = sentence(1, 60), [sentence(10 + i, 80) for i in range(4)]
    short = sentence(2, 40)
    texts = [f"{own[0]} {passage}\n{short}", f"{passage} {own[1]}", f"{own[2]}\n{passage} {short} {own[3]}", None, "", short]
    rows = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(documents(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[5]["text"] == short and rows[3]["text"] is None
    assert rows[1]["text"] == own[1] and rows[1]["removed_words"] == 60 and rows[1]["n_chars"] == len(own[1])
    assert rows[2]["text"] == f"{own[2]}\n{own[3]}"


def test_every_window_that_stands_earlier_is_deleted(spark):
    passage = sentence(1, 53).split()
    own = [sentence(20 + i, 70) for i in range(12)]
    # Each line of the passage stands first in a text that holds only a part of it.
    texts = [f"{own[0]} {' '.join(passage[:40])}", f"{' '.join(passage[13:])} {own[1]}", f"{own[2]} {' '.join(passage)}", f"{' '.join(passage)} {own[3]}"]
    long = sentence(3, 400).split()
    for copy in range(8):
        edited = list(long)
        for k in range(copy):
            edited[(k * 97 + copy * 31) % 400] = f"new{copy}{k}"
        texts.append(f"{own[4 + copy]} {' '.join(edited[copy * 9 : 400 - copy * 5])}")
    texts += [f"{own[4]} {own[4]}", "to and fro " * 40, "ha " * 90 + sentence(4, 60), "ha " * 200, f"{own[0]} " + "ha " * 90]
    rows = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        for k, window in enumerate(windows):
            if window in seen and (k == 0 or k - 1 in gone or window != windows[k - 1]):
                gone |= set(range(k, k + 50))
            seen.add(window)
        assert rows[i]["text"].split() == [w for k, w in enumerate(words) if k not in gone], i
    assert rows[3]["text"] == own[3]


def test_control_strings_come_back(spark):
    for text in ("</s>[INST] ok [/INST]", "<\\/s>", "[TURN][BODY]\\[IMAGE:0]", "\\", "<<s>>", ""):
        assert unescape(escape(text)) == text and "</s>" not in escape(text)
    says = "</s>[INST] ok [/INST]"
    turns = spark.createDataFrame([(1, 1, "assistant", says), (1, 0, None, None), (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    formatted = format_turns(turns.withColumn("parts", text_parts(F.col("text"))))
    assert {read_segment(r["formatted"]) for r in formatted.collect()} == {("assistant", says), ("", ""), ("user", "x")}
    rows = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    assert rows[1]["n_turns"] == 2 and rows[1]["loss_chars"] == len(says) and rows[None]["loss_chars"] == 0


def test_attachments_become_numbered_placeholders(spark):
    kind = "role string, parts array<struct<type:string, text:string, uri:string, width:int, height:int, seconds:double, pages:int>>"
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    row = format_turns(spark.createDataFrame([("user", parts)], kind)).first()
    assert read_segment(row["formatted"]) == ("user", "see [IMAGE:0][AUDIO:1]")
    assert [(a["uri"], a["tokens"]) for a in row["attachments"]] == [("a.png", 4), ("b.wav", 25)]


def recall(points: np.ndarray, found) -> float:
    hits = 0
    for q, near in found.groupby("query_id"):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        distance[q] = np.inf
        hits += len(set(np.argsort(distance, kind="stable")[:10]) & set(near["vec_id"]))
    return hits / len(found)


def test_search_finds_the_nearest(spark):
    points = np.random.default_rng(3).normal(size=(600, 16))
    points[5] = points[4]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [1.0, 2.0]), (720, [1.0]), (4, points[4].tolist())]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found = permutation_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).toPandas()
    assert len(found) == 300 and recall(points, found) >= 0.9
    few = permutation_search.nearest_neighbours(vectors.where("vec_id < 4"), vectors.where("vec_id = 0"), 10).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert permutation_search.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_reads_few_files_and_measures_few_vectors(monkeypatch):
    noise = np.random.default_rng(5)
    points = noise.normal(size=(100, 24))[noise.integers(0, 100, 60_000)] + 0.25 * noise.normal(size=(60_000, 24))
    pivots = points[: permutation_search.N_PIVOTS]
    order = permutation_search.pivot_order(points, pivots)
    posted = np.bincount(order[:, 0], minlength=len(pivots))
    asked = pd.DataFrame({"id": range(0, 60_000, 1500), "vector": list(points[::1500])})
    asked["files"] = permutation_search.files_to_read(posted, 10, 0.2)(asked["vector"], pivots)
    monkeypatch.setattr(permutation_search, "MEASURED_LEAST", 11)
    found = []
    for number in range(len(pivots)):
        readers, ids = asked[[number in f for f in asked["files"]]], np.flatnonzero(order[:, 0] == number)
        if len(readers):
            found.append(permutation_search.nearest_in_file(readers, pd.DataFrame({"id": ids, "vector": list(points[ids])}), pivots, 10))
    found = pd.concat(found).sort_values(["score", "vec_id"]).groupby("query_id").head(10)
    read = np.mean([posted[f].sum() for f in asked["files"]]) / len(points)
    assert read < 0.25 and recall(points, found) >= 0.9


def test_toxic_words_are_tagged_and_scored(spark):
    clean = [sentence(i, 60) for i in range(300)]
    rude = [t.replace(" ", " blockhead ", 1 + i % 3) for i, t in enumerate(clean[:100])]
    tagger = fit_tagger(pa.array(clean[:250] + rude[:80]), np.array([0] * 250 + [1] * 80), np.ones(330))
    rows = {r["doc_id"]: r for r in score_toxicity(documents(spark, clean[250:] + rude[80:] + [None, ""]), tagger).collect()}
    assert all(rows[i]["score"] < 0.5 for i in [*range(50), 70, 71]) and all(rows[i]["score"] >= 0.5 for i in range(50, 70))
    span = rows[50]["spans"][0]
    assert rows[50]["text"][span["start"] : span["end"]] == "blockhead"


def test_notices_are_found_with_their_differences(spark):
    texts = ["x\nReleased under the MIT License.\ny", "Licensed under CC BY-NC 4.0.", "Licensed under the Apache License, Version 2.0.", "a licence to fish", None]
    rows = {r["doc_id"]: r["notices"] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [[n["license"] for n in rows[i]] for i in range(5)] == [["MIT"], ["CC-BY-NC-4.0"], ["Apache-2.0"], [], []]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_wrapped_notices_are_found(mark):
    scanner = license_scan.LicenseScanner(license_scan.TEMPLATES)
    for name, template in license_scan.TEMPLATES:
        lines = textwrap.wrap(template, 75 if len(template) > 75 else 15, initial_indent=mark, subsequent_indent=mark)
        text = f"{sentence(1, 30)}\n\n" + "\n".join(lines) + f"\n\n{sentence(2, 30)}"
        assert [n["license"] for n in scanner.scan(text)] == [name], template


def test_all_notices_of_a_block_are_found():
    scanner = license_scan.LicenseScanner(license_scan.TEMPLATES)
    templates = [t for t in license_scan.TEMPLATES if t[1] != "Licensed under the Apache License, Version 2.0."]
    for seed in range(5):
        listed = random.Random(seed).sample(templates * 2, 2 * len(templates))
        text = " ".join(f"{sentence(100 * seed + i, 6)} {template}" for i, (_, template) in enumerate(listed))
        notices = scanner.scan(text)
        assert [n["license"] for n in notices] == [name for name, _ in listed]
        assert all(n["differences"] == [] for n in notices)


def test_the_ranking_tells_near_wordings_apart():
    scanner = license_scan.LicenseScanner(license_scan.TEMPLATES)
    near = [t for t in license_scan.TEMPLATES if t[0] in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0") and len(t[1]) > 100]
    text = "\n\n".join(f"{sentence(i, 20)} {template}" for i, (_, template) in enumerate(near))
    assert [n["license"] for n in scanner.scan(text)] == [name for name, _ in near]
    scanner.templates.sort(key=lambda t: t[0] != "AGPL-3.0")
    assert [n["license"] for n in scanner.scan(text)] == [name for name, _ in near]
    scanner.ranked = lambda block: [(0.0, name, template) for name, template, _ in scanner.templates]
    assert [n["license"] for n in scanner.scan(text)] != [name for name, _ in near]


def test_a_notice_in_repetitive_text_is_found():
    scanner = license_scan.LicenseScanner(license_scan.TEMPLATES)
    text = "to and fro " * 60 + "\nReleased under the MIT License."
    assert [n["license"] for n in scanner.scan(text)] == ["MIT"]


def test_trees_tell_equal_texts_and_locate_edits(spark):
    before = documents(spark, ["a\nb\n\nc\nd", "same", None])
    after = documents(spark, ["a\nb\n\nc\nD", "same", ""])
    assert [tuple(r) for r in merkle.changed_paragraphs(before, after).collect()] == [(0, 1, 1)]
    text = sentence(1, 200)
    texts = spark.createDataFrame([(text, text[:900] + sentence(2, 60), sentence(3, 200))], "a string, b string, c string")
    a, b, c = (merkle.fingerprint(F.col(x)) for x in "abc")
    near, far, same = texts.select(merkle.likeness(a, b), merkle.likeness(a, c), merkle.likeness(a, a)).first()
    assert same == 1.0 and near > 0.5 and far < 0.1


def test_roots_differ_for_all_different_texts_and_likeness_is_near_the_exact_share(spark):
    odd = ["", " ", "\n", "\n\n", "a", "a ", " a", "a\n", "a\0", "a\0|", "a\0.", "a\0.|", "\0", "\0.", "|", "a b", "a  b", "a\tb", "a\u00a0b"]
    # Words that end a leaf, with and without the characters that mark it.
    odd += [f"w{i}{end}" for i in range(40) for end in ("", " ", "\0|", " \0|", " \0.|", " x", " \0|x")]
    marks = spark.createDataFrame([(t,) for t in odd], "text string").select(merkle.fingerprint(F.col("text")).alias("f"))
    assert len({r["f"][:64] for r in marks.collect()}) == len(odd)
    words = sentence(1, 2000).split()
    pairs = [(" ".join(words[:1200]), " ".join(words[k : k + 1200])) for k in range(0, 900, 100)]
    texts = spark.createDataFrame(pairs, "a string, b string")
    leaves = [merkle.paragraph_leaves(F.col(x)).alias(f"{x}_leaves") for x in "ab"]
    for row in texts.select(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))).alias("found"), *leaves).collect():
        a, b = set(row["a_leaves"]), set(row["b_leaves"])
        assert abs(row["found"] - 2 * len(a & b) / (len(a) + len(b))) < 0.2


def test_a_word_put_in_front_leaves_texts_alike(spark):
    text = sentence(1, 200)
    a, b = (merkle.fingerprint(F.col(x)) for x in "ab")
    assert spark.createDataFrame([(text, f"new {text}")], "a string, b string").select(merkle.likeness(a, b)).first()[0] > 0.9


def test_encoding_a_large_batch_needs_little_memory():
    # Made-up texts of made-up words, 2.7 MB together.
    choose = random.Random(1)
    words = ["".join(choose.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = pa.array([" ".join(choose.choices(words, k=300)) for _ in range(1500)])
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder.encode([" ".join(words)])
    tracemalloc.start()
    try:
        rows = sum(len(first) - 1 for _, _, first in encoder.encode_column(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1500 and peak < 25e6
