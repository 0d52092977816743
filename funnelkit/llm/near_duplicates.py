"""Near-duplicate documents with DartMinHash signatures and banded joining.

Every shingle of a text owns a region as high as its weight. Hash-seeded darts fall evenly on
all regions over time; each dart belongs to one of N_COORDINATES coordinates, and a text's
signature is the earliest dart on its regions for each of them. Two texts agree in a coordinate
with the probability of their weighted similarity. Texts that agree in a whole band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.words import LETTERS, _POWERS, find_words, in_pieces, mix, shingle_hashes
from funnelkit.operators.dimensions import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # texts of similarity 0.8 share a band with probability 0.99995
N_COORDINATES = BANDS * ROWS
BLOCK_TEXTS, BLOCK_BYTES = 2000, 32 << 20  # of a bucket's texts and their shingles that a task takes at a time, twice
LIKELY = 0.62  # share of equal coordinates below which texts of similarity 0.8 lie once in a million times
FIRST_STRIP = 1 / 64  # darts are drawn in strips of time: [0, 1/64), [1/64, 1/32), [1/32, 1/16), ...


def _dart_counts(mean: float) -> np.ndarray:
    """Bounds that turn an even random number into a Poisson count."""
    k = np.arange(int(mean + 12 * mean**0.5 + 12))
    return np.cumsum(np.exp(k * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(k[1:]))])))


def _even(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of N_COORDINATES dart times per set; set i holds elements[first[i]:first[i + 1]].

    Elements are 64-bit hashes, different within a set; weights are positive. Empty sets have infinite times.
    """
    n = len(first) - 1
    times = np.full(n * N_COORDINATES, np.inf)
    sets = np.repeat(np.arange(n), np.diff(first))
    # A region of height w is a pile of cells of height 1, the last one cut.
    height = np.ceil(weights).astype(np.int64)
    if len(height) and height.max() > 1:
        floor = np.arange(height.sum()) - np.repeat(np.cumsum(height) - height, height)
        elements, sets, weights = np.repeat(elements, height), np.repeat(sets, height), np.repeat(weights, height) - floor
        elements = np.where(floor > 0, mix(elements + floor.astype(np.uint64)), elements)
    total = np.bincount(sets, np.minimum(weights, 1), n)
    until = N_COORDINATES * (np.log(N_COORDINATES) + 2) / np.maximum(total, 1e-9)
    begin, strip, open_sets = 0.0, 0, total > 0
    while open_sets.any():
        end = FIRST_STRIP * 2.0**strip
        drawn = np.flatnonzero(open_sets[sets])
        seed = mix(elements[drawn] ^ mix(np.full(1, strip + 1, np.uint64)))
        counts = np.searchsorted(_dart_counts(end - begin), _even(seed), "right")
        source = np.repeat(np.arange(len(drawn)), counts)
        number = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
        dart = mix(seed[source] + (number + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        place = mix(dart)
        owner = drawn[source]
        hit = _even(mix(place)) < weights[owner]
        time = begin + (end - begin) * _even(dart)
        np.minimum.at(times, (sets[owner] * N_COORDINATES + (place % np.uint64(N_COORDINATES)).astype(np.int64))[hit], time[hit])
        begin, strip = end, strip + 1
        # A set is done once its time is over and every coordinate has a dart.
        open_sets &= (until > end) | np.isinf(times.reshape(n, -1)).any(1)
    return times.reshape(n, N_COORDINATES)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, counts, first, content): each text's different shingles with their counts, and a hash of its words.

    Letters and digits make words, in lower case. A text of fewer than SHINGLE_WORDS words is one shingle.
    """
    words = find_words(pa.compute.utf8_lower(pa.compute.fill_null(texts, "")), LETTERS)
    hashes, first = shingle_hashes(words, SHINGLE_WORDS)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, rows))
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    weighted = hashes * (_POWERS[place & 0xFFFF] + (place >> 16).astype(np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])
    content = mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.append(at, len(hashes))), np.searchsorted(rows[at], np.arange(len(texts) + 1)), content


def _signed(docs: DataFrame, by_count: bool) -> DataFrame:
    """(_id, node, bands, signature): node is the hash of the text's words, null if it has none; signature has a byte per coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in in_pieces(batch.column(1)):
                shingles, counts, first, content = shingle_sets(part)
                times = dart_signatures(shingles, counts.astype(float) if by_count else np.ones(len(counts)), first)
                bits = times.view(np.uint64).reshape(-1, BANDS, ROWS)
                short = (mix(bits) >> np.uint64(56)).astype(np.uint8).reshape(len(part), N_COORDINATES)
                bands = mix((mix(bits) * _POWERS[:ROWS]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(part)),
                        pa.array(content.view(np.int64), mask=np.diff(first) == 0),
                        pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in short], pa.binary()),
                    ],
                    ["_id", "node", "bands", "signature"],
                )

    return docs.select("_id", "text").mapInArrow(run, "_id long, node long, bands array<long>, signature binary")


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles): the sorted shingles of the wanted texts; nodes has node and _id, one document with that text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in in_pieces(batch.column(0)):
                shingles, _, first, content = shingle_sets(part)
                packed = [shingles[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(content.view(np.int64)), pa.array(packed, pa.binary())], ["node", "shingles"])

    texts = docs.select("_id", "text").join(nodes.select("_id").distinct(), "_id").select("text")
    return texts.mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def _beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """pairs (node, center) with the column of both sides, as a and b."""
    return (
        pairs.join(values.select("node", F.col(column).alias("a")), "node")
        .join(values.select(F.col("node").alias("center"), F.col(column).alias("b")), "center")
        .select("node", "center", "a", "b")
    )


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal coordinates, less those whose bytes are equal by chance."""
    return ((a == b).mean(-1) - 1 / 256) * 256 / 255


def _linked(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (node, center) that share enough of all their shingles. Signatures rule most others out beforehand."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, N_COORDINATES) for k in (2, 3))
                yield batch.select(["node", "center"]).filter(pa.array(_agreement(a, b) >= LIKELY))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(shared >= similarity * (len(both) - shared))
            yield batch.select(["node", "center"]).filter(pa.array(linked, pa.bool_()))

    pairs = _beside(pairs, signatures, "signature").mapInArrow(likely, "node long, center long").checkpoint()
    # Shingles are the bulk of the data: only those of texts in a likely pair are shuffled.
    wanted = pairs.select(F.explode(F.array("node", "center")).alias("node")).distinct()
    return _beside(pairs, sets.join(broadcast_if_small(wanted), "node", "left_semi"), "shingles").mapInArrow(exact, "node long, center long")


def _merged(homes: DataFrame, links: DataFrame) -> DataFrame:
    """homes (node, home) after the links (node, center) have joined their classes; home is the smallest text of the class."""
    if links.isEmpty():
        return homes
    across = _beside(links, homes, "home").select(F.col("a").alias("node"), F.col("b").alias("center"))
    joined = connected_components(_ordered(across)).withColumnRenamed("node", "home")
    return homes.join(joined, "home", "left").select("node", F.coalesce("root", "home").alias("home")).checkpoint()


def _linked_in_blocks(members: DataFrame, signatures: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The linked pairs (node, center) among each bucket's texts with different homes. A task compares two blocks of a bucket.

    members has band, number (of the band), node and home; buckets whose texts all have one home need no comparison, nor do those
    of two texts, one of which was the other's center. Two texts that share several buckets are compared in the first.
    """
    sizes = sets.select("node", F.octet_length("shingles").alias("bytes"))
    mixed = members.join(sizes, "node").groupBy("band").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.min("home").alias("x"), F.max("home").alias("y"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int")
    placed = members.join(mixed.where("n > 2 and x <> y").select("band", blocks.alias("blocks")), "band").checkpoint()
    wanted = broadcast_if_small(placed.select("node").distinct())
    placed = placed.join(signatures, "node").join(sets.join(wanted, "node", "left_semi"), "node")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.withColumn("own", own).withColumn("other", other)
    placed = placed.withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))

    def compare(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        nodes, number = texts["node"].to_numpy(), texts["number"].iloc[0]
        signature = np.frombuffer(b"".join(texts["signature"]), np.uint8).reshape(-1, N_COORDINATES)
        shingles = [np.frombuffer(x, np.uint64) for x in texts["shingles"]]
        first, home = texts["own"].to_numpy() == key[1], texts["home"].to_numpy()
        found = [np.zeros((2, 0), np.int64)]
        for i in np.flatnonzero(first):
            others = np.flatnonzero(~first) if key[1] != key[2] else np.arange(i + 1, len(nodes))
            others = others[home[others] != home[i]]
            others = others[_agreement(signature[others], signature[i]) >= LIKELY]
            together = (signature[others] == signature[i]).reshape(-1, BANDS, ROWS).all(2)
            others = others[together.argmax(1) == number]
            if len(others):
                sizes = np.array([len(shingles[j]) for j in others])
                theirs = np.concatenate([shingles[j] for j in others])
                at = np.minimum(np.searchsorted(shingles[i], theirs), len(shingles[i]) - 1)
                shared = np.add.reduceat((shingles[i][at] == theirs).astype(np.int64), np.cumsum(sizes) - sizes)
                near = others[shared >= similarity * (len(shingles[i]) + sizes - shared)]
                found.append(np.stack([nodes[near], np.full(len(near), nodes[i])]))
        node, center = np.concatenate(found, 1)
        return pd.DataFrame({"node": node, "center": center})

    return placed.groupBy("band", "x", "y").applyInPandas(compare, "node long, center long")


def _ordered(links: DataFrame) -> DataFrame:
    return links.select(F.least("node", "center").alias("a"), F.greatest("node", "center").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, by_count: bool = False) -> DataFrame:
    """(doc_id, class_id, n_links): one row per row of docs.

    Documents are in one class if a chain of links joins them; class_id is the smallest doc_id in
    it, null if none of its rows has one. A link stands for at least `similarity` of all different five-word shingles in common; by_count
    weighs shingles by how often a text has them when candidates are searched. n_links counts the links
    that were used to join a text to its class; texts already in one class are not compared, so it may have more near copies. Equal words in equal order make equal texts, which are one text
    here, however many copies there are. Null texts and texts without words are alone in their class.

    The text of a band's bucket that shares most buckets is its center. Every text is compared with the greatest of its
    centers; in buckets that then hold several classes, the texts that are not in the center's class are compared with it.
    Buckets that still hold several classes are compared whole, in blocks, between texts of different classes.
    similarity must be SIMILARITY or more: the number of bands is chosen for it.
    """
    if not SIMILARITY <= similarity <= 1:
        raise ValueError(f"similarity must lie between {SIMILARITY} and 1")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_id"), "text")
    signed = _signed(docs, by_count).checkpoint()
    texts = signed.where("node is not null").groupBy("node").agg(F.min(F.struct("_id", "bands", "signature")).alias("one"))
    members = texts.select("node", F.posexplode("one.bands").alias("number", "band"))
    crowded = members.groupBy("band").count().where("count > 1")
    members = members.join(crowded, "band").checkpoint()
    shared = members.groupBy("node").agg(F.sum("count").alias("shared"))
    known = texts.join(shared, "node").select("node", "one._id", "one.signature", "shared").checkpoint()
    signatures = known.select("node", "signature")
    sets = _sets_of(docs, known).checkpoint()
    members = members.select("band", "number", "node").join(known.select("node", "shared"), "node")
    centers = members.groupBy("band").agg(F.max(F.struct("shared", "node")).alias("center"))
    greatest = members.join(centers, "band").where("node <> center.node").groupBy("node").agg(F.max("center").alias("center"))
    tied = _linked(greatest.select("node", F.col("center.node").alias("center")), signatures, sets, similarity).checkpoint()
    homes = _merged(known.select("node", F.col("node").alias("home")), tied)
    # Only buckets that still hold several classes go on, and only texts that are not in their center's class.
    housed = members.join(homes, "node")
    mixed = housed.groupBy("band").agg(F.max(F.struct("shared", "node", "home")).alias("center"), F.min("home").alias("x"), F.max("home").alias("y"))
    apart = housed.join(mixed.where("x <> y").select("band", "center"), "band").where("home <> center.home")
    more = _linked(apart.select("node", F.col("center.node").alias("center")).distinct(), signatures, sets, similarity).checkpoint()
    homes = _merged(homes, more)
    across = _linked_in_blocks(members.drop("shared").join(homes, "node"), signatures, sets, similarity).checkpoint()
    roots = _merged(homes, across).withColumnRenamed("home", "root")
    links = _ordered(tied.unionAll(more).unionAll(across))
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    grouped = roots.join(degree, "node", "left")
    placed = signed.select("_id", "node").join(grouped, "node", "left").withColumn("root", F.coalesce("root", "node"))
    as_id = lambda c: F.when(F.col(c) != -(2**63), F.col(c))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min(as_id("_id")).alias("class_id"))
    return placed.join(smallest, "root", "left").select(
        as_id("_id").alias("doc_id"),
        F.coalesce("class_id", as_id("_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """docs with one document of every class, the one with the smallest doc_id. Rows without a doc_id stay."""
    classes = near_duplicate_classes(docs, similarity)
    dropped = classes.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
