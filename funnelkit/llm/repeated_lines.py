"""Delete passages that repeat earlier text, found by winnowing over line hashes.

Texts wrap the same passage differently, so a line here is LINE_WORDS words beginning at any
word. A window is MIN_WORDS words in a row, and its line with the smallest hash is its fingerprint: equal windows
share it. Windows are looked at only where their fingerprint occurs more than once. Of equal windows the
first in the corpus stays, and all words of the others are deleted.

Neighbouring windows with the same fingerprint are a stretch. Equal stretches are settled as a whole; only the first of
each kind is taken apart into its windows, if its fingerprint also stands in other stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.words import _MULTIPLIER, Words, find_words, in_pieces, mix
from funnelkit.operators.dimensions import broadcast_if_small

LINE_WORDS = 16
MIN_WORDS = 50
SLOTS = 1 << 19
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_PLACE = np.uint64((1 << 24) - 1)


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of values[i], ..., values[i + size - 1], cut at the end."""
    done, out = 1, values.copy()
    while done < size:
        step = min(done, size - done)
        out[:-step] = np.minimum(out[:-step], out[step:])
        done += step
    return out


def run_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the `size` words from each word on. Runs may go on into the next row."""
    n = len(words.start)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * np.cumprod(np.full(n, _MULTIPLIER, np.uint64)), out=sums[1:])
    runs = max(0, n - size + 1)
    return mix((sums[n + 1 - runs :] - sums[:runs]) * np.cumprod(np.full(runs, _INVERSE, np.uint64)))


def _content(windows: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hash of the text under `count` windows from begin on; the first and the last one overlap or meet."""
    return mix(windows[begin] + mix(windows[begin + count - 1]))


def stretches(words: Words, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """(row, word, count, line, content) of every stretch: its first window, its number of windows, its fingerprint and a hash of its text."""
    windows = run_hashes(words, min_words)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.start))
    at = np.flatnonzero(left >= min_words)
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    lines = run_hashes(words, LINE_WORDS)
    # The place in the low bits makes the last of equal lines the smallest, so a window's fingerprint has one place.
    ranked = (lines & ~_PLACE) | (-np.arange(len(lines))).astype(np.uint64) & _PLACE
    lowest = _sliding_minimum(ranked, min_words - LINE_WORDS + 1)[at]
    place = at + ((np.uint64(0) - lowest - at.astype(np.uint64)) & _PLACE).astype(np.int64)
    # One word over and over gives equal windows in a row: they are one, and no copies of each other.
    again = np.zeros(len(at), bool)
    again[1:] = (windows[at[1:]] == windows[at[:-1]]) & (np.diff(at) == 1)
    new = ~again
    new[1:] &= (place[1:] != place[:-1]) | again[:-1]
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(at)))
    word, row = at[begin], words.rows[at[begin]]
    return row, word - words.first[row], count, lines[place[begin]], _content(windows, word, count)


def _stretches_of(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in in_pieces(batch.column(1)):
                row, word, count, line, content = stretches(find_words(part), min_words)
                ids = batch.column(0).slice(at, len(part)).take(pa.array(row))
                places = [pa.array(x.astype(np.int32)) for x in (word, count)]
                hashes = [pa.array(x.view(np.int64)) for x in (line, content)]
                yield pa.RecordBatch.from_arrays([ids, *places, *hashes], ["_id", "word", "count", "line", "content"])

    return docs.select("_id", "text").mapInArrow(run, "_id long, word int, count int, line long, content long")


def _own(windows: np.ndarray, marks: dict[str, np.ndarray]) -> np.ndarray:
    """Which marks belong to this text; rows with the same doc_id may have different ones."""
    own = marks["word"] + marks["count"] <= len(windows)
    own[own] = _content(windows, marks["word"][own], marks["count"][own]) == marks["content"][own].view(np.uint64)
    return own


def _columns(marks: pa.ListScalar) -> dict[str, np.ndarray]:
    values = marks.values
    return {f.name: values.field(f.name).to_numpy(zero_copy_only=False) for f in values.type}


def _windows_of(docs: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """The wanted stretches taken apart into their windows, with the same columns."""
    per_text = wanted.groupBy("_id").agg(F.collect_list(F.struct("word", "count", "content")).alias("marks"))
    # Leaves most other texts where they are. At most SLOTS rows, so it can always be broadcast.
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS)).cast("int").alias("slot")
    likely = docs.select("_id", "text", slot("_id")).join(F.broadcast(wanted.select(slot("_id")).distinct()), "slot", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                windows = run_hashes(find_words(batch.column(1).slice(i, 1)), min_words)
                marks = _columns(batch.column(2)[i])
                own = _own(windows, marks)
                word, count = marks["word"][own].astype(np.int64), marks["count"][own].astype(np.int64)
                # Equal windows in a row stay together.
                whole = windows[word] == windows[word + count - 1]
                parts = np.where(whole, 1, count)
                begin = np.repeat(word, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                size = np.repeat(np.where(whole, count, 1), parts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, 1).take(pa.array(np.zeros(len(begin), np.int64))),
                        pa.array(begin.astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                        pa.array(_content(windows, begin, size).view(np.int64)),
                    ],
                    ["_id", "word", "count", "content"],
                )

    return likely.join(per_text, "_id").select("_id", "text", "marks").mapInArrow(run, "_id long, word int, count int, content long")


def _first_places(places: DataFrame, *keys: str) -> DataFrame:
    first = F.min(F.struct("_id", "word", "count")).alias("first")
    return places.groupBy("content", *keys).agg(first).select("first.*", "content", *keys)


def repeated_words(words: Words, marks: dict[str, np.ndarray], min_words: int) -> np.ndarray:
    """Mask of the words under windows that are marked and not kept."""
    windows = run_hashes(words, min_words)
    own = _own(windows, marks)
    covered = []
    for kept in (False, True):
        chosen = own & (marks["kept"] == kept)
        change = np.zeros(len(windows) + 1, np.int64)
        np.add.at(change, marks["word"][chosen], 1)
        np.add.at(change, marks["word"][chosen] + marks["count"][chosen], -1)
        covered.append(np.cumsum(change)[:-1] > 0)
    gone = np.flatnonzero(covered[0] & ~covered[1])
    change = np.zeros(len(words.start) + 1, np.int64)
    change[gone] += 1
    change[gone + min_words] -= 1
    return np.cumsum(change)[:-1] > 0


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """docs without the later copies of repeated passages, and `removed_words`, the number of words taken out.

    A passage of min_words or more words that stands earlier in the corpus (smaller doc_id, or
    further up in the same text) is deleted together with the space after it; its first copy and all
    other text stay to the letter. Words are what white space separates. No row is dropped: a text that only
    repeats others ends up empty. Null texts stay null; an n_chars column follows the text. Rows with the same doc_id
    do not count as copies of each other, nor do the parts of one word said over and over. A column named removed_words is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_words"]
    docs = docs.select(*columns, F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_id"))
    places = _stretches_of(docs, min_words)
    mixed = (F.min("content") < F.max("content")).alias("mixed")
    shared = places.groupBy("line").agg(F.count("*").alias("n"), mixed).where("n > 1").select("line", "mixed").checkpoint()
    found = places.join(broadcast_if_small(shared), "line").drop("line").checkpoint()
    first = _first_places(found, "mixed").checkpoint()
    windows = _first_places(_windows_of(docs, first.where("mixed"), min_words))
    kept = first.where("not mixed").drop("mixed").unionByName(windows).withColumn("kept", F.lit(True))
    marks = found.drop("mixed").withColumn("kept", F.lit(False)).unionByName(kept)
    matches = (
        marks.groupBy("_id")
        .agg(F.collect_list(F.struct("word", "count", "content", "kept")).alias("_matches"), F.sum(F.expr("if(kept, -count, count)")).alias("gone"))
        .where("gone > 0")
        .drop("gone")
    )
    joined = docs.join(matches, "_id", "left").select(*columns, "_matches")
    schema = docs.select(*columns).withColumn("removed_words", F.lit(None).cast("long")).schema
    text_at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed: dict[int, str] = {}
            removed = np.zeros(batch.num_rows, np.int64)
            for i in np.flatnonzero(batch.column("_matches").is_valid().to_numpy(zero_copy_only=False)).tolist():
                text = batch.column(text_at).slice(i, 1)
                if not text[0].is_valid:
                    continue
                words = find_words(text)
                gone = repeated_words(words, _columns(batch.column("_matches")[i]), min_words)
                if gone.any():
                    removed[i] = gone.sum()
                    starts = np.append(words.start, len(words.data))
                    keep = np.ones(len(words.data), bool)
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    for a, b in zip(edges[::2], edges[1::2]):
                        keep[starts[a] : starts[b]] = False
                    changed[i] = words.data[keep].tobytes().decode()
            arrays = list(batch.columns[:-1])
            if changed:
                texts = arrays[text_at].to_pylist()
                for i, text in changed.items():
                    texts[i] = text
                arrays[text_at] = pa.array(texts, arrays[text_at].type)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(removed)], schema.names)

    out = joined.mapInArrow(run, schema)
    if "n_chars" in columns:
        length = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return out
