"""Encode texts to piece ids and back, by matching all pieces against a suffix array.

The distinct new words of a batch are joined to one text and its suffixes sorted. A binary
search per piece gives the range of suffixes that begin with it, that is all its occurrences.
These are the edges of a graph over text positions; sorted by position and relaxed in that
order, each position gets the one piece that may end there, and the path back from a word's
end is its encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.piece_vocabulary import SPACE, load_vocabulary
from funnelkit.llm.words import in_pieces

MARK = b"\xff"  # the space mark in indexed text; no UTF-8 text has this byte
WORDS_AT_ONCE = 12_500  # words whose suffixes are sorted together
TEXT_AT_ONCE = 512 << 10  # bytes of text split into words together; each word is an object of its own
MAX_WORDS = 250_000  # words kept from batch to batch; beyond it they are encoded anew


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] values), starts[1], ..."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class Patterns:
    """Byte patterns with the bounds of their first 8 bytes, ready for binary search."""

    def __init__(self, patterns: list[bytes]):
        self.all = patterns
        self.size = np.fromiter(map(len, patterns), np.int64, len(patterns))
        self.low = np.array([int.from_bytes(p[:8].ljust(8, b"\0")) for p in patterns], np.uint64)
        self.high = np.array([int.from_bytes(p[:8].ljust(8, b"\xff")) for p in patterns], np.uint64)


class SuffixIndex:
    """The suffixes of a text at its character starts, in order of their first 16 bytes."""

    def __init__(self, text: bytes):
        self.text = text
        data = np.frombuffer(text + bytes(24), np.uint8)
        n = len(text)
        eight = np.zeros(n + 8, np.uint64)
        for k in range(8):
            eight |= data[k : k + n + 8].astype(np.uint64) << np.uint64(56 - 8 * k)
        at = np.flatnonzero((data[:n] & 0xC0) != 0x80)
        self.suffixes = at[np.argsort(eight[at])]
        self.head, self.tail = eight[self.suffixes], eight[self.suffixes + 8]
        same = self.head[1:] == self.head[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        order = tied[np.lexsort((self.tail[tied], self.head[tied]))]
        self.suffixes[tied], self.tail[tied] = self.suffixes[order], self.tail[order]

    def occurrences(self, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
        """(pattern number, position) of every place where a pattern stands."""
        begin, end = np.searchsorted(self.head, patterns.low), np.searchsorted(self.head, patterns.high, "right")
        for i in np.flatnonzero((end > begin) & (patterns.size > 8)):
            tail, rest = self.tail[begin[i] : end[i]], patterns.all[i][8:16]
            a = np.searchsorted(tail, np.uint64(int.from_bytes(rest.ljust(8, b"\0"))))
            b = np.searchsorted(tail, np.uint64(int.from_bytes(rest.ljust(8, b"\xff"))), "right")
            begin[i], end[i] = begin[i] + a, begin[i] + b
        which = np.repeat(np.arange(len(begin)), end - begin)
        where = self.suffixes[_spread(begin, end - begin)]
        long = np.flatnonzero(patterns.size[which] > 16)
        wrong = [i for i in long if not self.text.startswith(patterns.all[which[i]], where[i])]
        return np.delete(which, wrong), np.delete(where, wrong)


class PieceEncoder:
    """Encodes whole texts exactly as the vocabulary's own library does, without added tokens."""

    def __init__(self, model_file: str):
        self.vocabulary = v = load_vocabulary(model_file)
        self.piece_ids = np.array([i for p, i in v.ids.items() if v.usable(i) and not (len(p) > 1 and set(p) == {SPACE})])
        self.patterns = Patterns([v.pieces[i].encode().replace(SPACE.encode(), MARK) for i in self.piece_ids])
        self.byte_ids = np.array(v.byte_ids, np.int32)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.flat = np.zeros(0, np.int32)  # ids of all known words, one after another
        self.first = np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet (each with its leading space mark)."""
        raw = [MARK + w.encode() for w in words]
        text = b"\0".join(raw)
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        start = np.cumsum(size + 1) - size - 1
        which, at = SuffixIndex(text).occurrences(self.patterns)
        piece, length = self.piece_ids[which], self.patterns.size[which]
        # Characters without a piece: an edge of their own, spelled out in bytes later.
        data = np.frombuffer(text + b"\0", np.uint8)
        head = np.flatnonzero((data & 0xC0) != 0x80)
        covered = np.zeros(len(data), bool)
        covered[at] = True
        covered[start + size] = True
        lone = ~covered[head[:-1]]
        at = np.concatenate([at, head[:-1][lone]])
        piece = np.concatenate([piece, np.full(lone.sum(), self.vocabulary.foreign)])
        length = np.concatenate([length, np.diff(head)[lone]])
        # Relax in order of position; the same place in every word is done at once.
        place = at - np.repeat(start, size + 1)[at]
        order = np.argsort(place, kind="stable")
        at, piece, length = at[order], piece[order], length[order]
        steps = np.flatnonzero(np.diff(place[order], prepend=-1))
        last, back = np.full(len(data) + 1, -1), np.zeros(len(data) + 1, np.int64)
        for a, b in zip(steps, [*steps[1:], len(at)]):
            here, next_piece, far = at[a:b], piece[a:b], length[a:b]
            if a:
                fits = self.vocabulary.neighbours(last[here], next_piece)
                here, next_piece, far = here[fits], next_piece[fits], far[fits]
            last[here + far], back[here + far] = next_piece, far
        # Walk back from every word's end, all words at once.
        word, here, path = np.arange(len(words)), start + size, []
        while len(word):
            path.append((word, here - back[here], last[here], back[here]))
            here = here - back[here]
            go = here > start[word]
            word, here = word[go], here[go]
        word, here, piece, length = (np.concatenate(x) for x in zip(*path))
        order = np.argsort(here)
        word, here, piece, length = word[order], here[order], piece[order], length[order]
        foreign = piece == self.vocabulary.foreign
        counts = np.where(foreign, length, 1)
        ids = np.repeat(piece, counts).astype(np.int32)
        spelled = np.repeat(foreign, counts)
        ids[spelled] = self.byte_ids[data[_spread(here, counts)[spelled]]]
        per_word = np.bincount(word, counts, len(words)).astype(np.int64)
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(per_word)])
        self.flat = np.concatenate([self.flat, ids])

    def word_ids(self, word: str) -> list[int]:
        k = self.number[word]
        return self.flat[self.first[k] : self.first[k + 1]].tolist()

    def _spaced(self, text: str) -> list[int]:
        """A text with several spaces in a row: marks that no letters take form runs of their own."""
        ids: list[int] = []
        mark = self.vocabulary.ids[SPACE]
        for marks, word in re.findall(r"( +)([^ ]*)", " " + text):
            own = self.word_ids(word)
            alone = own[0] == mark
            ids += self.vocabulary.run_of_spaces(len(marks) - 1 + alone) + tuple(own[alone:])
        return ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): text i has ids[first[i]:first[i + 1]]."""
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        if len(self.number) > MAX_WORDS:
            self._forget()
        if new := list({w for words in split for w in words} - self.number.keys()):
            for k in range(0, len(new), WORDS_AT_ONCE):
                self.learn(new[k : k + WORDS_AT_ONCE])
        spaced = {i: np.array(self._spaced(texts[i].replace(SPACE, " ")), np.int32) for i, words in enumerate(split) if "" in words}
        plain = [[] if i in spaced else words for i, words in enumerate(split)]
        at = np.fromiter((self.number[w] for words in plain for w in words), np.int64, sum(map(len, plain)))
        counts = np.diff(self.first)[at]
        ids = self.flat[_spread(self.first[at], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, plain)])]
        if spaced:
            parts = [spaced.get(i, ids[ends[i] : ends[i + 1]]) for i in range(len(texts))]
            return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, ends

    def encode_column(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(row, ids, first) of runs of whole texts, the first of which stands at that row; see encode."""
        for at, part in in_pieces(texts, TEXT_AT_ONCE):
            yield at, *self.encode(part.to_pylist())


class PieceDecoder:
    """Joins pieces back to text; a space mark is a space, byte pieces are bytes."""

    def __init__(self, model_file: str):
        v = load_vocabulary(model_file)
        spelled = [b"" if p is None else p.replace(SPACE, " ").encode() for p in v.pieces]
        for b, i in enumerate(v.byte_ids):
            spelled[i] = bytes([b])
        self.length = np.array([len(s) for s in spelled])
        self.begin = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(spelled), np.uint8)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        length = self.length[ids]
        text = self.data[_spread(self.begin[ids], length)].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[first]
        return [text[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def _others(frame: DataFrame, *names: str) -> list[str]:
    return [c for c in frame.columns if c not in names]


def encode_pieces(texts: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add the piece ids of each row's whole text as an array column.

    A null or empty text has an empty array. Strings that look like special tokens are ordinary
    text. Rows and their other columns stay as they are; an existing ids_column is replaced.
    """
    texts = texts.select(*_others(texts, ids_column))
    schema = texts.withColumn(ids_column, F.expr("cast(null as array<int>)")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        for batch in batches:
            for at, ids, first in encoder.encode_column(batch.column(text_column)):
                arrays = [*batch.slice(at, len(first) - 1).columns, pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return texts.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str, ids_column: str = "token_ids", text_column: str = "text") -> DataFrame:
    """Add the text that each row's piece ids spell (null ids: null), replacing an existing text_column.

    Texts come back as they were, but for a literal space mark, which comes back as a space.
    """
    encoded = encoded.select(*_others(encoded, text_column))
    schema = encoded.withColumn(text_column, F.expr("cast(null as string)")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column(ids_column)
                counts = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
                found = decoder.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum([0, *counts]))
                texts = pa.array([t if ok else None for t, ok in zip(found, lists.is_valid().to_pylist())], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], schema.names)

    return encoded.mapInArrow(decode, schema)
