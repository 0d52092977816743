"""Words of many texts at once, as numpy arrays over one Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~_SPACE
# Letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS = np.cumprod(np.full(1 << 16, _MULTIPLIER, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word i covers data[start[i]:end[i]]; row r holds the words first[r] to first[r + 1] - 1."""

    data: np.ndarray
    row_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    _sums: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return mix(self._sums[self.end] - self._sums[self.start])

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash of each word's first n_bytes (of the whole word, if shorter)."""
        return mix(self._sums[np.minimum(self.start + n_bytes, self.end)] - self._sums[self.start] + np.uint64(n_bytes))

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Split each text into its longest runs of word_bytes. A null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False  # a text never continues the one before
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    ends = offsets[1:] - 1
    after[ends[ends >= 0]] = False
    end = np.flatnonzero(inside & ~after) + 1
    # Each byte is weighed by its place in its word, so equal words have equal sums.
    place = np.arange(len(data))
    if len(start):
        place -= np.repeat(start, np.diff(np.append(start, len(data)))) if start[0] == 0 else np.concatenate(
            [np.zeros(start[0], np.int64), np.repeat(start, np.diff(np.append(start, len(data))))]
        )
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _POWERS[place & 0xFFFF], out=sums[1:])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), sums)


def in_pieces(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about max_bytes, so that work arrays stay small."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, texts.slice(a, b - a)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the hash of every run of `size` words of each row; a shorter row has one run, of all its words."""
    hashes, counts = words.hashes, np.diff(words.first)
    total = np.zeros(len(hashes), np.uint64)
    left = np.repeat(words.first[1:], counts) - np.arange(len(hashes))  # words from here to the row's end
    for k in range(size):
        part = np.zeros(len(hashes), np.uint64)
        part[: max(0, len(hashes) - k)] = hashes[k:] * _POWERS[k]
        total += np.where(left > k, part, np.uint64(0))
    is_start = (left >= size) | (np.arange(len(hashes)) == np.repeat(words.first[:-1], counts))
    per_row = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total[is_start]), np.concatenate([[0], np.cumsum(per_row)])
