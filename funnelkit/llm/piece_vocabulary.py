"""A byte-pair piece vocabulary: which pieces may stand side by side in an encoded text.

Byte-pair encoding merges the neighbours whose joined piece has the best score, again and
again. A row of pieces is the encoding of its text exactly if every two neighbours are the
encoding of their own joined text, so a table of neighbours replaces the merging.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece

SPACE = "▁"
NEVER = int(np.iinfo(np.int64).max)


class PieceVocabulary:
    """Pieces by id, the merge that makes each one, and the test for neighbours."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [
            None if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) else model.id_to_piece(i)
            for i in range(size)
        ]
        self.ids = {p: i for i, p in enumerate(self.pieces) if p is not None}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = [model.get_score(i) for i in range(size)]
        self.longest = max(map(len, self.ids))
        # When a merge is made: better scores first. One character is there from the start.
        order = {s: k for k, s in enumerate(sorted({s for i, s in enumerate(scores) if self.pieces[i]}, reverse=True))}
        self.foreign = size  # stands for a character that has no piece
        self.made = np.full(size + 1, -1, np.int64)
        for piece, i in self.ids.items():
            if len(piece) > 1:
                self.made[i] = order[scores[i]]
        self.left, self.right = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
        self.joined: dict[tuple[int, int], int] = {}
        for piece, i in self.ids.items():
            for k in range(1, len(piece)):
                a, b = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if a is not None and b is not None:
                    self.joined[a, b] = i
        for piece, i in self.ids.items():
            if len(piece) > 1 and (halves := self._last_merge(piece)):
                self.left[i], self.right[i] = halves
        keys = np.array([a << 32 | b for a, b in self.joined], np.int64)
        at = np.argsort(keys)
        self._keys = keys[at]
        self._made = self.made[np.array(list(self.joined.values()))][at]

    def merge(self, symbols: list[int]) -> tuple[list[int], tuple[int, int] | None]:
        """Plain byte-pair merging of a few symbols, and the halves of the last merge."""
        last = None
        while len(symbols) > 1:
            best = min(
                ((self.made[c], k) for k, ab in enumerate(zip(symbols, symbols[1:])) if (c := self.joined.get(ab)) is not None),
                default=None,
            )
            if best is None:
                break
            k = best[1]
            last = (symbols[k], symbols[k + 1])
            symbols = [*symbols[:k], self.joined[last], *symbols[k + 2 :]]
        return symbols, last

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        symbols, last = self.merge([self.ids.get(c, self.foreign) for c in piece])
        if symbols == [self.ids[piece]]:
            return last
        self.made[self.ids[piece]] = NEVER  # no text is ever encoded to it
        return None

    def usable(self, piece: int) -> bool:
        return self.made[piece] != NEVER

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the encoding of the joined text of a[i] and b[i] is a[i], b[i].

        Undoes the merges on both sides from the last to the first. The border between them
        falls if the two symbols beside it could merge before one of them merged elsewhere;
        of equal merges the left one comes first.
        """
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        a, b = a.astype(np.int64), b.astype(np.int64)
        a_until = b_until = np.full(len(a), NEVER)
        while len(at):
            key = a << 32 | b
            k = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            falls = (self._keys[k] == key) & (self._made[k] < a_until) & (self._made[k] <= b_until)
            good[at[falls]] = False
            made_a, made_b = self.made[a], self.made[b]
            left = made_a > made_b
            go = ~falls & ((made_a >= 0) | (made_b >= 0))
            a_until, b_until = np.where(left, made_a, a_until)[go], np.where(left, b_until, made_b)[go]
            a, b = np.where(left, self.right[a], a)[go], np.where(left, b, self.left[b])[go]
            at = at[go]
        return good

    def are_neighbours(self, a: int, b: int) -> bool:
        """neighbours() for one pair."""
        a_until = b_until = NEVER
        made, joined, times = self._lists
        while True:
            c = joined.get((a, b))
            if c is not None and times[c] < a_until and times[c] <= b_until:
                return False
            made_a, made_b = times[a], times[b]
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                a_until, a = made_a, made[1][a]
            else:
                b_until, b = made_b, made[0][b]

    @property
    def _lists(self):
        if not hasattr(self, "_as_lists"):
            self._as_lists = ((self.left.tolist(), self.right.tolist()), self.joined, self.made.tolist())
        return self._as_lists

    @lru_cache(maxsize=4096)
    def run_of_spaces(self, n: int) -> tuple[int, ...]:
        """Encoding of n space marks in a row; their merges all score alike, so the leftmost comes first."""
        out: list[int] = []
        left = n
        while left:
            run, left = 1, left - 1
            while True:
                if out and SPACE * (out[-1] + run) in self.ids:
                    run += out.pop()
                elif left and SPACE * (run + 1) in self.ids:
                    run, left = run + 1, left - 1
                else:
                    break
            out.append(run)
        return tuple(self.ids[SPACE * k] for k in out)


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> PieceVocabulary:
    """One vocabulary per process and file."""
    return PieceVocabulary(model_file)
