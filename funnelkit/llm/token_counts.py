"""Count tokens with a deterministic transducer compiled from a byte-pair vocabulary.

Reading one more character changes the number of tokens by an amount that depends only on a
finite state: the pieces that could still be growing, and the last token before each of them.
The transducer is compiled as texts need it; each transition holds the next state and the
tokens it adds.

No piece crosses from a word to the space before the next one, so every word begins in the same state:
the state map of a word is the same for every entry state, and the maps of all words compose by a prefix sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.piece_vocabulary import SPACE, PieceVocabulary, load_vocabulary

# Compiled parts are thrown away and compiled anew beyond these sizes; counts do not depend on them.
MAX_STATES = 200_000
MAX_WORDS = 400_000
MAX_PAIRS = 1_000_000


class TokenTransducer:
    """States are tuples of (place in the piece trie, last token before it, tokens since then)."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.trie: list[dict[str, int]] = [{}]
        self.piece_at = [-1]
        for piece, i in vocabulary.ids.items():
            node = 0
            if not vocabulary.usable(i) or (len(piece) > 1 and set(piece) == {SPACE}):
                continue
            for c in piece:
                if c not in self.trie[node]:
                    self.trie[node][c] = len(self.trie)
                    self.trie.append({})
                    self.piece_at.append(-1)
                node = self.trie[node][c]
            self.piece_at[node] = i
        self._forget()

    def _follows(self, before: int, piece: int) -> bool:
        key = before << 32 | piece
        known = self.pairs.get(key)
        if known is None:
            known = self.pairs[key] = before < 0 or self.vocabulary.are_neighbours(before, piece)
        return known

    def _forget(self) -> None:
        self.pairs: dict[int, bool] = {}
        self.numbers = {((0, -1, 0),): 0}
        self.states: list[tuple] = [((0, -1, 0),)]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _compile(self, state: int, c: str) -> tuple[int, int]:
        growing, last, count = [], None, 0
        for node, before, since in self.states[state]:
            node = self.trie[node].get(c)
            if node is None:
                continue
            piece = self.piece_at[node]
            if last is None and piece >= 0 and self._follows(before, piece):
                last, count = piece, 1 - since
            if self.trie[node]:
                growing.append((node, before, since))
        if last is None:  # no piece for this character: one token for each of its bytes
            last, count = self.vocabulary.foreign, len(c.encode())
        after = (*((node, before, since + count) for node, before, since in growing), (0, last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        move = self.moves[state][c] = (self.numbers[after], count)
        return move

    def count(self, word: str) -> int:
        """Tokens of one word, its leading space mark included."""
        if len(self.states) > MAX_STATES or len(self.pairs) > MAX_PAIRS:
            self._forget()
        state = total = 0
        for c in word:
            move = self.moves[state].get(c) or self._compile(state, c)
            state = move[0]
            total += move[1]
        return total


class _WordCounts(dict):
    """Tokens of each word seen, by the word without its leading space mark."""

    def __init__(self, transducer: TokenTransducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        count = self.transducer.count(SPACE + word)
        if len(word) <= 64:
            self[word] = count
        return count


class TokenCounter:
    """Number of tokens of whole texts, without begin, end or other added tokens."""

    def __init__(self, model_file: str):
        self.vocabulary = load_vocabulary(model_file)
        self.words = _WordCounts(TokenTransducer(self.vocabulary))

    def _spaced(self, text: str) -> int:
        """Texts with several spaces in a row: the marks before a word's own form a run of their own."""
        total = 0
        for marks, word in re.findall(r"( +)([^ ]*)", " " + text):
            if self._keeps_mark(word):
                total += self.words[word] + (len(self.vocabulary.run_of_spaces(len(marks) - 1)) if len(marks) > 1 else 0)
            else:
                total += self.words[word] - 1 + len(self.vocabulary.run_of_spaces(len(marks)))
        return total

    def _keeps_mark(self, word: str) -> bool:
        """Whether the word's own space mark merges with its letters (else it joins the marks before it)."""
        if not word:
            return False
        # The mark stands alone exactly if it adds one token to the word without it.
        return not self._mark_stands_alone(word)

    def _mark_stands_alone(self, word: str) -> bool:
        symbols = [self.vocabulary.ids.get(c, self.vocabulary.foreign) for c in (SPACE + word)[:64]]
        return self.vocabulary.merge(symbols)[0][0] == self.vocabulary.ids[SPACE]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:
            return self._spaced(text)
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        return sum(map(self.words.__getitem__, words))


def count_tokens(texts: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens) for each row's whole text, as the vocabulary's own library counts them.

    A null or empty text has 0 tokens. Strings that look like special tokens are ordinary text.
    Repeated rows are counted each; other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model_file)
        for batch in batches:
            counts = np.fromiter((counter.count(t.as_py()) for t in batch.column(1)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts)], ["id", "n_tokens"])

    kind = texts.schema[id_column].dataType.simpleString()
    return texts.select(F.col(id_column), F.col(text_column)).mapInArrow(count, f"id {kind}, n_tokens long").withColumnRenamed("id", id_column)
