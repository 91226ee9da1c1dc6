"""Word-piece counts without making the pieces.

Greedy word pieces take the longest known piece from the left, again and again.  An automaton
over the vocabulary's trie does that in one pass: when the next letter does not continue any
piece, a failure link leads to the state that remains after the pieces read so far are cut
off, and the link carries how many pieces that were.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import byte_letters
from tillroll.llm.words import WordTable

#: Runs of letters, digits or other signs; each is cut into pieces on its own.
WORD = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
_NO_STATE = -1


class PieceAutomaton:
    """Trie of pieces with failure links and the number of pieces each link cuts off."""

    def __init__(self, pieces: list[str]):
        children: list[dict[str, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            node = 0
            for letter in piece:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    ends[len(children)] = False
                    children.append({})
                node = children[node][letter]
            ends[node] = node != 0
        self.children = children
        self.link = [_NO_STATE] * len(children)
        self.cut = [0] * len(children)
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for letter, child in children[node].items():
                waiting.append(child)
                if ends[child]:
                    self.link[child], self.cut[child] = 0, 1
                    continue
                state, cut = self.link[node], self.cut[node]
                while state != _NO_STATE and letter not in children[state]:
                    cut += self.cut[state]
                    state = self.link[state]
                if state != _NO_STATE:
                    self.link[child], self.cut[child] = children[state][letter], cut

    def count(self, word: str) -> int:
        """Pieces of a word; a word that cannot be cut into pieces counts as one unknown piece."""
        state, pieces = 0, 0
        children, link, cut = self.children, self.link, self.cut
        for letter in word:
            while letter not in children[state]:
                pieces += cut[state]
                state = link[state]
                if state == _NO_STATE:
                    return 1
            state = children[state][letter]
        while state:
            pieces += cut[state]
            state = link[state]
            if state == _NO_STATE:
                return 1
        return pieces


def byte_pieces(tokenizer: str) -> list[str]:
    """Pieces of a byte-level vocabulary, from its tokenizer's JSON text.  The letter that
    stands for a space marks the pieces that begin a word."""
    return list(json.loads(tokenizer)["model"]["vocab"])


def count_pieces(text: Column, pieces: list[str], docs: DataFrame) -> Column:
    """Struct of ``n_words`` and ``n_tokens``, the greedy longest pieces of all words of a text.

    ``pieces`` is one vocabulary, which bounds its size.  Null and empty texts have no words;
    equal texts have equal counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("n_words bigint, n_tokens bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = PieceAutomaton(shared.value)
        letters = dict(enumerate(byte_letters()))
        start = letters[ord(" ")]

        def describe(words: list[str]) -> np.ndarray:
            spelled = (start + w.encode().decode("latin-1").translate(letters) for w in words)
            return np.fromiter(map(automaton.count, spelled), np.int32, len(words))

        table = WordTable(describe)
        for texts in batches:
            rows = []
            for own in texts:
                numbers = table.number(WORD.findall(own or ""))
                rows.append((len(numbers), int(table.table[numbers].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    return count(text)
