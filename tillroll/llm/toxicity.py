"""Toxicity scores from a learned lexicon, misspelled terms included.

The lexicon is a trie.  Levenshtein automata of all its terms run over the trie together, as
one automaton whose states are built when first reached, so a word is checked against every
term at once and mostly given up after a few letters.  The words around a match tell a
quotation or a report from abuse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import WordTable

#: Letters, digits and the marks that belong to them, as in Hindi, Arabic or Thai.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"
WORD = regex.compile(WORD_PATTERN)

#: Labelled documents that lexicon and weights are learned from at most.
TRAINING_DOCUMENTS = 12_000
SHORTEST_TERM = 4
#: Lengths of the stems that stand for all words beginning with them, and their mark.
STEMS = (4, 5, 6)
STEM = "*"
#: A term must follow this many different words in toxic documents and occur in this many
#: different toxic texts, so that neither chance nor copies of one document make a term; and it
#: must be this much commoner there than in others.  None of these grows with the sample, so
#: rare terms are learned once there are enough examples.
FEWEST_CONTEXTS = 8
FEWEST_TEXTS = 6
LEAST_LIFT = 20.0
#: Terms from this length on may be misspelled by one letter.
MISSPELLED_FROM = 5

CONTEXT = 80
QUOTE_MARKS = "\"“”„«»"
#: Words that report what others said, in English, German, French and Spanish.
REPORTING = regex.compile(
    r"\b(said|says|called|wrote|quoted?|slur|word|sagte|nannte|schrieb|zitat|wort|dit|appelé|écrit|mot|dijo|llamó|escribió|palabra)\b"
)


class LexiconAutomaton:
    """Tells whether a word is a term (2), a term with one letter wrong (1) or neither (0).

    A term that ends in ``*`` is a stem: every word that begins with it is that term.
    """

    def __init__(self, terms: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._ends: dict[int, int] = {}
        self._stems: set[int] = set()
        for term in terms:
            node = 0
            for letter in term.removesuffix(STEM):
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            if term.endswith(STEM):
                self._stems.add(node)
            else:
                self._ends[node] = int(len(term) >= MISSPELLED_FROM)
        self._states: dict[frozenset, int] = {}
        self._members: list[frozenset] = []
        self._verdicts: list[int] = []
        self._settled: list[bool] = []
        self._steps: dict[tuple[int, str], int] = {}
        self._dead = self._state(set())
        self._start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of the state that holds ``places``, pairs of a trie node and errors so far,
        and the nodes reached from them by leaving out a letter."""
        whole = places | {(child, 1) for node, errors in places if not errors for child in self._children[node].values()}
        members = frozenset((n, e) for n, e in whole if not e or (n, 0) not in whole)
        if members not in self._states:
            self._states[members] = len(self._members)
            self._members.append(members)
            exact = any(n in self._ends and not e for n, e in members)
            close = any(e and self._ends.get(n) for n, e in members)
            self._settled.append(any(n in self._stems and not e for n, e in members))
            self._verdicts.append(2 if exact else int(close))
        return self._states[members]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, errors in self._members[state]:
            children = self._children[node]
            if letter in children:
                reached.add((children[letter], errors))
            if not errors:
                reached.add((node, 1))
                reached |= {(child, 1) for child in children.values()}
        return self._state(reached)

    def match(self, word: str) -> int:
        state = self._start
        for letter in word:
            following = self._steps.get((state, letter))
            if following is None:
                following = self._steps[state, letter] = self._step(state, letter)
            state = following
            if self._settled[state]:
                return 2
            if state == self._dead:
                return 0
        return self._verdicts[state]


def quotation(text: str, start: int, end: int) -> float:
    """How much the text around a match looks like a quotation or report, from 0 to 1."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    quoted = any(m in before for m in QUOTE_MARKS) and any(m in after for m in QUOTE_MARKS)
    return 0.6 * quoted + 0.4 * bool(REPORTING.search(before) or REPORTING.search(after))


class TermCounter:
    """Measures how much abuse a text holds."""

    def __init__(self, terms: list[str]):
        automaton = LexiconAutomaton(terms)
        self._words = WordTable(lambda words: np.fromiter(map(automaton.match, words), np.int8, len(words)))

    def of(self, text: str | None) -> list[float]:
        """Logarithms of the abusive terms, the misspelled ones, and the quoted ones, and the
        terms' share of all words."""
        text = (text or "").lower()
        words = WORD.findall(text)
        numbers = self._words.number(words)
        verdicts = self._words.table[numbers]
        if not verdicts.any():
            return [0.0] * 4
        exact = misspelled = quoted = 0.0
        for match, verdict in zip(WORD.finditer(text), verdicts.tolist(), strict=True):
            if verdict:
                share = quotation(text, *match.span())
                quoted += share
                exact += (1 - share) * (verdict == 2)
                misspelled += (1 - share) * (verdict == 1)
        found = np.count_nonzero(verdicts) / len(words)
        return [math.log1p(exact), math.log1p(misspelled), math.log1p(quoted), math.sqrt(found)]


class ToxicityModel:
    """A lexicon and the weights of what ``TermCounter`` measures."""

    def __init__(self, terms: list[str], weights: np.ndarray):
        self.terms, self.weights = terms, weights

    def predict(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -30, 30)))


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Words and stems that mark toxic documents in ``(doc_id, label, text)`` rows; their number
    is bounded by the sample's size."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), F.lit(0))
    after = F.arrays_zip(F.col("words").alias("word"), F.array_prepend("words", "").alias("before"))
    pairs = sample.select("label", F.xxhash64("text").alias("copy"), found.alias("words")).select("label", "copy", F.inline(after))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit(STEM))) for n in STEMS]
    terms = pairs.where(F.length("word") >= SHORTEST_TERM).withColumn("term", F.explode(F.array_compact(F.array("word", *stems))))
    toxic, clean = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    contexts = F.count_distinct(F.when(F.col("label") == 1, F.xxhash64("word", "before")))
    texts = F.count_distinct(F.when(F.col("label") == 1, F.col("copy")))
    terms = terms.groupBy("term").agg(contexts.alias("contexts"), texts.alias("texts"), toxic.alias("toxic"), clean.alias("clean"))
    total = sample.agg(toxic, clean).first()
    lift = F.col("toxic") / max(total[0], 1) / ((F.col("clean") + 0.5) / max(total[1], 1))
    common = (F.col("contexts") >= FEWEST_CONTEXTS) & (F.col("texts") >= FEWEST_TEXTS)
    kept = terms.where(common & (lift >= LEAST_LIFT))
    return [r.term for r in kept.select("term").orderBy("term").collect()]


def fit_toxicity_model(sample: DataFrame) -> ToxicityModel:
    """Learns lexicon and weights from a bounded sample of ``(doc_id, label, text)`` rows.

    Only four numbers for each document come to the driver.  Without toxic rows the lexicon is
    empty and every text scores the same, below 0.5.
    """
    terms = learn_lexicon(sample)

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TermCounter(terms)
        for texts in batches:
            yield pd.Series([counter.of(t) for t in texts], dtype=object)

    rows = sorted(tuple(r) for r in sample.select("label", measure("text")).collect())
    weights = np.zeros(5)
    weights[0] = -2.0
    if rows and terms:
        x = np.column_stack([np.ones(len(rows)), np.array([r[1] for r in rows])])
        y = np.array([r[0] for r in rows], float)
        for _ in range(25):  # Newton's steps of a logistic regression with a small penalty
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - y) + 0.1 * weights
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(5)
            weights = weights - np.linalg.solve(bend, slope)
    return ToxicityModel(terms, weights)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic, from its whole length; null and empty texts
    score like a text without any term, and equal texts score alike."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TermCounter(model.terms)
        for texts in batches:
            features = np.array([counter.of(t) for t in texts], float).reshape(-1, 4)
            yield pd.Series(model.predict(features))

    return score(text)
