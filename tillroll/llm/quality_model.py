"""Quality classifier that reads a document as a bag of passages.

Every passage of a text is encoded; gated attention, learned from document labels alone,
weighs the passages, and the weighted mean of their encodings is scored.  A document with one
bad part among good ones is thus judged by the part that matters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import WordTable

PASSAGE_WORDS = 64
#: Labelled documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 6000

_ENDINGS = 24
_TRAITS = 8
WORD_FEATURES = _TRAITS + _ENDINGS
FEATURES = WORD_FEATURES + 3

_WORD = re.compile(r"\S+")
_SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")


def word_features(word: str) -> list[float]:
    """Traits of a word's characters and a hashed code of its ending."""
    n = len(word)
    code = [0.0] * _ENDINGS
    code[sum(ord(c) * 31**k for k, c in enumerate(word[-3:])) % _ENDINGS] = 1.0
    letters = sum(map(str.isalpha, word))
    capitals = sum(map(str.isupper, word))
    symbols = len(_SYMBOL.findall(word))
    traits = [min(n, 30) / 10, capitals / n, symbols / n, letters / n, sum(map(str.isdigit, word)) / n]
    return [*traits, float(not letters), float(n > 25), float(word[-1] in ".!?"), *code]


class PassageFeatures:
    """Feature rows of the passages of texts; each distinct word is looked at once."""

    def __init__(self):
        self.words = WordTable(lambda words: np.array([*map(word_features, words)], np.float32).reshape(-1, WORD_FEATURES))

    def of(self, text: str | None) -> np.ndarray:
        """One row for each ``PASSAGE_WORDS`` words; a text without words is one row of zeros."""
        words = self.words.number(_WORD.findall(text or ""))
        if not len(words):
            return np.zeros((1, FEATURES), np.float32)
        starts = np.arange(0, len(words), PASSAGE_WORDS)
        sizes = np.diff(np.append(starts, len(words)))[:, None]
        seen = np.ones(len(words), np.float32)
        seen[np.unique(words, return_index=True)[1]] = 0
        again = np.zeros(len(words), np.float32)
        again[1:] = words[1:] == words[:-1]
        repeats = np.add.reduceat(np.column_stack([seen, again]), starts) / sizes
        traits = np.add.reduceat(self.words.table[words], starts) / sizes
        return np.column_stack([traits, repeats, np.minimum(sizes / PASSAGE_WORDS, 1)]).astype(np.float32)


class AttentionModel:
    """Encoder, gated attention and scorer, fitted by gradient descent."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

        def small(*shape: int) -> np.ndarray:
            return draw.normal(0, 1 / np.sqrt(shape[0]), shape)

        self.encode, self.shift = small(FEATURES, hidden), np.zeros(hidden)
        self.content, self.gate, self.attend = small(hidden, hidden), small(hidden, hidden), small(hidden)
        self.score, self.bias = np.zeros(hidden), np.zeros(1)

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        sizes = np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ self.encode + self.shift)
        t, g = np.tanh(h @ self.content), 1 / (1 + np.exp(-(h @ self.gate)))
        weight = (t * g) @ self.attend
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bag = np.add.reduceat(h * weight[:, None], starts)
        chance = 1 / (1 + np.exp(-np.clip(bag @ self.score + self.bias, -30, 30)))
        return sizes, h, t, g, weight, bag, chance

    def predict(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document; its passages begin at ``starts``."""
        return self._forward((passages - self.mean) / self.scale, starts)[-1]

    def fit(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.02) -> AttentionModel:
        """Fits all weights to document labels with the Adam rule."""
        self.mean, self.scale = passages.mean(0), passages.std(0) + 1e-3
        x = (passages - self.mean) / self.scale
        names = ("encode", "shift", "content", "gate", "attend", "score", "bias")
        first = {n: np.zeros_like(getattr(self, n)) for n in names}
        second = {n: np.zeros_like(getattr(self, n)) for n in names}
        for step in range(1, steps + 1):
            sizes, h, t, g, weight, bag, chance = self._forward(x, starts)
            error = (chance - labels) / len(labels)
            to_bag = np.repeat(error[:, None] * self.score, sizes, axis=0)
            to_weight = (h * to_bag).sum(1)
            to_weight = weight * (to_weight - np.repeat(np.add.reduceat(weight * to_weight, starts), sizes))
            to_both = to_weight[:, None] * self.attend
            to_t, to_g = to_both * g * (1 - t * t), to_both * t * g * (1 - g)
            to_h = (to_bag * weight[:, None] + to_t @ self.content.T + to_g @ self.gate.T) * (1 - h * h)
            slopes = (x.T @ to_h, to_h.sum(0), h.T @ to_t, h.T @ to_g, (t * g).T @ to_weight, bag.T @ error, error.sum(keepdims=True))
            for name, slope in zip(names, slopes, strict=True):
                value = getattr(self, name)
                slope = slope + 1e-4 * value
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope**2 - second[name])
                value -= rate * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
        return self


def fit_quality_model(sample: DataFrame) -> AttentionModel:
    """Fits a model to ``(label, text)`` rows.

    The rows must be a bounded sample (see ``labelled_sample``): the features of their
    passages, not their texts, come to the driver.  Without rows, or with one label only, the
    model gives every document that label's share, or 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = PassageFeatures()
        for batch in batches:
            rows = pa.array([features.of(t.as_py()).tobytes() for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.string()), batch["label"], rows], ["key", "label", "passages"])

    rows = sample.select("doc_id", "label", "text").mapInArrow(run, "key string, label int, passages binary").collect()
    rows.sort(key=lambda r: (r.key, bytes(r.passages)))
    model = AttentionModel()
    if not rows:
        return model
    labels = np.array([r.label for r in rows], float)
    if labels.min() == labels.max():
        model.bias[:] = 5.0 if labels[0] else -5.0
        return model
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows]
    starts = np.cumsum([0, *map(len, bags[:-1])])
    return model.fit(np.concatenate(bags).astype(float), starts, labels)


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Probability from 0 to 1 that a text is good, from its whole length; null and empty texts
    get the score of an empty passage, and equal texts get equal scores."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = PassageFeatures()
        for texts in batches:
            bags = [features.of(t) for t in texts]
            if not bags:
                yield pd.Series([], dtype=float)
                continue
            starts = np.cumsum([0, *map(len, bags[:-1])])
            yield pd.Series(model.predict(np.concatenate(bags), starts))

    return score(text)
