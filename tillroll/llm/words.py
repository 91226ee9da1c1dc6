"""Numbering of words, so that tasks do per-word work once for each distinct word."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice

import numpy as np
import xxhash

WORD = re.compile(r"\w+")

#: Distinct words kept by a task before it forgets them and starts again.
MOST_WORDS = 400_000

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Numbering(dict):
    """Maps each word to its number in order of first sight."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def newest(self, count: int) -> list[str]:
        """The ``count`` words numbered last, in order of their numbers."""
        return list(islice(reversed(self), count))[::-1]


class WordTable:
    """What ``describe`` says about words, asked once for each distinct word.

    ``describe`` takes a list of words and returns an array with an entry or row for each.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray]):
        self._describe = describe
        self._forget()

    def _forget(self) -> None:
        self._numbering = Numbering()
        self._table = self._describe([])
        self._known = 0

    def number(self, words: list[str]) -> np.ndarray:
        """Numbers of the words in ``table``, good until the next call."""
        if len(self._numbering) > MOST_WORDS:
            self._forget()
        numbers = self._numbering.of(words)
        new = len(self._numbering) - self._known
        if new:
            if len(self._numbering) > len(self._table):
                room = np.zeros((2 * len(self._numbering), *self._table.shape[1:]), self._table.dtype)
                room[: self._known] = self._table[: self._known]
                self._table = room
            self._table[self._known : len(self._numbering)] = self._describe(self._numbering.newest(new))
            self._known = len(self._numbering)
        return numbers

    @property
    def table(self) -> np.ndarray:
        return self._table


def word_hashes(words: list[str]) -> np.ndarray:
    """64-bit hashes of words, equal in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one run, an empty one none."""
    if len(hashes) == 0:
        return hashes
    width = min(size, len(hashes))
    count = len(hashes) - width + 1
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mixed(out)


def numbered_copies(values: np.ndarray) -> np.ndarray:
    """Gives the second, third, ... copy of a value a hash of its own, so that a list with
    repeats becomes a set whose overlaps count repeats."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.ones(len(values), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    if first.all():
        return values
    places = np.arange(len(values))
    copy = places - np.maximum.accumulate(np.where(first, places, 0))
    out = values.copy()
    again = copy > 0
    out[order[again]] = mixed(ordered[again] + copy[again].astype(np.uint64) * _MIX_1)
    return out
