"""Byte-pair encoding and decoding of documents.

Every task gathers the distinct words of its documents and merges them all at once: an
index maps each mergeable pair of neighbouring symbols to all its positions, the pairs are
applied in ascending order of their rank, and each merge files the pairs it creates in the
index.  A word that occurs in a thousand documents of a partition is merged once.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tillroll.llm.words import MOST_WORDS, Numbering

#: Documents per batch handed back to Spark.
ROWS_OUT = 256
WORD_END = "</w>"
#: The split of public vocabularies with word ends, and the same split for texts of Latin
#: characters only, which need no Unicode properties.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+"
BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\u02ff]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Vocabulary:
    """Tables of a byte-level vocabulary with word ends, read from a tokenizer's JSON."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        self.normalizer = Tokenizer.from_str(text).normalizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.splits = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in [*ids.items(), *self.special.items()]:
            self.tokens[number] = token
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + WORD_END] for c in letters], np.int64)
        #: One more than the largest id; stands beside the last symbol of a word.
        self.edge = len(self.tokens)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        keys = self.left * (self.edge + 1) + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 for pairs that never merge."""
        keys = left * (self.edge + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)


def merge_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words one after the other, and the number of tokens of each word.

    Ranks are applied to all words together.  That equals merging each word alone, as words
    share no pair and a merge only creates pairs of a later rank (a merged symbol exists
    only from its own rank on).
    """
    encoded = [w.encode() for w in words]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    letters = np.frombuffer(b"".join(encoded), np.uint8)
    size = len(letters)
    ends = np.cumsum(lengths) - 1
    symbols = np.append(vocabulary.inner[letters], vocabulary.edge)
    symbols[ends] = vocabulary.final[letters[ends]]
    following = np.arange(1, size + 2)
    following[ends] = size
    previous = np.arange(-1, size)
    previous[ends - lengths + 1] = size

    ranks = vocabulary.ranks(symbols[:size], symbols[following[:size]])
    order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
    active, starts = np.unique(ranks[order], return_index=True)
    positions = dict(zip(active.tolist(), np.split(order, starts[1:]), strict=True)) if len(active) else {}
    created: dict[int, list[int]] = defaultdict(list)
    waiting = active.tolist()
    while waiting:
        rank = heapq.heappop(waiting)
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = np.unique(np.concatenate([positions.pop(rank, order[:0]), np.array(created.pop(rank, []), np.int64)]))
        at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
        if left == right:
            at = _apart(at, following)
        if not len(at):
            continue
        gone = following[at]
        symbols[at], symbols[gone] = vocabulary.merged[rank], -1
        following[at] = following[gone]
        previous[following[at]] = at
        before = previous[at]
        touched = np.concatenate([at, before[before < size]])
        found = vocabulary.ranks(symbols[touched], symbols[following[touched]])
        for place, new in zip(touched[found >= 0].tolist(), found[found >= 0].tolist(), strict=True):
            if new not in created and new not in positions:
                heapq.heappush(waiting, new)
            created[new].append(place)
    kept = symbols[:size] >= 0
    counts = np.add.reduceat(kept, ends - lengths + 1, dtype=np.int64) if size else lengths
    return symbols[:size][kept], counts


def _apart(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of overlapping pairs of equal symbols, every other one, from the left."""
    chosen, taken = [], -1
    for place, after in zip(at.tolist(), following[at].tolist(), strict=True):
        if place == taken:
            continue
        chosen.append(place)
        taken = after
    return np.array(chosen, np.int64)


class Encoder:
    """Encodes texts; remembers the tokens of the words it has seen, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.splitter = Split(Regex(vocabulary.splits), "removed", invert=True)
        self.find_latin = re.compile(LATIN_SPLIT).findall if vocabulary.splits == SPLIT else None
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.numbering = Numbering()
        self.ids = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.decoded: list[str] = []

    def _words(self, text: str) -> list[str]:
        """Words of a text; a special token is a word that no other text can give."""
        words: list[str] = []
        for k, part in enumerate(self.special.split(text)):
            if k % 2:
                words.append(part)
            elif self.find_latin and not BEYOND_LATIN.search(part):  # lower case is all that changes
                words += self.find_latin(part.lower())
            else:
                words += [w for w, _ in self.splitter.pre_tokenize_str(self.vocabulary.normalizer.normalize_str(part))]
        return words

    def _learn(self) -> None:
        new = len(self.numbering) - len(self.decoded)
        if not new:
            return
        words = self.numbering.newest(new)
        special = self.vocabulary.special
        ids, counts = merge_words([w if w not in special else "x" for w in words], self.vocabulary)
        starts = np.append(0, np.cumsum(counts))
        for k, word in enumerate(words):
            if word in special:
                ids[starts[k]] = special[word]
        tokens = list(map(self.vocabulary.tokens.__getitem__, ids.tolist()))
        edges = starts.tolist()
        self.decoded += [" ".join(tokens[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.starts = np.concatenate([self.starts, starts[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Iterator[str]) -> Iterator[tuple[np.ndarray, str]]:
        """Token ids and decoded text of every text."""
        if len(self.numbering) > MOST_WORDS:
            self._forget()
        documents = [self.numbering.of(self._words(text)) for text in texts]
        self._learn()
        for words in documents:
            first, counts = self.starts[words], self.starts[words + 1] - self.starts[words]
            ends = np.cumsum(counts)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)
            yield self.ids[places].astype(np.int32), " ".join(map(self.decoded.__getitem__, words.tolist()))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids and decoded text of every document.

    ``tokenizer`` is the JSON text of a byte-level pair-merging tokenizer with word ends; its
    size is that of one vocabulary, so it travels with the tasks.  Returns ``doc_id``,
    ``token_ids`` and ``decoded``: the tokens' strings joined by spaces, special tokens
    included.  A null or empty text has no tokens and decodes to an empty text; repeated rows
    give repeated results; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            results = encoder.encode(text.as_py() or "" for text in batch["text"])
            for start in range(0, batch.num_rows, ROWS_OUT):
                keys = batch["doc_id"].slice(start, ROWS_OUT)
                part = [next(results) for _ in range(len(keys))]
                offsets = np.cumsum([0, *(len(ids) for ids, _ in part)], dtype=np.int32)
                flat = np.concatenate([ids for ids, _ in part])
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                decoded = pa.array([text for _, text in part], pa.string())
                yield pa.RecordBatch.from_arrays([keys, tokens, decoded], ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")
