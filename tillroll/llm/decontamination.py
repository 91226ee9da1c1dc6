"""Benchmark decontamination: finds benchmark items, or near copies of them, inside documents.

Windows as long as an item slide over a document.  Each gets a 64-bit similarity fingerprint
of its words; an index over blocks of the fingerprints looks up every item of that length
within a fixed number of differing bits; and the weighted similarity of five-word shingles decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import WORD, WordTable, numbered_copies, shingles, word_hashes
from tillroll.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints within this many bits have one of four 16-bit blocks that differs in three bits
#: at most, as 16 differing bits are needed to put four in each.  Windows of similarity 0.8 share
#: nearly all their words and differ in about 5 to 10 bits.
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16

#: Items searched for together; their index takes about 10 MB in a task.
ITEMS_AT_ONCE = 5000
_TABLE_BITS = np.uint64(22)


def _flips(most: int) -> np.ndarray:
    """Every block with at most ``most`` bits set."""
    blocks = np.arange(1 << BLOCK_BITS, dtype=np.uint32)
    return blocks[np.bitwise_count(blocks) <= most]


#: Of the three bits in which blocks may differ, one is tried when indexing and two when searching.
_INDEXED, _SEARCHED = _flips(1), _flips(2)


def _block_keys(prints: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint's blocks with every one of ``flips`` applied, one row for each
    fingerprint."""
    blocks = np.ascontiguousarray(prints).view(np.uint16).astype(np.uint32)
    places = np.arange(BLOCKS, dtype=np.uint32) << np.uint32(BLOCK_BITS)
    return ((blocks[:, :, None] ^ flips) | places[:, None]).reshape(len(prints), -1)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Similarity fingerprint of the ``width`` words from each start, as rows of eight bytes:
    a bit is set if more than half of the words' hashes have it set."""
    low, high = starts.min(), starts.max() + width
    bits = np.unpackbits(np.ascontiguousarray(hashes[low:high]).view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=counts[1:])
    ones = counts[starts - low + width] - counts[starts - low]
    return np.packbits(2 * ones > width, axis=1)


class SizedItems:
    """Items of one length, searchable by fingerprint."""

    def __init__(self, width: int, items: list[tuple[int, np.ndarray]]):
        self.width = width
        self.ids = [item for item, _ in items]
        self.units = [numbered_copies(shingles(hashes, SHINGLE_WORDS)) for _, hashes in items]
        self.prints = np.concatenate([fingerprints(h, np.zeros(1, int), width) for _, h in items])
        keys = _block_keys(self.prints, _INDEXED)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.owners = keys.reshape(-1)[order], order // keys.shape[1]

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item whose fingerprints differ in ``RADIUS`` bits at most."""
        wanted = _block_keys(prints, _SEARCHED)
        first = np.searchsorted(self.keys, wanted)
        counts = np.searchsorted(self.keys, wanted, "right") - first
        windows = np.repeat(np.arange(len(prints)), counts.sum(axis=1))
        first, counts = first[counts > 0], counts[counts > 0]
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        windows, items = np.divmod(np.unique(windows * len(self.ids) + self.owners[places]), len(self.ids))
        near = np.bitwise_count(prints[windows] ^ self.prints[items]).sum(1) <= RADIUS
        return windows[near], items[near]


class ItemIndex:
    """Benchmark items grouped by length, and a table of the shingles they hold."""

    def __init__(self, items: list[tuple[int, str]]):
        sized: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        #: Items too short for a shingle, by their words.
        self.short: dict[bytes, list[int]] = defaultdict(list)
        for item, text in items:
            hashes = word_hashes(WORD.findall(text.lower()))
            if len(hashes) >= SHINGLE_WORDS:
                sized[len(hashes)].append((item, hashes))
            elif len(hashes):
                self.short[hashes.tobytes()].append(item)
        self.sizes = [SizedItems(width, group) for width, group in sorted(sized.items())]
        known = [shingles(hashes, SHINGLE_WORDS) for group in sized.values() for _, hashes in group]
        self.known = np.unique(np.concatenate(known)) if known else np.empty(0, np.uint64)
        self.table = np.zeros(1 << int(_TABLE_BITS), bool)
        self.table[self.known >> (np.uint64(64) - _TABLE_BITS)] = True
        self.fewest = SIMILARITY * (min(sized, default=SHINGLE_WORDS) - SHINGLE_WORDS + 1)

    def search(self, hashes: np.ndarray) -> list[dict]:
        """The best window of each item that the text with these word hashes holds.

        A window can only reach the similarity if that share of its shingles occurs in some
        item, so others are passed over unseen.
        """
        if len(hashes) < SHINGLE_WORDS:
            same = self.short.get(hashes.tobytes(), [])
            return [{"item_id": item, "start": 0, "words": len(hashes), "similarity": 1.0} for item in same]
        if not len(self.known):
            return []
        runs = shingles(hashes, SHINGLE_WORDS)
        hits = self.table[runs >> (np.uint64(64) - _TABLE_BITS)]
        if np.count_nonzero(hits) < self.fewest:
            return []
        hits[hits] = np.isin(runs[hits], self.known)
        if np.count_nonzero(hits) < self.fewest:
            return []
        before = np.append(0, np.cumsum(hits))
        best: dict[int, dict] = {}
        for group in self.sizes:
            width = min(group.width, len(hashes))
            span = width - SHINGLE_WORDS + 1
            needed = SIMILARITY * (group.width - SHINGLE_WORDS + 1)
            starts = np.flatnonzero(before[span:] - before[:-span] >= needed)
            if not len(starts):
                continue
            for window, k in zip(*group.within_radius(fingerprints(hashes, starts, width)), strict=True):
                start = int(starts[window])
                shared = len(np.intersect1d(numbered_copies(runs[start : start + span]), group.units[k], assume_unique=True))
                similarity = shared / (span + len(group.units[k]) - shared)
                item = group.ids[k]
                if similarity >= SIMILARITY and similarity > best.get(item, {"similarity": 0})["similarity"]:
                    best[item] = {"item_id": item, "start": start, "words": width, "similarity": similarity}
        return list(best.values())


def item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all benchmark items, ``ITEMS_AT_ONCE`` at a time; rows without an id or a
    text are skipped and repeated rows count once."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    for block in batched(items.toLocalIterator(), ITEMS_AT_ONCE):
        yield ItemIndex([(item, text) for item, text in sorted(block)])


def leaks(text: Column, index: ItemIndex, docs: DataFrame) -> Column:
    """Array of the items that a text holds: ``item_id``, ``start`` and ``words`` of the best
    window, counted in words, and its ``similarity``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id: bigint, start: int, words: int, similarity: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(word_hashes)
        for texts in batches:
            found = []
            for own in texts:
                numbers = table.number(WORD.findall((own or "").lower()))
                found.append(shared.value.search(table.table[numbers]))
            yield pd.Series(found, dtype=object)

    return search(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, words, similarity)`` for each document and each benchmark item
    that it holds with a similarity of 0.8 or more.

    Letter case and punctuation do not count.  Items of fewer than five words are ordinary
    phrases inside a longer text, so only documents of just these words hold them.  Of equally
    similar windows the first counts.  Null and empty texts hold nothing; repeated rows give
    repeated results; without items the result is empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id bigint, start int, words int, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(benchmark):
        held = docs.select("doc_id", F.explode(leaks(F.col("text"), index, docs)).alias("leak"))
        found = found.union(held.select("doc_id", "leak.*"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    for block, index in enumerate(item_blocks(benchmark), 1):
        docs = docs.where(F.size(leaks(F.col("text"), index, docs)) == 0)
        if block % 10 == 0:  # keeps the indexes that one task holds few
            docs = materialize(docs)
    return docs
