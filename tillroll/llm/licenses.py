"""License notices inside documents: fixed phrases, and notices that are close to known ones.

A notice is found where a block of a text holds nearly all words of a license template.  That is
a set-similarity join of all blocks with all templates.  Words are ranked by how often they occur
in all documents, rarest first.  A template and a block that share enough words must share one
among their first, rarest ones, so only blocks with such a word are looked at (prefix filter).
Blocks with too few words are passed over (length filter), as are those whose first shared word
leaves too few words behind it (position filter).  What remains is counted exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always mark a license, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Labels and the wording of usual notices.
TEMPLATES = [
    ("mit", "released under the MIT license"),
    ("mit", "licensed under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("bsd", "released under the BSD license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-nd", "licensed under CC BY-ND"),
    ("cc0", "released under CC0 into the public domain"),
]

#: Share of a template's words that a block must hold.  Templates of under ten words must be
#: there in full, as one word can tell two licenses apart.
CONTAINMENT = 0.9
#: Most words of all templates together; the templates are sent to every task.
MOST_TEMPLATE_WORDS = 1_000_000

#: Bytes of a text to lower-case letters, digits, bytes of other scripts, and blanks.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Places, in words from 0, where ``phrase`` stands."""
    joined, sought = b" %s " % b" ".join(words), b" %s " % b" ".join(phrase)
    places, passed, place, at = [], 0, 0, joined.find(sought)
    while at >= 0:
        place += joined.count(b" ", passed, at)
        places.append(place)
        passed, at = at, joined.find(sought, at + 1)
    return places


class Template:
    """A template's words, rarest first, and the least number of them that a block must hold."""

    def __init__(self, label: str, text: str, rank: dict[bytes, int], containment: float):
        words = words_of(text)
        self.label = label
        self.words = sorted(set(words), key=rank.__getitem__)
        self.least = math.ceil(containment * len(self.words) - 1e-9)
        self.prefix = self.words[: len(self.words) - self.least + 1]
        self.step = len(words)


class TemplateIndex:
    """Templates by the words of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[bytes, int], containment: float = CONTAINMENT):
        known = {word for _, text in templates for word in words_of(text)}
        self.rank = {word: i for i, word in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
        self.by_word: dict[bytes, list[tuple[int, Template]]] = {}
        for label, text in templates:
            template = Template(label, text, self.rank, containment)
            for place, word in enumerate(template.prefix):
                self.by_word.setdefault(word, []).append((place, template))

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """``(label, first word, words, containment)`` of every block that meets a template.

        The blocks for a template of n words are the runs of 2n words that start at multiples of
        n, so every passage as long as the template lies whole in one of them.
        """
        present = self.by_word.keys() & set(words)
        if not present:
            return []
        blocks = set()
        for place, word in enumerate(words):
            if word in present:
                for _, template in self.by_word[word]:
                    block = place // template.step
                    blocks.add((template, block))
                    if block:
                        blocks.add((template, block - 1))
        found = []
        for template, block in blocks:
            start = block * template.step
            run = words[start : start + 2 * template.step]
            shared = self._shared(template, run)
            if shared >= template.least:
                found.append((template.label, start, len(run), shared / len(template.words)))
        return sorted(found)

    def _shared(self, template: Template, run: list[bytes]) -> int:
        """Words that a block and a template share, or 0 once they can't be enough."""
        known = sorted({w for w in run if w in self.rank}, key=self.rank.__getitem__)
        if len(known) < template.least:
            return 0
        place = {word: i for i, word in enumerate(known)}
        first = next(((i, place[word]) for i, word in enumerate(template.prefix) if word in place), None)
        if first is None or min(len(template.words) - first[0], len(known) - first[1]) < template.least:
            return 0
        return sum(word in place for word in template.words)


def template_word_counts(docs: DataFrame, templates: list[tuple[str, str]]) -> dict[bytes, int]:
    """How often each word of the templates occurs in all documents."""
    known = {word for _, text in templates for word in words_of(text)}
    size = sum(len(words_of(text)) for _, text in templates)
    if size > MOST_TEMPLATE_WORDS:
        raise ValueError(f"the templates have {size} words, more than the {MOST_TEMPLATE_WORDS} that tasks can hold")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = Counter(words_of(text.as_py()))
                for word in known & words.keys():
                    total[word] += words[word]
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(word): n for word, n in counts.collect()}


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``(doc_id, n_words, phrases, notices)`` for every document.

    ``phrases`` lists ``(label, place)`` for each place of a fixed phrase, in words from 0.
    ``notices`` lists ``(label, place, words, containment)`` for each block that holds the share
    ``containment`` of a template's distinct words.  Null and empty texts have no words.  Repeated
    rows each get their own result.
    """
    index = TemplateIndex(templates, template_word_counts(docs, templates), containment)
    sought = [(label, words_of(phrase)) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, fixed, notices = [], [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                sizes.append(len(words))
                fixed.append([{"label": label, "place": p} for label, phrase in sought for p in phrase_places(words, phrase)])
                notices.append([dict(zip(fields, match, strict=True)) for match in index.matches(words)])
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(fixed, phrase_kind), pa.array(notices, notice_kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "notices"])

    fields = ("label", "place", "words", "containment")
    phrase_kind = pa.list_(pa.struct([("label", pa.string()), ("place", pa.int64())]))
    notice_kind = pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()), strict=True))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, phrases array<struct<label: string, place: long>>, "
        "notices array<struct<label: string, place: long, words: long, containment: double>>"
    )
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
