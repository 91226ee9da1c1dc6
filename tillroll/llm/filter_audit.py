"""How document filters interact: what each removes in every order they can be applied in.

Four filters look at a text alone.  The fifth rejects repeated texts, which takes all texts.
They are dealt to tasks by how they begin: by a short prefix where few texts share it, and by a
longer one where many do.  A task puts the whole texts of one prefix into a compressed trie, whose
terminals hold the smallest document id.  Every other document that ends there is a copy.

Tasks that read the documents already do so with the texts they see.  Only the first document of
each text leaves such a task with its text, so a text that is repeated very often is not sent
very often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from tillroll.session import materialize

#: Letters of the filters, in the order of the bits that mark a failure.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

#: Lengths of prefixes, in bytes.  Beyond the last one, the whole text is used.
PREFIXES = (16, 64, 256, 1024, 4096, 16384)
#: Most bytes of text that share a prefix, unless they are copies.  100 TB thus have at most five
#: million prefixes that are too common, of 8 bytes each.
MOST_BYTES = 128 << 20
#: Bytes of distinct texts after which a reading task starts a new trie.
READ_BYTES = 32 << 20
BATCH_BYTES = 4 << 20

_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = b"#$%&*|"

_FOUND = [("lang", pa.string()), ("failed", pa.int32()), ("n", pa.int64()), ("prefix", pa.binary()), ("text", pa.binary())]


def failures(text: bytes) -> int:
    """Bits of the filters that a text fails on its own.

    A: under 100 words.  B: under 80 % of the words are distinct.  C: over 10 % of the characters
    are capitals A-Z.  D: it holds one of ``#$%&*|``.  Words are parted by ASCII white space.
    """
    words = text.split()
    length = len(text.translate(None, _CONTINUATION))
    failed = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > 10 * length,
        len(text.translate(None, _MARKS)) < len(text),
    )
    return sum(bit << i for i, bit in enumerate(failed))


class Node:
    """A run of bytes, what may follow it, and the first document that ends with it."""

    __slots__ = ("doc_id", "edge", "failed", "langs", "next")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.next: dict[int, Node] = {}
        self.doc_id = None
        self.failed = 0
        self.langs: dict[str | None, int] = {}


def _shared(edge: bytes, text: bytes, start: int) -> int:
    """Length of the longest prefix of ``edge`` that ``text`` has at ``start``."""
    low, high = 0, len(edge)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], start + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts.  Where a text ends, it holds the smallest document id
    and counts that document's rows by language."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = 0

    def end(self, text: bytes) -> Node:
        """The node where ``text`` ends, added if missing."""
        node, at = self.root, 0
        while at < len(text):
            following = node.next.get(text[at])
            if following is None:
                following = node.next[text[at]] = Node(text[at:])
                self.size += len(text) - at
                return following
            shared = _shared(following.edge, text, at)
            if shared < len(following.edge):
                upper = node.next[text[at]] = Node(following.edge[:shared])
                following.edge = following.edge[shared:]
                upper.next[following.edge[0]] = following
                following = upper
            node, at = following, at + shared
        return node

    def add(self, text: bytes, doc_id: object, lang: str | None, n: int, failed: int | None = None) -> Iterator[tuple]:
        """Adds ``n`` rows of a document and yields those that are now known to be copies."""
        node = self.end(text)
        if not node.langs:
            node.failed = failures(text) if failed is None else failed
        if not node.langs or doc_id < node.doc_id:
            for other, m in node.langs.items():
                yield node.doc_id, other, node.failed | COPY, m, None, None
            node.doc_id, node.langs = doc_id, {lang: n}
        elif doc_id == node.doc_id:
            node.langs[lang] = node.langs.get(lang, 0) + n
        else:
            yield doc_id, lang, node.failed | COPY, n, None, None

    def firsts(self) -> Iterator[tuple[bytes, Node]]:
        """Every text with the node where it ends."""
        waiting = [(b"", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.edge
            if node.langs:
                yield text, node
            waiting += [(text, following) for following in node.next.values()]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Packs rows that end with a text or null into batches of a few megabytes."""
    packed, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*packed, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for row in rows:
        packed.append(row)
        size += 100 + len(row[-1] or b"")
        if size > BATCH_BYTES:
            yield batch()
            packed, size = [], 0
    if packed:
        yield batch()


def common_prefixes(docs: DataFrame, most_bytes: int = MOST_BYTES) -> set[int]:
    """Hashes of the prefixes that begin more than ``most_bytes`` of longer texts, as unsigned
    XXH64 with Spark's seed of 42."""
    text = F.col("text").cast("binary")
    hashed = [F.when(F.length(text) > n, F.xxhash64(F.substring(text, 1, n))) for n in PREFIXES]
    begun = docs.select(F.length(text).cast("long").alias("size"), F.explode(F.array(*hashed)).alias("prefix"))
    sizes = begun.where("prefix IS NOT NULL").groupBy("prefix").agg(F.sum("size").alias("size"))
    return {row.prefix % (1 << 64) for row in sizes.where(F.col("size") > most_bytes).select("prefix").collect()}


def failed_filters(docs: DataFrame, most_bytes: int = MOST_BYTES, read_bytes: int = READ_BYTES) -> DataFrame:
    """``(doc_id, lang, failed, n)``: the filters that documents fail, as bits in the order of
    ``FILTERS``, and how many rows of ``docs`` that stands for.

    A document fails ``E`` if one with a smaller id has the same text.  Rows that repeat an id and
    its text are thus no copies of each other.  A null text is an empty one.  A row with a null id
    is no copy and has none.
    """
    common = common_prefixes(docs, most_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def prefix(text: bytes) -> bytes:
        for n in PREFIXES:
            if len(text) <= n:
                break
            if not common or xxhash.xxh64_intdigest(text[:n], 42) not in common:
                return text[:n]
        return text

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie = TextTrie()

        def firsts() -> Iterator[tuple]:
            for text, node in trie.firsts():
                for lang, n in node.langs.items():
                    yield node.doc_id, lang, node.failed, n, prefix(text), text

        for doc_id, lang, text in _rows(batches):
            if doc_id is None:
                yield None, lang, failures(text or b""), 1, None, None
                continue
            yield from trie.add(text or b"", doc_id, lang, 1)
            if trie.size > read_bytes:
                yield from firsts()
                trie = TextTrie()
        yield from firsts()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie, current = TextTrie(), None

        def firsts() -> Iterator[tuple]:
            for _, node in trie.firsts():
                for lang, n in node.langs.items():
                    yield node.doc_id, lang, node.failed, n, None, None

        for doc_id, lang, failed, n, begin, text in _rows(batches):
            if begin != current and trie.size > read_bytes:
                yield from firsts()
                trie = TextTrie()
            current = begin
            yield from trie.add(text, doc_id, lang, n, failed)
        yield from firsts()

    fields = [pa.field("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), *_FOUND]
    row = from_arrow_schema(pa.schema(fields))

    def packed(rows: Callable) -> Callable:
        return lambda batches: _batches(rows(batches), pa.schema(fields))

    whole = docs.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("binary"))
    seen = materialize(whole.mapInArrow(packed(read), row))
    first = seen.where("text IS NOT NULL").repartitionByRange("prefix").sortWithinPartitions("prefix")
    return seen.where("text IS NULL").union(first.mapInArrow(packed(compare), row)).select("doc_id", "lang", "failed", "n")


def outcomes() -> list[tuple]:
    """``(failed, filter_order, step, filter, kept, removed, redundant, alone)`` for every set of
    failed filters, order of the filters and step: what happens there to a document."""
    rows = []
    for failed in range(1 << len(FILTERS)):
        for order in map("".join, permutations(FILTERS)):
            gone = False
            for step, letter in enumerate(order, 1):
                bit = 1 << FILTERS.index(letter)
                fails = bool(failed & bit)
                removed = fails and not gone
                redundant = fails and gone
                gone = gone or fails
                rows.append((failed, order, step, letter, int(not gone), int(removed), int(redundant), int(failed == bit)))
    return rows


def filter_interactions(docs: DataFrame, labels: DataFrame, **limits: int) -> DataFrame:
    """What every filter does at every step of every order, for each language.

    Returns ``part`` (the language, empty for null), ``filter_order``, ``step`` (from 1) and
    counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its
    filter, but were removed before), ``unique_fails`` (they fail its filter only), ``good_lost``
    and ``toxic_lost`` (removed by it though labelled good, or toxic), and ``shapley``: those its
    filter removes in all orders together.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  A document labelled more than once is good, or toxic, if any label says so.  An
    empty table gives no rows.  ``limits`` go to ``failed_filters``.
    """
    spark = docs.sparkSession
    failed = failed_filters(docs, **limits).groupBy("doc_id", "lang", "failed").agg(F.sum("n").alias("n"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    def count(where: str) -> Column:
        return F.sum(F.when(F.col(where), F.col("n")).otherwise(0)).alias(where)

    groups = failed.join(known, "doc_id", "left").groupBy(F.coalesce("lang", F.lit("")).alias("part"), "failed")
    counts = groups.agg(F.sum("n").alias("n"), count("good"), count("toxic"))
    kinds = "failed int, filter_order string, step int, filter string, kept int, removed int, redundant int, alone int"
    steps = counts.join(F.broadcast(spark.createDataFrame(outcomes(), kinds)), "failed")

    def total(what: str, n: str = "n") -> Column:
        return F.sum(F.col(what) * F.col(n))

    report = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("kept").alias("kept"),
        total("removed").alias("removed"),
        total("redundant").alias("redundant"),
        total("alone").alias("unique_fails"),
        total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"),
    )
    of_filter = Window.partitionBy("part", "filter")
    return report.withColumn("shapley", F.sum("removed").over(of_filter)).drop("filter")
