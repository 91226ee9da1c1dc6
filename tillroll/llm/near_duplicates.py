"""Near-duplicate documents by weighted minwise signatures made of darts.

A document is a weighted set of five-word shingles; a shingle's weight is how often it
occurs.  Each unit of weight is thrown a random sequence of darts, each with an arrival time
and a coordinate of the signature, that depends on the shingle alone.  The earliest dart of
each coordinate makes the signature: two documents agree on a coordinate with a probability
equal to their weighted similarity.  Only darts up to a short deadline are thrown, which
makes signatures sparse and fast.  Texts that agree on a band of coordinates share a bucket.
Each is first compared with the most central text there, which gathers the copies of one origin.
Then all texts of a bucket that are not yet together are compared: short digests of their
shingles rule out most pairs for certain, and exact similarity decides on the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import WORD, WordTable, mixed, numbered_copies, shingles, word_hashes
from tillroll.operators.components import connected_components
from tillroll.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 coordinates miss a pair of similarity 0.8 once in 20,000 times.
BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS

#: 64-bit numbers that hold the parities of a text's weight units.
PARITIES = 16
#: Buckets that hold more than this share of all texts are dealt out in parts of that size.
LARGEST_SHARE = 1 / 1000
#: Most texts of a bucket's part when all its texts are compared, and their share of all such texts.
LARGEST_PART, LARGEST_PART_SHARE = 50_000, 1 / 200

#: Most pairs whose texts are named to every task that reads weight units.
MOST_SENT_PAIRS = 1_000_000

#: Units of weight for which darts are thrown together.
UNITS_AT_ONCE = 100_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _earliest_darts(units: np.ndarray, owner: np.ndarray, deadlines: np.ndarray) -> np.ndarray:
    """Earliest dart of each coordinate for each document, 0 where none came in time."""
    times = np.zeros(len(units))
    seeds = units
    thrown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(seeds):
        seeds = mixed(seeds + _STEP)
        uniform = ((seeds >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        times = times - np.log(uniform) / COORDINATES
        early = times < deadlines[owner]
        seeds, times, owner = seeds[early], times[early], owner[early]
        darts = mixed(seeds)
        slots = owner * COORDINATES + (darts % np.uint64(COORDINATES)).astype(np.int64)
        thrown.append((times, slots, darts))
    when, slots, darts = (np.concatenate(parts) for parts in zip(*thrown, strict=True))
    latest_first = np.argsort(-when, kind="stable")
    earliest = np.zeros(len(deadlines) * COORDINATES, np.uint64)
    earliest[slots[latest_first]] = darts[latest_first]
    return earliest.reshape(-1, COORDINATES)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Signature of every set of weight units; sets must not be empty.

    The deadline lets each coordinate be hit with near certainty; documents with a
    coordinate left open are thrown at again with twice the time.
    """
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), COORDINATES), np.uint64)
    open_sets, patience = np.arange(len(sets)), math.log(COORDINATES) + 4
    while len(open_sets):
        owner = np.repeat(np.arange(len(open_sets)), sizes[open_sets])
        found = _earliest_darts(np.concatenate([sets[i] for i in open_sets]), owner, patience / sizes[open_sets])
        out[open_sets] = found
        open_sets, patience = open_sets[(found == 0).any(axis=1)], patience * 2
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature; equal bands have equal keys."""
    bands = signature.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        keys = mixed(keys * _STEP + bands[:, :, k])
    return keys.view(np.int64)


def parities(units: np.ndarray) -> np.ndarray:
    """For each of ``64 * PARITIES`` cells, whether an odd number of ``units`` fall into it.

    A unit that only one of two texts has changes one cell, so two texts differ in at least as
    many units as cells.
    """
    counts = np.bincount((units % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


class ShingleSets:
    """Turns texts into fingerprints and sets of weight units."""

    def __init__(self):
        self.hashes = WordTable(word_hashes)

    def of(self, text: str | None) -> tuple[bytes, np.ndarray]:
        """The fingerprint tells apart texts by their words alone, and texts without a word
        by their characters."""
        words = WORD.findall((text or "").lower())
        numbers = self.hashes.number(words)
        hashes = self.hashes.table[numbers]
        fingerprint = xxhash.xxh3_128_digest(hashes.tobytes() if words else (text or "").encode())
        return fingerprint, numbered_copies(shingles(hashes, SHINGLE_WORDS))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets = ShingleSets()
    for batch in batches:
        start, count, units = 0, 0, []
        prints: list[bytes] = []
        for row, text in enumerate(batch["text"]):
            fingerprint, own = sets.of(text.as_py())
            prints.append(fingerprint)
            units.append(own)
            count += len(own)
            if count >= UNITS_AT_ONCE or row + 1 == batch.num_rows:
                full = [k for k, u in enumerate(units) if len(u)]
                signed = signatures([units[k] for k in full]) if full else np.empty((0, COORDINATES), np.uint64)
                lengths = np.zeros(len(units), np.int32)
                lengths[full] = BANDS
                offsets = np.append(np.int32(0), np.cumsum(lengths, dtype=np.int32))
                bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(band_keys(signed).reshape(-1)))
                keys = [batch[name].slice(start, len(units)) for name in ("doc_id", "row_key")]
                cells = pa.array([parities(own) for own in units], pa.list_(pa.int64()))
                columns = [*keys, pa.array(prints, pa.binary()), bands, pa.array([len(own) for own in units], pa.int64()), cells]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "fingerprint", "bands", "size", "parities"])
                start, count, units, prints = row + 1, 0, [], []


def _unit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets = ShingleSets()
    for batch in batches:
        for row, text in enumerate(batch["text"]):
            units = pa.array([sets.of(text.as_py())[1].view(np.int64)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*[batch[name].slice(row, 1) for name in ("fingerprint", "near")], units], ["fingerprint", "near", "units"])


def _units(paired: DataFrame, docs: DataFrame) -> DataFrame:
    """``(fingerprint, near, units)``: weight units of every text of ``paired``, read from one row of each."""
    wanted = paired.select("row_key", "fingerprint", "near")
    rows = docs.select(_row_key().alias("row_key"), "text").join(wanted, "row_key").dropDuplicates(["row_key"])
    return materialize(rows.select("fingerprint", "near", "text").mapInArrow(_unit_sets, "fingerprint binary, near binary, units array<bigint>"))


def _alike(both: DataFrame) -> DataFrame:
    """The rows of ``both`` whose ``units_a`` and ``units_b`` have a weighted similarity of
    ``SIMILARITY`` or more."""
    shared = F.size(F.array_intersect("units_a", "units_b"))
    union = F.size("units_a") + F.size("units_b") - shared
    return both.where(shared >= SIMILARITY * union)


def _near_links(units: DataFrame) -> DataFrame:
    """``(a, b)`` for every text ``b`` that is similar to its central text ``a``."""
    others = units.where("near != fingerprint").select(F.col("near").alias("a"), F.col("fingerprint").alias("b"), F.col("units").alias("units_b"))
    middles = units.select(F.col("fingerprint").alias("a"), F.col("units").alias("units_a"))
    return _alike(others.join(middles, "a")).select("a", "b")


def _similar(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose texts ``a`` and ``b`` are similar.

    While pairs are few, only the units of their texts are moved.
    """
    pairs = materialize(pairs)
    if pairs.count() <= MOST_SENT_PAIRS:
        named = pairs.select(F.explode(F.array("a", "b")).alias("fingerprint"))
        units = units.join(F.broadcast(named), "fingerprint", "left_semi")
    sides = [units.select(F.col("fingerprint").alias(side), F.col("units").alias(f"units_{side}")) for side in "ab"]
    return _alike(pairs.join(sides[0], "a").join(sides[1], "b")).select(*pairs.columns)


def _buckets(texts: DataFrame) -> DataFrame:
    """``(band, part, parts, texts, fingerprint)`` of every text that shares a bucket with others:
    the bucket's key, its part that holds the text, its number of parts and how many texts it
    holds.

    Joins on ``band`` and ``part`` deal a bucket of many near copies out to many tasks.
    """
    entries = texts.select("fingerprint", F.explode("bands").alias("band"))
    part_size = max(1, math.ceil(texts.count() * LARGEST_SHARE))
    sizes = entries.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    sizes = materialize(sizes.withColumn("parts", F.ceil(F.col("texts") / part_size)))
    # A text is in BANDS buckets, so at most BANDS / LARGEST_SHARE = 25,000 buckets are that large.
    large = F.broadcast(sizes.where("parts > 1").select("band", F.col("parts").alias("__parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("__parts", F.lit(1)))
    dealt = entries.join(large, "band", "left").select("band", part.alias("part"), "fingerprint")
    return materialize(dealt.join(_in_parts(sizes), ["band", "part"]))


def _in_parts(buckets: DataFrame) -> DataFrame:
    """One row of ``buckets`` for each of its ``parts``."""
    return buckets.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))


def _nearest(buckets: DataFrame) -> DataFrame:
    """``(fingerprint, near)`` for every text of ``buckets``.  ``near`` is the most central text
    of its buckets: the one whose own buckets hold most texts, as the origin of many copies does."""
    company = F.sum("texts").over(Window.partitionBy("fingerprint"))
    met = buckets.select("band", "part", "parts", "fingerprint", F.struct(company.alias("company"), "fingerprint").alias("text"))
    middles = met.groupBy("band").agg(F.max("text").alias("middle"), F.first("parts").alias("parts"))
    joined = met.select("band", "part", "fingerprint").join(_in_parts(middles), ["band", "part"])
    nearest = joined.groupBy("fingerprint").agg(F.max("middle").alias("middle"))
    return nearest.select("fingerprint", F.col("middle.fingerprint").alias("near"))


def _may_be_similar(a: str, b: str) -> Column:
    """False only where the texts of the columns' prefixes ``a`` and ``b`` differ in too many
    units for a similarity of ``SIMILARITY``."""
    return F.greatest(_cells_apart(a, b), F.abs(F.col(f"size_{a}") - F.col(f"size_{b}"))) * (1 + SIMILARITY) <= (
        F.col(f"size_{a}") + F.col(f"size_{b}")
    ) * (1 - SIMILARITY) + 1e-6


def _cells_apart(a: str, b: str) -> Column:
    return reduce(add, [F.bit_count(F.col(f"parities_{a}")[k].bitwiseXOR(F.col(f"parities_{b}")[k])) for k in range(PARITIES)])


def _apart(buckets: DataFrame, placed: DataFrame) -> DataFrame:
    """``(a, b, group_a, group_b, cells)``: all pairs of texts of different groups that share a
    bucket and may be similar, with the number of parities in which they differ.

    A large bucket is dealt out in parts; each part meets all of the bucket's texts.
    """
    entries = buckets.select("band", "fingerprint").join(placed.select("fingerprint", "component"), "fingerprint")
    mixed = entries.groupBy("band").agg(F.count(F.lit(1)).alias("texts"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = materialize(mixed.where("low != high").select("band", "texts"))
    total = mixed.agg(F.sum("texts")).first()[0] or 0
    parts = F.ceil(F.col("texts") / max(1, min(LARGEST_PART, math.ceil(total * LARGEST_PART_SHARE))))
    rows = buckets.select("band", "fingerprint").join(mixed.select("band", parts.alias("parts")), "band").join(placed, "fingerprint")
    # Numbers known not to be null keep the code that compares a pair short enough to be compiled.
    numbers = F.array(*[F.coalesce(F.col("parities")[k], F.lit(0)) for k in range(PARITIES)])
    rows = materialize(rows.select("band", "parts", "fingerprint", "component", "size", numbers.alias("parities")))

    def side(x: str, part: Column) -> DataFrame:
        names = {"fingerprint": x, "component": f"group_{x}", "size": f"size_{x}", "parities": f"parities_{x}"}
        return rows.select("band", part.alias("part"), *[F.col(name).alias(new) for name, new in names.items()])

    own_part = F.pmod(F.xxhash64("fingerprint"), "parts")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = side("a", own_part).join(side("b", every_part), ["band", "part"])
    pairs = met.where((F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")) & _may_be_similar("a", "b"))
    return materialize(pairs.select("a", "b", "group_a", "group_b", _cells_apart("a", "b").alias("cells")).distinct())


def _joined(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` with those groups made one that ``links`` joins."""
    wholes = connected_components(links.select("group_a", "group_b")).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    joined = placed.join(wholes, "component", "left").select("fingerprint", F.coalesce("whole", "component").alias("component"))
    return materialize(joined)


def similar_groups(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """``(node, component)`` for the fingerprints of texts that share a bucket with others.

    A text is first compared with the most central text that shares a bucket with it, which
    gathers the copies of one origin.  Of every two groups that share a bucket, the texts that
    look most alike are compared next.  Last come all other pairs whose groups are still apart.
    """
    texts = signed.where(F.size("bands") > 0).groupBy("fingerprint")
    texts = materialize(texts.agg(*[F.first(name).alias(name) for name in ("bands", "size", "parities")], F.min("row_key").alias("row_key")))
    buckets = _buckets(texts)
    nearest = _nearest(buckets)
    paired = materialize(texts.select("fingerprint", "row_key", "size", "parities").join(nearest, "fingerprint"))
    units = _units(paired, docs)
    groups = connected_components(_near_links(units)).withColumnRenamed("node", "fingerprint")
    placed = paired.select("fingerprint", "size", "parities").join(groups, "fingerprint", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "fingerprint")))

    apart = _apart(buckets, placed)
    closest = apart.groupBy(F.least("group_a", "group_b").alias("group_a"), F.greatest("group_a", "group_b").alias("group_b"))
    closest = materialize(closest.agg(F.min(F.struct("cells", "a", "b")).alias("pair")).select("group_a", "group_b", "pair.a", "pair.b"))
    placed = _joined(placed, _similar(closest, units))
    sides = [placed.select(F.col("fingerprint").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab"]
    others = apart.select("a", "b").join(closest, ["a", "b"], "left_anti").join(sides[0], "a").join(sides[1], "b")
    placed = _joined(placed, _similar(others.where("group_a != group_b"), units))
    return placed.withColumnRenamed("fingerprint", "node")


def _row_key() -> Column:
    """Digest of a row's id and text; only repeated rows share it."""
    return F.unhex(F.md5(F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")))


def _placed(docs: DataFrame) -> DataFrame:
    """``(doc_id, row_key, class_id, is_first)`` for every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row_key binary, fingerprint binary, bands array<bigint>, size bigint, parities array<bigint>"
    signed = materialize(docs.select("doc_id", "text", _row_key().alias("row_key")).mapInArrow(_signed, schema))
    groups = similar_groups(signed, docs).withColumnRenamed("node", "fingerprint")
    rows = signed.select("doc_id", "row_key", "fingerprint", F.monotonically_increasing_id().alias("number"))
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first")
    texts = rows.groupBy("fingerprint").agg(smallest).join(groups, "fingerprint", "left")
    texts = texts.withColumn("component", F.coalesce("component", "fingerprint"))
    heads = texts.groupBy("component").agg(F.min("first").alias("head"))
    classes = texts.join(heads, "component").select("fingerprint", "head")
    first = F.col("number") == F.col("head.number")
    return rows.join(classes, "fingerprint").select("doc_id", "row_key", F.col("head.doc_id").alias("class_id"), first.alias("is_first"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id, is_first)`` for every document.

    ``class_id`` is the smallest ``doc_id`` of the documents that are linked, directly or
    through others, by the same words or a weighted similarity of five-word shingles of 0.8
    or more; ``is_first`` marks the one row that stands for its class.  A document without
    copies is a class of its own.  Letter case and punctuation do not count.  Null and empty
    texts are equal texts; texts without words are equal only by their characters.  Of rows
    with the same ``doc_id`` each is placed by its own text, and one of a class's rows is
    first; a null ``doc_id`` counts as the largest.
    """
    return _placed(docs).drop("row_key")


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for their class; of equal rows
    one stays."""
    first = _placed(docs).where("is_first").select(F.col("row_key").alias("__row_key"))
    return docs.withColumn("__row_key", _row_key()).join(first, "__row_key").dropDuplicates(["__row_key"]).drop("__row_key")
