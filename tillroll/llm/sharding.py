"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Shards own many points of a ring.  A row belongs to the first point clockwise from the place
its key hashes to; when that point's shard is full, the row continues clockwise to the next
shard with room.  Shard sizes thus differ by one row at most, while most rows stay where plain
hashing puts them, also when a shard is added.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places on the ring.  Rows are counted and ranked by place, so this also bounds the plan of
#: the ring that the driver makes.
PLACES = 1 << 16
#: Points of each shard on the ring.
VIRTUAL_NODES = 256


def _place(*columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(PLACES)).cast("int")


def ring_owners(docs: DataFrame, shards: int, nodes: int) -> list[int]:
    """Shard that owns each place of the ring: that of the next virtual node clockwise."""
    spark = docs.sparkSession
    points = spark.range(shards * nodes).select((F.col("id") % shards).alias("shard"), F.floor(F.col("id") / shards).alias("node"))
    first = points.groupBy(_place(F.col("shard"), F.col("node")).alias("place")).agg(F.min("shard").alias("shard"))
    owners: list[int] = [-1] * PLACES
    for place, shard in first.collect():
        owners[place] = shard
    owner = next(s for s in owners if s >= 0)
    for place in reversed(range(PLACES)):
        owner = owners[place] = owners[place] if owners[place] >= 0 else owner
    return owners


def fill_ring(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Walks the ring and fills the shards: ``(place, first, last, shard, slot)`` for each run of
    ranks ``first`` to ``last`` of a place's rows that goes to one shard from ``slot`` on.

    Shards take an equal share, the first ones one row more if the rows don't divide evenly.
    Rows that a full shard turns away queue up and go to the next shard with room.
    """
    share, more = divmod(sum(counts.values()), shards)
    room = [share + (s < more) for s in range(shards)]
    slots = [0] * shards
    waiting: deque[tuple[int, int, int]] = deque()
    runs = []
    for step in range(2 * PLACES):
        place = step % PLACES
        if step < PLACES and place in counts:
            waiting.append((place, 0, counts[place]))
        elif step >= PLACES and not waiting:
            break
        shard = owners[place]
        while waiting and room[shard]:
            origin, first, end = waiting.popleft()
            taken = min(end - first, room[shard])
            runs.append((origin, first, first + taken - 1, shard, slots[shard]))
            room[shard] -= taken
            slots[shard] += taken
            if first + taken < end:
                waiting.appendleft((origin, first + taken, end))
    return runs


def assign_shards(docs: DataFrame, shards: int, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``shard`` runs from 0 to ``shards`` - 1 and row counts differ by one at most; ``slot``
    numbers a shard's rows from 0 without gaps.  ``size`` is the text's bytes in UTF-8 plus 16,
    and ``text_crc32`` its checksum; a null text counts as empty.  The key is ``doc_id``; rows
    with a null id, and rows that share an id, are told apart by their text, and rows equal in
    both take neighbouring slots.  Other columns are ignored.  Only the number of rows at each
    place comes to the driver, and texts are not shuffled.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = rows.withColumn("place", _place(F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text_crc32"))))
    counts = {r["place"]: r["count"] for r in placed.groupBy("place").count().collect()}
    runs = fill_ring(counts, ring_owners(docs, shards, nodes), shards)
    plan = spark.createDataFrame(runs, "place int, first long, last long, shard int, start long")
    ranked = placed.selectExpr("*", "row_number() OVER (PARTITION BY place ORDER BY xxhash64(doc_id, 1), doc_id, text_crc32, size) - 1 AS rank")
    inside = (ranked["place"] == plan["place"]) & ranked["rank"].between(plan["first"], plan["last"])
    slot = (F.col("start") + F.col("rank") - F.col("first")).alias("slot")
    return ranked.join(F.broadcast(plan), inside).select("doc_id", "size", "text_crc32", "shard", slot)
