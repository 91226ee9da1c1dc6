"""Connected components of a graph of links, for links of any shape and number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def _linked_both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one comparable type.  Nodes are re-linked in
    alternating steps: every node hands its larger neighbours to the smallest node it knows
    (large star), then its smaller neighbours likewise (small star).  That keeps components
    together, never adds links, and turns every component into a star around its smallest
    node within a number of rounds that grows with the logarithm of its size, a long chain
    included.  The rounds end when a round changes nothing, so no cap can cut a component
    short.  Each round is written to the checkpoint folder; the driver only reads a count and
    a checksum of the links.  Links with a null end are ignored.
    """
    whole = materialize(links.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL"))
    nodes = materialize(_linked_both_ways(whole).select("a").distinct())
    stars = materialize(whole.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    known = Window.partitionBy("a")
    before = None
    while True:
        around = _linked_both_ways(stars).select("a", "b", F.min("b").over(known).alias("smallest"))
        large = around.where("b > a").select(F.col("b").alias("a"), F.least("a", "smallest").alias("b"))
        small = large.select("a", "b", F.min("b").over(known).alias("root"))
        small = small.select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        stars = materialize(small.where("a != b").distinct())
        digest = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == before:
            break
        before = digest
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.withColumnRenamed("a", "node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
