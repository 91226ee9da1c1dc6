"""Distributed prefix aggregates over a global order (running sum or maximum of strictly
earlier keys) without a single-task window.

The input holds one row per distinct order key.  It is range-partitioned on the key; each
partition computes its local prefix and its total, the partition totals (one row per
partition, a bounded broadcast) give each partition's carry-in, and the two combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def prefix_before(df: DataFrame, key: str, value: str, how: str = "sum", out: str = "_prefix") -> DataFrame:
    """Add ``out``: the sum (or max) of ``value`` over rows with a strictly smaller ``key``.

    ``key`` must be unique.  Sums start at 0; a maximum with no earlier row is null.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Both branches below must see one partitioning, so it is fixed first.
    ranged = materialize(df.repartitionByRange(parts, F.col(key).asc()).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(F.col(key).asc())
    local = ranged.withColumn("_local", agg(value).over(w.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "_part", agg(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    totals = local.groupBy("_pid").agg(F.max("_part").alias("_part"))
    carry = totals.select("_pid", agg("_part").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_pid")
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        combined = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_pid", "_local", "_part", "_carry")
