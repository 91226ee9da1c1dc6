"""Exact global ranks without funnelling rows through one task.

``rows_below`` counts, for every distinct value, the rows with a strictly smaller value.
Rows are first reduced to a histogram (one row per distinct value, map-side combined),
the histogram is range-partitioned so each partition holds a contiguous value range,
each partition ranks its own values, and a per-partition offset (one row per partition,
a bounded broadcast) turns local counts into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def rows_below_histogram(hist: DataFrame, value: str, count_col: str = "_n", descending: bool = False) -> DataFrame:
    """For a histogram ``(value, count_col)`` with unique values, add ``_below``: the sum
    of ``count_col`` over strictly smaller (or, if ``descending``, strictly larger) values,
    and ``_all``: the sum over all values."""
    spark = hist.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    # Both branches below must see one partitioning, so it is fixed first.
    ranged = materialize(hist.repartitionByRange(parts, order).withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(count_col).over(local), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum(count_col).alias("_part"))
    # One row per partition: a bounded broadcast.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part").over(everything).cast("long").alias("_all"),
    )
    return (
        with_local.join(F.broadcast(offsets), "_pid")
        .withColumn("_below", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def rows_below(df: DataFrame, value: str, descending: bool = False) -> DataFrame:
    """``(value, _n, _below)`` per distinct non-null value of ``df[value]``."""
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    return rows_below_histogram(hist, value, "_n", descending)


def quintile_score(df: DataFrame, value: str, out: str, descending: bool = False) -> DataFrame:
    """Add ``out`` = 1 + floor(5 * s / n), capped at 5, where s counts rows with a strictly
    smaller ``value`` (strictly larger if ``descending``) and n counts all rows."""
    below = rows_below(df, value, descending).select(value, "_below")
    n = df.agg(F.count(F.lit(1))).scalar()
    score = F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * F.col("_below") / n)).cast("int")
    return df.join(below, value, "left").withColumn(out, score).drop("_below")
