"""Exact medians that scale with the number of distinct values, not with rows.

Spark's ``median`` keeps every distinct value of a group in one in-memory map.  Here the
values are first reduced to a histogram ``(group, value, count)`` with a map-side combined
aggregate; a running count over each group's sorted histogram (a spillable window) then
locates the one or two middle values.  A hot group costs one task over its distinct
values only, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import rows_below_histogram


def value_histogram(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (group, non-null value): columns ``*by, value, _n``.

    Nulls are counted as 0 and dropped afterwards; a filter before would work out ``value`` twice.
    """
    return df.groupBy(*by, value).agg(F.count(value).alias("_n")).where(F.col("_n") > 0)


def median_from_histogram(
    hist: DataFrame, value: str, by: Sequence[str] = (), out: str = "median"
) -> DataFrame:
    """Interpolated median per group from a histogram with a ``_n`` count column.

    Output columns: ``*by, out, known`` where ``known`` is the number of values.  Per
    group, a running count over the group's sorted distinct values; without groups, the
    range-partitioned prefix count of ``tillroll.operators.ranking``.
    """
    if by:
        ordered = Window.partitionBy(*by).orderBy(value)
        running = hist.select(
            *by,
            value,
            "_n",
            (F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias(
                "_start"
            ),
            F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
        )
    else:
        running = rows_below_histogram(hist, value).select(
            value, "_n", F.col("_below").alias("_start"), F.col("_all").alias("_total")
        )
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)
    start = F.col("_start")
    end = start + F.col("_n")

    def holds(pos):
        return (start <= pos) & (end > pos)

    middle = running.where(holds(lo) | holds(hi))
    agg = middle.groupBy(*by).agg(
        F.max(F.when(holds(lo), F.col(value))).alias("_lo"),
        F.max(F.when(holds(hi), F.col(value))).alias("_hi"),
        F.max("_total").alias("known"),
    )
    return agg.select(*by, ((F.col("_lo") + F.col("_hi")) / 2).alias(out), F.col("known").cast("long").alias("known"))


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Exact interpolated median of ``value`` per group, nulls ignored; groups with no
    known value are absent.  Columns: ``*by, out, known``."""
    return median_from_histogram(value_histogram(df, value, by), value, by, out)


def exact_global_median(df: DataFrame, value: str, out: str = "median") -> DataFrame:
    """One row ``(out, known)``: the median over all rows, null with ``known`` 0 when empty.

    The final step runs over the distinct values of ``value`` (not over rows).
    """
    med = exact_median(df, value, (), out)
    empty = df.sparkSession.range(1).select(F.lit(None).cast("double").alias(out), F.lit(0).cast("long").alias("known"))
    # A global aggregate always yields one row; take the median's row if it exists.
    return med.unionByName(empty).agg(F.max(out).alias(out), F.max("known").alias("known"))
