"""Approximate summaries with bounded memory per group.

* Distinct customers: HyperLogLog sketches (``hll_sketch_agg``); small groups stay in the
  sketch's exact list mode, and sketches of days or months can be merged later.
* Quantiles: Spark's Greenwald-Khanna ``percentile_approx``; every result is one of the
  input values, with rank error at most 1 / accuracy.
* Heavy hitters: per-product counts, combined map-side before the shuffle.
* Sampling: a Bernoulli sample taken at the scan, before any shuffle, so the same seed
  and input files give the same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEAN_ORDER_COLUMNS, fill_amounts, parsed_orders
from tillroll.functions.status import normalize_status
from tillroll.functions.dates import year_month
from tillroll.operators.reports import completed_orders

# log2 of the sketch size: relative standard error about 1.04 / 2**(14/2), i.e. 0.8 %.
HLL_LG_K = 14
# Rank accuracy of approximate quantiles: error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    done = completed_orders(enriched).where(F.col("order_year_month").isNotNull() & F.col("region").isNotNull())
    return done.groupBy("order_year_month", "region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("approx_customers")
    )


def approx_amount_quantiles(parsed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    known = parsed.where(F.col("product").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return known.groupBy("product").agg(F.count(F.lit(1)).alias("known_amounts"), q.alias("_q")).select(
        "product",
        "known_amounts",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def impute_amounts_approx(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``clean_orders`` with fills from approximate medians (sketch merges instead of
    exact value histograms)."""
    parsed = parsed_orders(orders)
    known = parsed.where(F.col("amount").isNotNull())
    per_product = (
        known.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"))
    )
    overall = known.agg(F.percentile_approx("amount", 0.5, accuracy)).scalar()
    out = fill_amounts(parsed, per_product, overall)
    out = out.withColumn("status", normalize_status("status")).withColumn("order_year_month", year_month("order_date"))
    return out.select(*CLEAN_ORDER_COLUMNS)


def heavy_hitters(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all rows, with their row counts."""
    n = orders.agg(F.count(F.lit(1))).scalar()
    counts = orders.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= F.lit(min_share) * n).select(
        "product", F.col("_rows").cast("double").alias("approx_rows")
    )


def sampled_revenue_estimate(clean_sampled: DataFrame, fraction: float) -> DataFrame:
    """Per month of a row sample of clean orders: sampled completed rows and the revenue
    estimate (sample sum / fraction)."""
    done = completed_orders(clean_sampled).where(F.col("order_year_month").isNotNull())
    return done.groupBy("order_year_month").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("amount"), F.lit(0.0)) / F.lit(fraction)).alias("estimated_revenue"),
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``; apply at the scan."""
    return df.where(F.rand(seed) < F.lit(fraction))


def buyer_sketches_by_day(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per order day and region: a mergeable sketch of the distinct buying customer ids
    of completed orders, with its estimate.  Sketches of days roll up to any period with
    ``roll_up_buyers`` without reading the orders again."""
    done = completed_orders(enriched).where(F.col("order_date").isNotNull() & F.col("region").isNotNull())
    return done.groupBy(F.col("order_date").alias("order_day"), "region").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("buyers_sketch")
    ).withColumn("approx_buyers", F.hll_sketch_estimate("buyers_sketch").cast("double"))


def roll_up_buyers(sketches: DataFrame, period: str = "month") -> DataFrame:
    """Distinct buyers per period ('month' or 'year') and region from daily sketches."""
    fmt = {"month": "yyyy-MM", "year": "yyyy"}[period]
    return sketches.groupBy(F.date_format("order_day", fmt).alias(period), "region").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch")).cast("double").alias("approx_buyers")
    )
