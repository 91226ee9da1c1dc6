"""Approximate queries for very large inputs, with the exact SQL they approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import year_month
from tillroll.functions.status import normalize_status
from tillroll.operators import approx
from tillroll.operators.cleaning import amount_fills, fill_amounts, parsed_orders
from tillroll.plans.inputs import ShopTables
from tillroll.sources.landing import read_order_records

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(ShopTables(spark, folder).enriched)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_amount_quantiles(ShopTables(spark, folder).parsed_orders)


def impute_amounts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.impute_amounts_approx(ShopTables(spark, folder).orders)


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitters(ShopTables(spark, folder).orders)


def sampled_revenue_estimate(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample the landing rows at the scan; the fill medians still come from every row."""
    lines = read_order_records(spark, folder)
    parsed_all = parsed_orders(lines)
    per_product, global_row = amount_fills(parsed_all)
    sampled = parsed_orders(approx.bernoulli_sample(lines, fraction, seed))
    filled = fill_amounts(sampled, per_product, global_row.select("median_amount").scalar())
    filled = filled.withColumn("status", normalize_status("status")).withColumn("order_year_month", year_month("order_date"))
    return approx.sampled_revenue_estimate(filled, fraction)


def buyer_sketches_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx.buyer_sketches_by_day(ShopTables(spark, folder).enriched)
