"""Why the reports' revenue totals differ for the same completed orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_customers, reread
from tillroll.operators.reports import completed_orders


def revenue_reconciliation(clean_orders: DataFrame, clean_customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each report that adds up revenue, with ``order_revenue`` of the completed orders,
    ``catalog_copies`` that repeated catalog names add, ``left_out`` in ``left_out_rows`` rows whose
    month, category or region is unknown, and the ``report_revenue`` that remains.

    Orders are first summed by customer and product.  A catalog name counts how often it is listed,
    and how often without a category, so no order is repeated to measure its repetitions.
    """
    done = completed_orders(reread(clean_orders))
    sums = done.groupBy("customer_id", "product", F.col("order_year_month").isNull().alias("no_month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"), F.count(F.lit(1)).alias("rows")
    )
    listed = catalog.groupBy(F.col("product_name").alias("product")).agg(
        F.count(F.lit(1)).alias("times"), F.count(F.when(F.col("category").isNull(), 1)).alias("uncategorised")
    )
    rows = join_customers(sums, reread(clean_customers)).join(listed, "product", "left")
    times = F.coalesce("times", F.lit(1))
    skipped = {
        "monthly_revenue": F.when(F.col("no_month"), times).otherwise(0),
        "category_performance": F.coalesce("uncategorised", F.lit(1)),
        "regional_analysis": F.when(F.col("region").isNull(), times).otherwise(0),
    }

    def total(c: Column, name: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).alias(name)

    amount = F.col("amount")
    parts = [
        F.struct(
            F.lit(report).alias("report"),
            total(amount, "order_revenue"),
            total(amount * (times - 1), "catalog_copies"),
            total(amount * left_out, "left_out"),
            total(F.col("rows") * left_out, "left_out_rows"),
            total(amount * (times - left_out), "report_revenue"),
        )
        for report, left_out in skipped.items()
    ]
    return rows.agg(F.array(*parts).alias("reports")).select(F.inline("reports"))
