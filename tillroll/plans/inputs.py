"""The shop's tables in one folder, and the cleaned and enriched views derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.status import normalize_status

from tillroll.operators.cleaning import clean_customers, clean_orders, parsed_orders
from tillroll.operators.joins import enrich_orders, orders_with_catalog, reread
from tillroll.sources.landing import read_customer_records, read_order_records, read_product_catalog


class ShopTables:
    """Lazy DataFrames over a folder of landing tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def orders(self) -> DataFrame:
        """Order landing lines, null tokens applied."""
        return read_order_records(self.spark, self.folder)

    @cached_property
    def customers(self) -> DataFrame:
        """Customer landing lines, null tokens applied."""
        return read_customer_records(self.spark, self.folder)

    @cached_property
    def raw_orders(self) -> DataFrame:
        """Order landing lines as stored (no null tokens applied)."""
        return read_order_records(self.spark, self.folder, tokens=False)

    @cached_property
    def raw_customers(self) -> DataFrame:
        """Customer landing lines as stored (no null tokens applied)."""
        return read_customer_records(self.spark, self.folder, tokens=False)

    @cached_property
    def catalog(self) -> DataFrame:
        return read_product_catalog(self.spark, self.folder)

    @cached_property
    def parsed_orders(self) -> DataFrame:
        """Kept order rows with parsed dates and amounts, before filling."""
        return parsed_orders(self.orders)

    @cached_property
    def anchor(self) -> Column:
        """Scalar column: the latest completed order date of the kept order rows.

        Taken from the parsed rows (one scan, no fills or joins): filling amounts and
        looking up customers or products never changes a date or drops a row.
        """
        rows = self.parsed_orders.select(normalize_status("status").alias("status"), "order_date")
        return rows.where(F.col("status") == "completed").agg(F.max("order_date")).scalar()

    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean_orders(self.orders)

    @cached_property
    def unfilled_orders(self) -> DataFrame:
        """Clean orders whose missing amounts stay null, for measures that use no amount."""
        return clean_orders(self.orders, fill=False)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return clean_customers(self.customers)

    @cached_property
    def customers_reread(self) -> DataFrame:
        """Clean customers with empty strings as null, as the analysis reads them."""
        return reread(self.clean_customers)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_orders(self.clean_orders, self.clean_customers, self.catalog)

    @cached_property
    def with_catalog(self) -> DataFrame:
        """Enriched orders for measures that use no customer column (same rows, one join
        fewer)."""
        return orders_with_catalog(self.clean_orders, self.catalog)
