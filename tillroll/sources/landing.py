"""Landing tables as the cleaning jobs receive them.

Landing tables keep the delivered CSV lines as text.  Each reader selects the known
columns by name, casts data columns to text and turns null tokens into nulls, the same
rule a CSV reader applies, so parquet-backed and CSV-backed landing data behave alike.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import LOAD_COLUMNS, apply_null_tokens

ORDER_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date", "status")
CUSTOMER_COLUMNS = ("customer_id", "name", "email", "region", "signup_date")
CATALOG_COLUMNS = ("product_id", "product_name", "category", "unit_price")

ORDER_RECORDS = "order_records"
CUSTOMER_RECORDS = "customer_records"
PRODUCT_CATALOG = "product_catalog"


def table_path(folder: str, name: str) -> str:
    """Location of a named parquet table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def _landing(df: DataFrame, data_columns: tuple[str, ...], tokens: bool) -> DataFrame:
    present = set(df.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in data_columns
    ]
    extra = [F.col(c) for c in df.columns if c not in data_columns and c not in LOAD_COLUMNS]
    load = [F.col(c) for c in LOAD_COLUMNS if c in present]
    out = df.select(*cols, *extra, *load)
    return apply_null_tokens(out, data_columns) if tokens else out


def order_landing(df: DataFrame, tokens: bool = True) -> DataFrame:
    """Order lines with text data columns (null tokens applied) and load columns."""
    return _landing(df, ORDER_COLUMNS, tokens)


def customer_landing(df: DataFrame, tokens: bool = True) -> DataFrame:
    """Customer lines with text data columns (null tokens applied) and load columns."""
    return _landing(df, CUSTOMER_COLUMNS, tokens)


def read_order_records(spark: SparkSession, folder: str, tokens: bool = True) -> DataFrame:
    return order_landing(spark.read.parquet(table_path(folder, ORDER_RECORDS)), tokens)


def read_customer_records(spark: SparkSession, folder: str, tokens: bool = True) -> DataFrame:
    return customer_landing(spark.read.parquet(table_path(folder, CUSTOMER_RECORDS)), tokens)


def read_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as delivered: it is read untouched, never cleaned."""
    df = spark.read.parquet(table_path(folder, PRODUCT_CATALOG))
    return df.select(
        F.col("product_id").cast("long"),
        F.col("product_name").cast("string"),
        F.col("category").cast("string"),
        F.col("unit_price").cast("double"),
    )
