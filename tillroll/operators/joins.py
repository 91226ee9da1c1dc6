"""Attach customer and catalog details to cleaned orders.

Two left lookups.  The customer table holds one row per id, so the first lookup never
repeats orders; the catalog may list a name twice, and such orders then appear once per
catalog row (revenue counts each copy, as the reports require).  No broadcast is forced:
Spark broadcasts a side whose measured size is under its threshold and otherwise sorts
and merges, with adaptive execution splitting hot keys (null or bulk-buying customers,
best-selling products).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import apply_null_tokens, strip_text
from tillroll.operators.reports import COMPLETED

CUSTOMER_DETAILS = ("name", "email", "region", "signup_date", "is_valid_email")
CATALOG_DETAILS = ("product_id", "product_name", "category", "unit_price")

ENRICHED_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product",
    "amount",
    "order_date",
    "status",
    "order_year_month",
    "source_file",
    "line_number",
)


def reread(df: DataFrame) -> DataFrame:
    """A clean table as a reader sees it again: empty strings and null tokens are null."""
    return apply_null_tokens(df)


def join_customers(orders: DataFrame, customers: DataFrame, match_nulls: bool = True) -> DataFrame:
    """Left join on customer_id as exact text; a null id matches the null-id customer."""
    c = customers.select(F.col("customer_id").alias("_c_id"), *CUSTOMER_DETAILS)
    cond = orders["customer_id"].eqNullSafe(c["_c_id"]) if match_nulls else orders["customer_id"] == c["_c_id"]
    return orders.join(c, cond, "left").drop("_c_id")


def join_catalog(orders: DataFrame, catalog: DataFrame, match_nulls: bool = False) -> DataFrame:
    """Left join on product = product_name, exact; k catalog matches give k rows.  With
    ``match_nulls``, an order without a product matches catalog rows without a name."""
    p = catalog.select(*CATALOG_DETAILS)
    product, name = orders["product"], p["product_name"]
    return orders.join(p, product.eqNullSafe(name) if match_nulls else product == name, "left")


def enrich_orders(
    clean_orders: DataFrame, clean_customers: DataFrame, catalog: DataFrame, match_null_products: bool = False
) -> DataFrame:
    """Every cleaned order with its customer's and catalog row's details; no row dropped."""
    orders = reread(clean_orders).select(*ENRICHED_ORDER_COLUMNS)
    with_customer = join_customers(orders, reread(clean_customers))
    return join_catalog(with_customer, catalog, match_null_products).select(
        *ENRICHED_ORDER_COLUMNS, *CUSTOMER_DETAILS, *CATALOG_DETAILS
    )


def enrich_orders_all_columns(clean_orders: DataFrame, clean_customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows of ``enrich_orders`` with every column that the three tables have.

    Orders keep their names.  A customer column whose name is taken ends in ``_customer``, a
    catalog column in ``_product``.  The customer's own ``customer_id`` is left out.
    """
    taken = set(clean_orders.columns)

    def free(name: str, suffix: str) -> str:
        while name in taken:
            name += suffix
        taken.add(name)
        return name

    known = [c for c in ("order_id", "customer_id", "product") if c in clean_orders.columns]
    orders = apply_null_tokens(clean_orders, known)
    details = apply_null_tokens(clean_customers, ["customer_id", *[c for c in ("name", "email", "region") if c in clean_customers.columns]])
    of_customer = [F.col(c).alias(free(c, "_customer")) for c in details.columns if c != "customer_id"]
    customers = details.select(F.col("customer_id").alias("_c_id"), *of_customer)
    products = catalog.select(F.col("product_name").alias("_p_name"), *[F.col(c).alias(free(c, "_product")) for c in catalog.columns])
    joined = orders.join(customers, orders["customer_id"].eqNullSafe(customers["_c_id"]), "left")
    return joined.join(products, joined["product"] == products["_p_name"], "left").drop("_c_id", "_p_name")


def product_name_repairs(clean_orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(product, candidates, order_rows, completed_revenue)`` for each ordered product text that
    is not in the catalog: the catalog names that differ only by case or outer white space, how
    many orders have the text, and the revenue that the category report lacks for it."""
    amount = F.when(F.col("status") == COMPLETED, F.col("amount"))
    texts = clean_orders.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("order_rows"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("completed_revenue")
    )
    missing = texts.join(catalog.select(F.col("product_name").alias("product")), "product", "left_anti")
    names = catalog.where(F.col("product_name").isNotNull()).groupBy(F.lower(strip_text("product_name")).alias("folded"))
    names = names.agg(F.array_sort(F.collect_set("product_name")).alias("candidates"))
    found = missing.withColumn("folded", F.lower(strip_text("product"))).join(names, "folded", "left")
    return found.select("product", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"), "order_rows", "completed_revenue")


def orders_with_catalog(clean_orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enriched orders without the customer details.

    The customer lookup matches at most one customer per order and drops no order, so for
    measures that use no customer column this gives the same rows as ``enrich_orders``
    with one join fewer.
    """
    orders = reread(clean_orders).select(*ENRICHED_ORDER_COLUMNS)
    return join_catalog(orders, catalog).select(*ENRICHED_ORDER_COLUMNS, *CATALOG_DETAILS)


def join_audit(clean_orders: DataFrame, clean_customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: orders whose customer lookup left ``name`` null, and enriched rows without
    a catalog product.  The catalog is first reduced to one row per name, so one pass
    counts both without repeating orders: an order without a match is exactly one enriched
    row with a null product_id.
    """
    orders = reread(clean_orders).select(*ENRICHED_ORDER_COLUMNS)
    with_customer = join_customers(orders, reread(clean_customers))
    p = catalog.groupBy("product_name").agg(F.count(F.lit(1)).alias("_copies"))
    joined = with_customer.join(p, with_customer["product"] == p["product_name"], "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("name").isNull(), F.lit(1))), F.lit(0)).cast("long").alias("orders_without_customer"),
        F.coalesce(F.sum(F.when(F.col("_copies").isNull(), F.lit(1))), F.lit(0)).cast("long").alias("orders_without_product"),
    )


def unmatched_orders(clean_orders: DataFrame, clean_customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned orders (any status) lacking a customer name or an exactly named catalog product."""
    orders = reread(clean_orders).select(*ENRICHED_ORDER_COLUMNS)
    with_customer = join_customers(orders, reread(clean_customers))
    names = catalog.select(F.col("product_name").alias("_pn")).distinct()
    joined = with_customer.join(names, with_customer["product"] == names["_pn"], "left")
    return (
        joined.select(
            "order_id",
            "customer_id",
            "product",
            "source_file",
            "line_number",
            F.col("name").isNull().alias("no_customer"),
            F.col("_pn").isNull().alias("no_product"),
        ).where(F.col("no_customer") | F.col("no_product"))
    )
