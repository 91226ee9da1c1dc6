"""Cleaning, enrichment and the four revenue reports, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.status import normalize_status
from tillroll.jobs import REPORT_FIGURES
from tillroll.operators import joins, reports
from tillroll.operators.cleaning import amount_fills
from tillroll.plans import sql_common as q
from tillroll.plans.inputs import ShopTables
from tillroll.sources.landing import ORDER_COLUMNS, PRODUCT_CATALOG, table_path


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Order landing lines with null-like tokens turned into nulls."""
    return ShopTables(spark, folder).orders.select(*ORDER_COLUMNS, "source_file", "line_number", "loaded_at")


NULL_TOKENS_SQL = q.with_ctes(q.ORDER_TOKENS_CTE, "SELECT * FROM order_tok")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ShopTables(spark, folder).clean_orders


CLEAN_ORDERS_SQL = q.with_ctes(q.CLEAN_ORDERS_CTE, "SELECT * FROM clean_orders")


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return ShopTables(spark, folder).clean_customers


CLEAN_CUSTOMERS_SQL = q.with_ctes(q.CLEAN_CUSTOMERS_CTE, "SELECT * FROM clean_customers")


def product_median_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of known amounts per product text, with known and missing counts."""
    t = ShopTables(spark, folder)
    per_product, _ = amount_fills(t.parsed_orders)
    missing = (
        t.parsed_orders.where(F.col("product").isNotNull() & F.col("amount").isNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("missing_amounts"))
    )
    return per_product.join(missing, "product", "left").select(
        "product",
        "median_amount",
        "known_amounts",
        F.coalesce(F.col("missing_amounts"), F.lit(0)).cast("long").alias("missing_amounts"),
    )


PRODUCT_MEDIAN_AMOUNTS_SQL = q.with_ctes(
    q.ORDER_PARSED_CTE,
    """SELECT product, median(amount) AS median_amount, count(amount) AS known_amounts,
       CAST(count(*) - count(amount) AS BIGINT) AS missing_amounts
FROM order_parsed WHERE product IS NOT NULL GROUP BY product HAVING count(amount) > 0""",
)


def amount_median(spark: SparkSession, folder: str) -> DataFrame:
    """One row: exact median of all known amounts and their number."""
    _, global_row = amount_fills(ShopTables(spark, folder).parsed_orders)
    return global_row


AMOUNT_MEDIAN_SQL = q.with_ctes(
    q.ORDER_PARSED_CTE, "SELECT median(amount) AS median_amount, count(amount) AS known_amounts FROM order_parsed"
)


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ShopTables(spark, folder).enriched


ENRICH_ORDERS_SQL = q.with_ctes(q.ENRICH_CTE, "SELECT * FROM enriched")


def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return joins.join_audit(t.unfilled_orders, t.clean_customers, t.catalog)


JOIN_AUDIT_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT (SELECT count(*) FROM co LEFT JOIN cc ON co.customer_id IS NOT DISTINCT FROM cc.customer_id
           WHERE cc.name IS NULL) AS orders_without_customer,
       (SELECT count(*) FROM enriched WHERE product_id IS NULL) AS orders_without_product""",
)


def unmatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return joins.unmatched_orders(t.unfilled_orders, t.clean_customers, t.catalog)


UNMATCHED_ORDERS_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """, m AS (
  SELECT co.order_id, co.customer_id, co.product, co.source_file, co.line_number,
         cc.name IS NULL AS no_customer,
         NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_name = co.product) AS no_product
  FROM co LEFT JOIN cc ON co.customer_id IS NOT DISTINCT FROM cc.customer_id)
SELECT * FROM m WHERE no_customer OR no_product""",
)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(ShopTables(spark, folder).with_catalog)


MONTHLY_REVENUE_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT order_year_month, coalesce(sum(amount), 0.0) AS total_revenue FROM completed
WHERE order_year_month IS NOT NULL GROUP BY 1 ORDER BY 1""",
)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return reports.top_customers(t.with_catalog, as_of=t.anchor, customers=t.customers_reread)


_ANCHOR = "(SELECT max(order_date) FROM completed)"
TOP_CUSTOMERS_SQL = q.with_ctes(
    q.ENRICH_CTE,
    f""", spend AS (
  SELECT customer_id, name, region, coalesce(sum(amount), 0.0) AS total_spend FROM completed
  WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT *, row_number() OVER (ORDER BY total_spend DESC, customer_id) AS rank FROM spend)
SELECT CAST(rank AS BIGINT) AS rank, customer_id, name, region, total_spend,
       NOT EXISTS (SELECT 1 FROM completed c WHERE c.customer_id = top.customer_id
                   AND c.order_date BETWEEN {_ANCHOR} - INTERVAL 90 DAY AND {_ANCHOR}) AS churned
FROM top WHERE rank <= 10 ORDER BY rank""",
)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_performance(ShopTables(spark, folder).with_catalog)


CATEGORY_PERFORMANCE_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT category, coalesce(sum(amount), 0.0) AS total_revenue,
       sum(amount) / nullif(count(amount), 0) AS average_order_value, count(order_id) AS num_orders
FROM completed WHERE category IS NOT NULL GROUP BY 1 ORDER BY 1""",
)


def regional_analysis(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return reports.regional_analysis(t.enriched, t.customers_reread)


REGIONAL_ANALYSIS_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """, a AS (SELECT region, count(DISTINCT customer_id) AS n FROM cc WHERE region IS NOT NULL GROUP BY 1),
b AS (SELECT region, count(DISTINCT order_id) AS o,
             sum(CASE WHEN status = 'completed' THEN coalesce(amount, 0.0) ELSE 0.0 END) AS r
      FROM enriched WHERE region IS NOT NULL GROUP BY 1)
SELECT coalesce(a.region, b.region) AS region, coalesce(a.n, 0) AS num_customers, coalesce(b.o, 0) AS num_orders,
       coalesce(b.r, 0.0) AS total_revenue,
       CASE WHEN coalesce(a.n, 0) > 0 THEN coalesce(b.r, 0.0) / a.n ELSE 0.0 END AS avg_revenue_per_customer
FROM a FULL JOIN b ON a.region = b.region ORDER BY 1""",
)


def churn_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Latest completed order date and window start, from the parsed order rows: amount
    filling never moves a date, so the fills need not be computed."""
    parsed = ShopTables(spark, folder).parsed_orders
    return reports.churn_anchor(parsed.withColumn("status", normalize_status("status")))


CHURN_ANCHOR_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    """SELECT max(order_date) AS anchor_date, CAST(max(order_date) - INTERVAL 90 DAY AS DATE) AS window_start
FROM clean_orders WHERE status = 'completed'""",
)


def customer_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return reports.customer_churn_flags(t.unfilled_orders, t.customers_reread, as_of=t.anchor)


CUSTOMER_CHURN_FLAGS_SQL = q.with_ctes(
    q.ENRICH_CTE,
    f""", last AS (SELECT customer_id, max(order_date) AS d FROM completed WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT cc.customer_id, last.d AS last_completed_date,
       coalesce(NOT (last.d BETWEEN {_ANCHOR} - INTERVAL 90 DAY AND {_ANCHOR}), true) AS churned
FROM cc LEFT JOIN last ON cc.customer_id = last.customer_id WHERE cc.customer_id IS NOT NULL""",
)


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return reports.customer_spend(t.with_catalog, t.customers_reread)


CUSTOMER_SPEND_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT customer_id, name, region, coalesce(sum(amount), 0.0) AS total_spend, count(*) AS completed_rows
FROM completed WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2, 3""",
)


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return reports.active_customers(t.unfilled_orders, as_of=t.anchor)


ACTIVE_CUSTOMERS_SQL = q.with_ctes(
    q.ENRICH_CTE,
    f"""SELECT DISTINCT customer_id FROM completed WHERE customer_id IS NOT NULL
AND order_date BETWEEN {_ANCHOR} - INTERVAL 90 DAY AND {_ANCHOR}""",
)


def churn_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    flags = reports.customer_churn_flags(t.unfilled_orders, t.customers_reread, as_of=t.anchor)
    return reports.churn_rate_by_region(flags, t.customers_reread)


CHURN_RATE_BY_REGION_SQL = q.with_ctes(
    q.ENRICH_CTE,
    f""", last AS (SELECT customer_id, max(order_date) AS d FROM completed WHERE customer_id IS NOT NULL GROUP BY 1),
f AS (SELECT cc.region, coalesce(NOT (last.d BETWEEN {_ANCHOR} - INTERVAL 90 DAY AND {_ANCHOR}), true) AS churned
      FROM cc LEFT JOIN last ON cc.customer_id = last.customer_id WHERE cc.customer_id IS NOT NULL)
SELECT region, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned_customers,
       count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM f WHERE region IS NOT NULL GROUP BY 1 ORDER BY 1""",
)


def churn_flag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's churn flag at each month end."""
    t = ShopTables(spark, folder)
    return reports.churn_flag_history(t.unfilled_orders, t.clean_customers)


CHURN_FLAG_HISTORY_SQL = q.with_ctes(
    f"{q.CLEAN_ORDERS_CTE},\n{q.CLEAN_CUSTOMERS_CTE}",
    """, done AS (SELECT customer_id, order_date FROM clean_orders WHERE status = 'completed' AND order_date IS NOT NULL),
ends AS (SELECT DISTINCT last_day(order_date) AS month_end FROM done),
latest AS (SELECT e.month_end, c.customer_id, (SELECT max(order_date) FROM done d
           WHERE d.customer_id = c.customer_id AND d.order_date <= e.month_end) AS d
           FROM ends e, clean_customers c WHERE c.customer_id IS NOT NULL)
SELECT month_end, customer_id, d AS last_completed_date, coalesce(d < month_end - INTERVAL 90 DAY, true) AS churned FROM latest""",
)


def enrich_orders_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched orders with every column that the tables have."""
    t = ShopTables(spark, folder)
    catalog = spark.read.parquet(table_path(folder, PRODUCT_CATALOG))
    return joins.enrich_orders_all_columns(t.clean_orders, t.clean_customers, catalog)


ENRICH_ORDERS_ALL_COLUMNS_SQL = q.with_ctes(
    q.ENRICH_CTE,
    f"""SELECT {q.tok('o.order_id')} AS order_id, {q.tok('o.customer_id')} AS customer_id, {q.tok('o.product')} AS product, o.amount,
       o.order_date, o.status, o.order_year_month, o.source_file, o.line_number, o.loaded_at,
       {q.tok('c.name')} AS name, {q.tok('c.email')} AS email, {q.tok('c.region')} AS region, c.signup_date, c.is_valid_email,
       c.source_file AS source_file_customer, c.line_number AS line_number_customer, c.loaded_at AS loaded_at_customer,
       p.product_id, p.product_name, p.category, p.unit_price
FROM clean_orders o LEFT JOIN clean_customers c ON {q.tok('o.customer_id')} IS NOT DISTINCT FROM {q.tok('c.customer_id')}
     LEFT JOIN product_catalog p ON o.product = p.product_name""",
)


def _report_figures() -> str:
    parts = []
    for report, (label, measures) in REPORT_FIGURES.items():
        sql = globals()[f"{report.upper()}_SQL"]
        rows = [f"SELECT '{report}' AS report, {label} AS label, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM {report}" for m in measures]
        parts.append(f"SELECT * FROM (WITH {report} AS ({sql}) {' UNION ALL '.join(rows)})")
    return " UNION ALL ".join(parts)


#: Every figure of the four reports in a row of its own.
REPORT_FIGURES_SQL = _report_figures()
