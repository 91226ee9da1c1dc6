"""State-table queries: each runs its job twice over the landing table (the second run
finds nothing new) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import jobs
from tillroll.operators import state
from tillroll.plans import core
from tillroll.plans import sql_common as q
from tillroll.plans.inputs import ShopTables
from tillroll.session import work_dir


def order_current_state(spark: SparkSession, folder: str) -> DataFrame:
    lines = ShopTables(spark, folder).orders
    root = work_dir(spark, "current-orders")
    jobs.merge_order_state(spark, lines, root)
    return jobs.merge_order_state(spark, lines, root)


ORDER_CURRENT_STATE_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE,
    f""", k AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_number DESC) AS r,
              count(*) OVER (PARTITION BY order_id) AS versions FROM order_tok WHERE order_id IS NOT NULL)
SELECT order_id, customer_id, product, {q.amount('amount')} AS amount, {q.order_date('order_date')} AS order_date,
       {q.status('status')} AS status, loaded_at, versions FROM k WHERE r = 1""",
)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    lines = ShopTables(spark, folder).customers
    root = work_dir(spark, "customer-history")
    jobs.update_customer_history(spark, lines, root)
    return jobs.update_customer_history(spark, lines, root)


CUSTOMER_HISTORY_SQL = q.with_ctes(
    q.CUSTOMER_TOKENS_CTE,
    f""", c AS (SELECT customer_id, {q.strip('name')} AS name, lower({q.strip('email')}) AS email, {q.strip('region')} AS region,
              loaded_at, source_file, line_number FROM cust_tok WHERE customer_id IS NOT NULL),
l AS (SELECT *, lag((name, email, region)) OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, line_number) AS prev,
             row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, line_number) AS rn FROM c),
s AS (SELECT * FROM l WHERE rn = 1 OR (name, email, region) IS DISTINCT FROM prev)
SELECT customer_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, line_number) AS valid_to,
       name, email, region,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, line_number) IS NULL AS is_current
FROM s""",
)


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return state.identity_clusters(ShopTables(spark, folder).customers)


def incremental_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    lines = ShopTables(spark, folder).orders
    root = work_dir(spark, "incremental-clean")
    jobs.incremental_clean_orders(spark, lines, root)
    return jobs.incremental_clean_orders(spark, lines, root)


INCREMENTAL_CLEAN_ORDERS_SQL = core.CLEAN_ORDERS_SQL
