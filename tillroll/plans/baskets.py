"""Products bought together and product recommendations over the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.plans import sql_common as q
from tillroll.plans.inputs import ShopTables
from tillroll.session import materialize


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that at least 1 % of buying customers share."""
    return baskets.bought_together(materialize(baskets.purchases(ShopTables(spark, folder).unfilled_orders)))


PRODUCTS_BOUGHT_TOGETHER_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    """, bought AS (SELECT DISTINCT customer_id, product FROM clean_orders
  WHERE status = 'completed' AND customer_id IS NOT NULL AND product IS NOT NULL),
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, customers, customers / e.n AS support, customers * e.n / (a.n * b.n) AS lift
FROM pairs, everyone e JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b
WHERE 100 * customers >= e.n""",
)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for every customer that the customer has not bought yet."""
    t = ShopTables(spark, folder)
    bought = baskets.purchases(t.unfilled_orders.where("order_date IS NOT NULL"))
    return baskets.recommend_products(bought, t.clean_customers, t.catalog)
