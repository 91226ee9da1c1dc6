"""Customer and revenue analytics queries, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analytics, reports
from tillroll.plans import sql_common as q
from tillroll.plans.inputs import ShopTables

_BUYERS = "SELECT * FROM clean_orders WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL"


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_revenue_by_category(ShopTables(spark, folder).with_catalog)


MONTHLY_REVENUE_BY_CATEGORY_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT order_year_month, category, coalesce(sum(amount), 0.0) AS total_revenue, count(order_id) AS num_orders
FROM completed WHERE order_year_month IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2""",
)


def monthly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_revenue_by_region(ShopTables(spark, folder).enriched)


MONTHLY_REVENUE_BY_REGION_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT order_year_month, region, coalesce(sum(amount), 0.0) AS total_revenue,
       count(DISTINCT customer_id) AS buying_customers
FROM completed WHERE order_year_month IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2""",
)


def monthly_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_status_mix(ShopTables(spark, folder).clean_orders)


MONTHLY_STATUS_MIX_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    """SELECT order_year_month, status, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,
       coalesce(sum(amount), 0.0) AS amount_total
FROM clean_orders WHERE order_year_month IS NOT NULL GROUP BY 1, 2""",
)


def refund_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.refund_rate_by_category(ShopTables(spark, folder).with_catalog)


REFUND_RATE_BY_CATEGORY_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT category, count(*) FILTER (WHERE status = 'completed') AS completed_rows,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_rows,
       count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate,
       coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0.0) AS refunded_amount
FROM enriched WHERE category IS NOT NULL AND status IN ('completed', 'refunded') GROUP BY 1""",
)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_lifetime_value(ShopTables(spark, folder).clean_orders)


CUSTOMER_LIFETIME_VALUE_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    """SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS completed_orders, coalesce(sum(amount), 0.0) AS total_spend,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS active_days
FROM clean_orders WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY 1""",
)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return analytics.signup_cohort_retention(t.unfilled_orders, t.clean_customers)


SIGNUP_COHORT_RETENTION_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE + ",\n" + q.CLEAN_CUSTOMERS_CTE,
    f""", cohort AS (SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month FROM clean_customers
                WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1),
act AS (SELECT DISTINCT c.cohort_month, b.customer_id,
               CAST((year(b.order_date) * 12 + month(b.order_date))
                    - (CAST(substr(c.cohort_month, 1, 4) AS INT) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INT)) AS INT) AS month_offset
        FROM ({_BUYERS}) b JOIN cohort c ON b.customer_id = c.customer_id)
SELECT a.cohort_month, a.month_offset, s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month WHERE a.month_offset >= 0
GROUP BY 1, 2, 3""",
)


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_vs_returning_revenue(ShopTables(spark, folder).clean_orders)


NEW_VS_RETURNING_REVENUE_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    f""", b AS ({_BUYERS}),
f AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS fm FROM b GROUP BY 1),
t AS (SELECT b.order_year_month, b.customer_id, b.amount, b.order_year_month = f.fm AS is_new
      FROM b JOIN f ON b.customer_id = f.customer_id)
SELECT order_year_month, count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       coalesce(sum(amount) FILTER (WHERE is_new), 0.0) AS new_revenue,
       count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       coalesce(sum(amount) FILTER (WHERE NOT is_new), 0.0) AS returning_revenue
FROM t GROUP BY 1""",
)


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.month_over_month_growth(reports.monthly_revenue(ShopTables(spark, folder).with_catalog))


MONTH_OVER_MONTH_GROWTH_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """, m AS (SELECT order_year_month, coalesce(sum(amount), 0.0) AS total_revenue FROM completed
          WHERE order_year_month IS NOT NULL GROUP BY 1)
SELECT m.order_year_month, m.total_revenue, p.total_revenue AS prev_revenue,
       CASE WHEN p.total_revenue <> 0 THEN (m.total_revenue - p.total_revenue) / p.total_revenue END AS growth
FROM m LEFT JOIN m p ON strftime(CAST(m.order_year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.order_year_month
ORDER BY 1""",
)


def rolling_90d_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_revenue(ShopTables(spark, folder).clean_orders, 90)


ROLLING_90D_REVENUE_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    """, d AS (SELECT order_date AS day, coalesce(sum(amount), 0.0) AS rev FROM clean_orders
          WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, coalesce(d.rev, 0.0) AS daily_revenue FROM cal LEFT JOIN d ON cal.day = d.day)
SELECT day, daily_revenue, sum(daily_revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND CURRENT ROW)
       AS trailing_revenue FROM f""",
)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return analytics.rfm_scores(t.clean_orders, t.anchor)


RFM_SCORES_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    f""", b AS ({_BUYERS}),
c AS (SELECT customer_id,
             CAST((SELECT max(order_date) FROM clean_orders WHERE status = 'completed') - max(order_date) AS INTEGER) AS recency_days,
             count(DISTINCT order_id) AS frequency, coalesce(sum(amount), 0.0) AS monetary FROM b GROUP BY 1),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(least(5, 1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n))) AS INTEGER) AS r_score,
  CAST(least(5, 1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n))) AS INTEGER) AS f_score,
  CAST(least(5, 1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n))) AS INTEGER) AS m_score
FROM c""",
)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_per_category(ShopTables(spark, folder).with_catalog)


TOP_PRODUCTS_PER_CATEGORY_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """, r AS (SELECT category, product_id, max(product_name) AS product_name, coalesce(sum(amount), 0.0) AS revenue
          FROM completed WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM r)
SELECT category, rank, product_id, product_name, revenue FROM k WHERE rank <= 5""",
)


def days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.days_between_orders(ShopTables(spark, folder).unfilled_orders)


DAYS_BETWEEN_ORDERS_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    f""", d AS (SELECT DISTINCT customer_id, order_date FROM ({_BUYERS})),
g AS (SELECT customer_id, order_date, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, count(*) AS order_days, CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2""",
)


def second_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.second_purchase_rate(ShopTables(spark, folder).unfilled_orders)


SECOND_PURCHASE_RATE_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    f""", b AS ({_BUYERS}),
f AS (SELECT customer_id, min(order_date) AS fd FROM b GROUP BY 1),
r AS (SELECT f.customer_id, f.fd, EXISTS (SELECT 1 FROM b WHERE b.customer_id = f.customer_id AND b.order_date > f.fd
                                          AND b.order_date <= f.fd + INTERVAL 90 DAY) AS again FROM f)
SELECT strftime(fd, '%Y-%m') AS first_month, count(*) AS new_customers, count(*) FILTER (WHERE again) AS repeat_customers,
       count(*) FILTER (WHERE again) / count(*) AS repeat_rate
FROM r GROUP BY 1""",
)


def top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return analytics.top_customers_by_region(reports.customer_spend(t.with_catalog, t.customers_reread))


TOP_CUSTOMERS_BY_REGION_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """, s AS (SELECT customer_id, name, region, coalesce(sum(amount), 0.0) AS total_spend FROM completed
          WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank FROM s)
SELECT region, rank, customer_id, name, total_spend FROM k WHERE rank <= 3""",
)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return analytics.monthly_active_customers(t.unfilled_orders, t.clean_customers)


MONTHLY_ACTIVE_CUSTOMERS_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE + ",\n" + q.CLEAN_CUSTOMERS_CTE,
    """SELECT order_year_month, count(DISTINCT customer_id) AS buying_ids,
       count(DISTINCT customer_id) FILTER (WHERE customer_id IN (SELECT customer_id FROM clean_customers)) AS known_customers,
       count(*) AS completed_rows
FROM clean_orders WHERE status = 'completed' AND order_year_month IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""",
)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_status_transitions(ShopTables(spark, folder).orders)


ORDER_STATUS_TRANSITIONS_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE,
    f""", d AS (SELECT DISTINCT order_id, {q.status('status')} AS s, loaded_at, source_file, line_number
           FROM order_tok WHERE order_id IS NOT NULL),
t AS (SELECT order_id, lag(s) OVER (PARTITION BY order_id ORDER BY loaded_at, source_file, line_number) AS from_status,
             s AS to_status FROM d)
SELECT from_status, to_status, count(DISTINCT order_id) AS orders, count(*) AS transitions
FROM t WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2""",
)


def product_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return analytics.product_price_drift(t.clean_orders, t.catalog)


PRODUCT_PRICE_DRIFT_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    """, d AS (SELECT product, year(order_date) AS order_year, amount FROM clean_orders
           WHERE status = 'completed' AND product IS NOT NULL AND order_date IS NOT NULL),
p AS (SELECT product_name, arg_min(unit_price, product_id) AS unit_price FROM product_catalog GROUP BY 1)
SELECT d.product, d.order_year, count(*) AS completed_rows, median(d.amount) AS median_amount, p.unit_price,
       CASE WHEN p.unit_price > 0 THEN median(d.amount) / p.unit_price END AS price_ratio
FROM d LEFT JOIN p ON d.product = p.product_name GROUP BY d.product, d.order_year, p.unit_price""",
)


def customer_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return analytics.customer_reactivation(t.unfilled_orders, t.customers_reread, t.anchor)


CUSTOMER_REACTIVATION_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """, b AS (SELECT * FROM clean_orders WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
a AS (SELECT max(order_date) AS anchor, CAST(max(order_date) - INTERVAL 90 DAY AS DATE) AS cut FROM clean_orders WHERE status = 'completed'),
p AS (SELECT customer_id, max(order_date) FILTER (WHERE order_date <= (SELECT cut FROM a)) AS last_before,
             bool_or(order_date > (SELECT cut FROM a) AND order_date <= (SELECT anchor FROM a)) AS after
      FROM b GROUP BY 1),
f AS (SELECT p.*, cc.region FROM p JOIN cc ON p.customer_id = cc.customer_id
      WHERE last_before IS NOT NULL AND last_before < (SELECT cut FROM a) - INTERVAL 90 DAY AND cc.region IS NOT NULL)
SELECT region, count(*) AS churned_at_cutoff, count(*) FILTER (WHERE after) AS reactivated,
       count(*) FILTER (WHERE after) / count(*) AS reactivation_rate
FROM f GROUP BY 1""",
)
