"""Streaming queries over a folder's landing tables: each starts a stream over the
folder's order or customer lines, runs it until everything landed is processed, and
returns the table it maintains.  State lives under the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import sql_common as q
from tillroll.session import work_dir
from tillroll.sources.landing import CUSTOMER_RECORDS, ORDER_RECORDS, table_path
from tillroll.streaming import jobs
from tillroll.streaming.sources import customer_line_stream, order_line_stream


def _orders(spark: SparkSession, folder: str, tokens: bool = True) -> DataFrame:
    path = table_path(folder, ORDER_RECORDS)
    return order_line_stream(spark, path, spark.read.parquet(path).schema, tokens=tokens)


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    path = table_path(folder, CUSTOMER_RECORDS)
    return customer_line_stream(spark, path, spark.read.parquet(path).schema)


def stream_landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.landing_dedup(spark, _orders(spark, folder, tokens=False), work_dir(spark, "stream-dedup"))


STREAM_LANDING_DEDUP_SQL = """
SELECT DISTINCT order_id, customer_id, product, amount, order_date, status, source_file, line_number, loaded_at FROM order_records
"""


def stream_clean_orders_sink(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.clean_orders_sink(spark, _orders(spark, folder), work_dir(spark, "stream-clean"))


_LINES = f"""{q.ORDER_TOKENS_CTE},
lines AS (SELECT DISTINCT * FROM order_tok WHERE order_id IS NOT NULL OR customer_id IS NOT NULL),
clean_lines AS (
  SELECT order_id, customer_id, product, {q.amount('amount')} AS amount, {q.order_date('order_date')} AS order_date,
         {q.status('status')} AS status, strftime({q.order_date('order_date')}, '%Y-%m') AS order_year_month,
         source_file, line_number, loaded_at FROM lines),
counted AS (SELECT * FROM clean_lines WHERE status = 'completed' AND order_date IS NOT NULL AND amount IS NOT NULL)"""

STREAM_CLEAN_ORDERS_SINK_SQL = q.with_ctes(_LINES, "SELECT * FROM clean_lines")


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.monthly_revenue(spark, _orders(spark, folder), work_dir(spark, "stream-monthly"))


STREAM_MONTHLY_REVENUE_SQL = q.with_ctes(
    _LINES, "SELECT order_year_month, sum(amount) AS revenue, count(*) AS order_lines FROM counted GROUP BY 1"
)


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quality_counts(spark, _orders(spark, folder), work_dir(spark, "stream-quality"))


STREAM_QUALITY_COUNTS_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE,
    f"""SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
       count(*) FILTER (WHERE {q.order_date('order_date')} IS NULL) AS bad_dates,
       count(*) FILTER (WHERE {q.amount('amount')} IS NULL) AS bad_amounts,
       count(*) FILTER (WHERE NOT {q.known_status('status')}) AS unknown_statuses
FROM order_tok GROUP BY 1""",
)


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.customer_upsert(spark, _customers(spark, folder), work_dir(spark, "stream-customers"))


def _first_fit_signup(c: str) -> str:
    return "coalesce(" + ", ".join(q._date(q.strip(c), r, f) for r, f in q.SIGNUP_LAYOUTS_SQL) + ")"


STREAM_CUSTOMER_UPSERT_SQL = q.with_ctes(
    q.CUSTOMER_TOKENS_CTE,
    f""", k AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, source_file DESC, line_number DESC) AS r
          FROM cust_tok WHERE customer_id IS NOT NULL)
SELECT customer_id, {q.strip('name')} AS name, lower({q.strip('email')}) AS email,
       CASE WHEN {q.strip('region')} IS NULL OR {q.strip('region')} = 'nan' THEN 'Unknown' ELSE {q.strip('region')} END AS region,
       {_first_fit_signup('signup_date')} AS signup_date, coalesce(contains(lower({q.strip('email')}), '@'), false) AS is_valid_email,
       loaded_at
FROM k WHERE r = 1""",
)


def stream_late_cutoff_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.late_cutoff_revenue(spark, _orders(spark, folder), work_dir(spark, "stream-cutoff"))


STREAM_LATE_CUTOFF_REVENUE_SQL = q.with_ctes(
    _LINES,
    """, t AS (SELECT loaded_at, max(order_date) AS m FROM counted GROUP BY 1),
b AS (SELECT loaded_at, max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t),
d AS (SELECT c.*, b.before IS NULL OR c.order_date >= CAST(b.before - INTERVAL 30 DAY AS DATE) AS kept
      FROM counted c JOIN b ON c.loaded_at = b.loaded_at)
SELECT order_date, coalesce(sum(amount) FILTER (WHERE kept), 0.0) AS revenue, count(*) FILTER (WHERE kept) AS kept_lines,
       count(*) FILTER (WHERE NOT kept) AS dropped_lines
FROM d GROUP BY 1 HAVING count(*) FILTER (WHERE kept) > 0""",
)
