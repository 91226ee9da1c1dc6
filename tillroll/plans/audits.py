"""Data-quality queries over the landing tables, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.jobs import clean_checked_orders
from tillroll.operators import joins, quality, reconciliation
from tillroll.operators.cleaning import parse_signup_dates
from tillroll.plans import core
from tillroll.plans import sql_common as q
from tillroll.plans.inputs import ShopTables
from tillroll.session import work_dir
from tillroll.sources.landing import CUSTOMER_COLUMNS, ORDER_COLUMNS


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    with_parsed = parse_signup_dates(t.customers, out="_signup_parsed")
    unparseable = F.col("signup_date").isNotNull() & F.col("_signup_parsed").isNull()
    return quality.cleaning_report(with_parsed, t.clean_customers, t.orders, t.clean_orders, unparseable)


def _report_sql() -> str:
    def nulls(metric, table_label, source, cols):
        return " UNION ALL ".join(
            f"SELECT '{table_label}', '{metric}', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {source}" for c in cols
        )

    cin = list(CUSTOMER_COLUMNS) + ["source_file", "line_number", "loaded_at"]
    cout = ["customer_id", "name", "email", "region", "signup_date", "is_valid_email", "source_file", "line_number", "loaded_at"]
    oin = list(ORDER_COLUMNS) + ["source_file", "line_number", "loaded_at"]
    oout = ["order_id", "customer_id", "product", "amount", "order_date", "status", "order_year_month", "source_file", "line_number", "loaded_at"]
    body = f""", parsed_signups AS (
  SELECT signup_date AS raw, {q.signup_parse_with('signup_date', '(SELECT idx FROM signup_layout)')} AS parsed FROM cust_tok),
r(t, metric, col, value) AS (
  SELECT 'customers', 'rows_before', NULL, count(*) FROM cust_tok
  UNION ALL SELECT 'customers', 'rows_after', NULL, count(*) FROM clean_customers
  UNION ALL SELECT 'customers', 'duplicates_removed', NULL, (SELECT count(*) FROM cust_tok) - (SELECT count(*) FROM clean_customers)
  UNION ALL SELECT 'customers', 'unparseable_dates', NULL, count(*) FILTER (WHERE raw IS NOT NULL AND parsed IS NULL) FROM parsed_signups
  UNION ALL SELECT 'orders', 'rows_before', NULL, count(*) FROM order_tok
  UNION ALL SELECT 'orders', 'rows_after', NULL, count(*) FROM clean_orders
  UNION ALL SELECT 'orders', 'duplicates_removed', NULL, 0
  UNION ALL {nulls('nulls_before', 'customers', 'cust_tok', cin)}
  UNION ALL {nulls('nulls_after', 'customers', 'clean_customers', cout)}
  UNION ALL {nulls('nulls_before', 'orders', 'order_tok', oin)}
  UNION ALL {nulls('nulls_after', 'orders', 'clean_orders', oout)})
SELECT t AS "table", metric, col AS "column", CAST(value AS BIGINT) AS value FROM r"""
    return q.with_ctes(q.CLEAN_ORDERS_CTE + ",\n" + q.CLEAN_CUSTOMERS_CTE, body)


CLEANING_REPORT_SQL = _report_sql()


def status_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_spelling_audit(ShopTables(spark, folder).orders)


STATUS_SPELLING_AUDIT_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE,
    f"""SELECT status AS raw_status, count(*) AS rows, {q.status('status')} AS mapped, {q.known_status('status')} AS known
FROM order_tok GROUP BY status""",
)


def region_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_spelling_audit(ShopTables(spark, folder).customers)


REGION_SPELLING_AUDIT_SQL = q.with_ctes(
    q.CUSTOMER_TOKENS_CTE,
    f"""SELECT region AS raw_region, count(*) AS rows,
       CASE WHEN region IS NULL OR {q.strip('region')} = 'nan' THEN 'Unknown' ELSE {q.strip('region')} END AS cleaned
FROM cust_tok GROUP BY region""",
)


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    with_parsed = parse_signup_dates(t.customers, out="_signup_parsed")
    return quality.unparseable_dates(with_parsed, F.col("_signup_parsed"), t.orders)


UNPARSEABLE_DATES_SQL = q.with_ctes(
    q.CLEAN_CUSTOMERS_CTE + ",\n" + q.ORDER_TOKENS_CTE,
    f""", c AS (SELECT source_file, signup_date AS raw,
              {q.signup_parse_with('signup_date', '(SELECT idx FROM signup_layout)')} AS parsed FROM cust_tok),
o AS (SELECT source_file, order_date AS raw, {q.order_date('order_date')} AS parsed FROM order_tok)
SELECT 'customers' AS table_name, source_file, count(raw) AS present,
       count(*) FILTER (WHERE raw IS NOT NULL AND parsed IS NULL) AS unparseable FROM c GROUP BY source_file
UNION ALL
SELECT 'orders', source_file, count(raw), count(*) FILTER (WHERE raw IS NOT NULL AND parsed IS NULL) FROM o GROUP BY source_file""",
)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return quality.null_profile(t.raw_orders, "order_records", ORDER_COLUMNS).unionByName(
        quality.null_profile(t.raw_customers, "customer_records", CUSTOMER_COLUMNS)
    )


def _null_profile_sql() -> str:
    parts = []
    for table, data_cols in (("order_records", ORDER_COLUMNS), ("customer_records", CUSTOMER_COLUMNS)):
        for c in list(data_cols) + ["source_file", "line_number", "loaded_at"]:
            text = c != "line_number" and c != "loaded_at"
            if c in data_cols:
                tcount = f"count(*) FILTER (WHERE {q.tok(c)} IS NULL AND {c} IS NOT NULL)"
                nottok = f"{q.tok(c)} IS NOT NULL"
            else:
                tcount = "0"
                nottok = "true"
            bcount = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {nottok} AND length({c}) > 0 AND {q.blank(c)})" if text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({tcount} AS BIGINT) AS token_nulls, "
                f"CAST({bcount} AS BIGINT) AS blanks FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def header_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return quality.header_lines(t.raw_orders, "order_records", ORDER_COLUMNS).unionByName(
        quality.header_lines(t.raw_customers, "customer_records", CUSTOMER_COLUMNS)
    )


HEADER_LINES_SQL = (
    "SELECT 'order_records' AS table_name, source_file, line_number FROM order_records WHERE "
    + " AND ".join(f"{c} = '{c}'" for c in ORDER_COLUMNS)
    + "\nUNION ALL\nSELECT 'customer_records', source_file, line_number FROM customer_records WHERE "
    + " AND ".join(f"{c} = '{c}'" for c in CUSTOMER_COLUMNS)
)


def file_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_quality_summary(ShopTables(spark, folder).orders)


FILE_QUALITY_SUMMARY_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE,
    f"""SELECT source_file, count(*) AS rows, min(loaded_at) AS first_loaded,
       count(*) FILTER (WHERE order_date IS NOT NULL AND {q.order_date('order_date')} IS NULL) AS bad_dates,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE amount IS NOT NULL AND {q.amount('amount')} IS NULL) AS bad_amounts,
       count(*) FILTER (WHERE {' AND '.join(f"coalesce({c} = '{c}', false)" for c in ORDER_COLUMNS)}) AS header_lines,
       count(*) - count(DISTINCT line_number) AS twice_loaded
FROM order_tok GROUP BY source_file""",
)


def landing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return quality.landing_freshness(t.raw_orders, "order_records").unionByName(
        quality.landing_freshness(t.raw_customers, "customer_records")
    )


LANDING_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT source_file) FILTER (WHERE ends_with(source_file, '_retry.csv')) AS retry_files,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded FROM {t}"""
    for t in ("order_records", "customer_records")
)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(ShopTables(spark, folder).orders)


LATE_ARRIVALS_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE,
    f""", p AS (SELECT strftime(CAST(timezone('UTC', loaded_at) AS DATE), '%Y-%m') AS load_month,
              CAST(CAST(timezone('UTC', loaded_at) AS DATE) - {q.order_date('order_date')} AS INTEGER) AS lag_days
       FROM order_tok WHERE {q.order_date('order_date')} IS NOT NULL)
SELECT load_month, count(*) AS parsed_rows, count(*) FILTER (WHERE lag_days > 7) AS late_rows,
       max(lag_days) AS max_lag_days, count(*) FILTER (WHERE lag_days > 7) / count(*) AS late_share
FROM p GROUP BY load_month""",
)


def date_layout_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return quality.date_layout_profile(t.customers, "customer_records", "signup_date").unionByName(
        quality.date_layout_profile(t.orders, "order_records", "order_date")
    )


DATE_LAYOUT_PROFILE_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE + ",\n" + q.CUSTOMER_TOKENS_CTE,
    "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, '{c}' AS column_name, regexp_replace({q.strip(c)}, '[0-9]', '9', 'g') AS shape,
       count(*) AS rows, min({c}) AS example FROM {src} GROUP BY 3"""
        for t, c, src in (("customer_records", "signup_date", "cust_tok"), ("order_records", "order_date", "order_tok"))
    ),
)


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that fail a check; the job also cleans and stores the lines that pass."""
    failed = clean_checked_orders(spark, ShopTables(spark, folder).orders, work_dir(spark, "checked-orders"))
    return failed.select("source_file", "line_number", "reasons")


ORDER_QUARANTINE_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE,
    f""", r AS (SELECT source_file, line_number, list_filter([
    CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN customer_id IS NULL OR {q.blank('customer_id')} THEN 'missing_customer' END,
    CASE WHEN product IS NULL THEN 'missing_product' END,
    CASE WHEN {q.amount('amount')} IS NULL THEN 'bad_amount' END,
    CASE WHEN {q.order_date('order_date')} IS NULL THEN 'bad_date' END,
    CASE WHEN NOT {q.known_status('status')} THEN 'unknown_status' END,
    CASE WHEN {' AND '.join(f"coalesce({c} = '{c}', false)" for c in ORDER_COLUMNS)} THEN 'header_line' END
  ], lambda x: x IS NOT NULL) AS reasons FROM order_tok)
SELECT * FROM r WHERE len(reasons) > 0""",
)


def duplicate_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_customer_report(ShopTables(spark, folder).customers)


DUPLICATE_CUSTOMER_REPORT_SQL = q.with_ctes(
    q.CUSTOMER_TOKENS_CTE,
    f"""SELECT customer_id, count(*) AS rows, count(DISTINCT (name, email, region, signup_date)) AS distinct_versions,
       count(DISTINCT lower({q.strip('email')})) AS distinct_emails, count(DISTINCT {q.strip('region')}) AS distinct_regions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM cust_tok WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2""",
)


def catalog_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return quality.catalog_duplicate_names(t.catalog, t.parsed_orders)


CATALOG_DUPLICATE_NAMES_SQL = q.with_ctes(
    q.ORDER_PARSED_CTE,
    """, d AS (SELECT product_name, count(*) AS catalog_rows, list_sort(list(product_id)) AS product_ids
           FROM product_catalog GROUP BY 1 HAVING count(*) >= 2)
SELECT d.product_name, d.catalog_rows, d.product_ids,
       (SELECT count(*) FROM order_parsed o WHERE o.product = d.product_name) AS order_rows FROM d""",
)


def file_redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_redelivery_diff(ShopTables(spark, folder).orders)


FILE_REDELIVERY_DIFF_SQL = q.with_ctes(
    q.ORDER_TOKENS_CTE,
    """, l AS (SELECT DISTINCT * FROM order_tok),
r AS (SELECT *, left(source_file, length(source_file) - 10) || '.csv' AS first_file FROM l WHERE ends_with(source_file, '_retry.csv')),
j AS (SELECT r.source_file, f.source_file IS NOT NULL AS found,
             r.order_id IS NOT DISTINCT FROM f.order_id AND r.customer_id IS NOT DISTINCT FROM f.customer_id
             AND r.product IS NOT DISTINCT FROM f.product AND r.amount IS NOT DISTINCT FROM f.amount
             AND r.order_date IS NOT DISTINCT FROM f.order_date AND r.status IS NOT DISTINCT FROM f.status AS same
      FROM r LEFT JOIN l f ON f.source_file = r.first_file AND f.line_number = r.line_number)
SELECT source_file, count(*) AS retry_lines, count(*) FILTER (WHERE found) AS matched_lines,
       count(*) FILTER (WHERE found AND same) AS identical_lines, count(*) FILTER (WHERE found AND NOT same) AS changed_lines,
       count(*) FILTER (WHERE NOT found) AS new_lines
FROM j GROUP BY 1""",
)


def product_name_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog names for ordered product texts that miss the catalog by case or white space."""
    t = ShopTables(spark, folder)
    return joins.product_name_repairs(t.clean_orders, t.catalog)


PRODUCT_NAME_REPAIRS_SQL = q.with_ctes(
    q.CLEAN_ORDERS_CTE,
    f"""SELECT product,
       coalesce((SELECT list_sort(list(DISTINCT product_name)) FROM product_catalog
                 WHERE lower({q.strip('product_name')}) = lower({q.strip('o.product')})), []) AS candidates,
       count(*) AS order_rows, coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0.0) AS completed_revenue
FROM clean_orders o WHERE product IS NOT NULL AND product NOT IN (SELECT product_name FROM product_catalog WHERE product_name IS NOT NULL)
GROUP BY product""",
)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What the monthly, category and regional reports add to and leave out of order revenue."""
    t = ShopTables(spark, folder)
    return reconciliation.revenue_reconciliation(t.clean_orders, t.clean_customers, t.catalog)


def _reconciled(report: str, column: str) -> str:
    return f"""SELECT '{report}' AS report, (SELECT coalesce(sum(amount), 0) FROM clean_orders WHERE status = 'completed') AS order_revenue,
       coalesce(sum(amount), 0) - (SELECT coalesce(sum(amount), 0) FROM clean_orders WHERE status = 'completed') AS catalog_copies,
       coalesce(sum(amount) FILTER (WHERE {column} IS NULL), 0) AS left_out, count(*) FILTER (WHERE {column} IS NULL) AS left_out_rows,
       coalesce(sum(amount) FILTER (WHERE {column} IS NOT NULL), 0) AS report_revenue FROM completed"""


REVENUE_RECONCILIATION_SQL = q.with_ctes(
    q.ENRICH_CTE,
    " UNION ALL ".join(
        _reconciled(*r)
        for r in (("monthly_revenue", "order_year_month"), ("category_performance", "category"), ("regional_analysis", "region"))
    ),
)

CLOSED_AT = "2025-01-01T00:00:00Z"


def report_restatement(spark: SparkSession, folder: str, closed_at: str = CLOSED_AT) -> DataFrame:
    """How the reports' figures moved through lines loaded since the year-end close."""
    t = ShopTables(spark, folder)
    return jobs.report_restatement(t.orders, t.customers, t.catalog, closed_at)


_CLOSED = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE loaded_at < TIMESTAMPTZ '{CLOSED_AT}')" for t in ("order_records", "customer_records"))
REPORT_RESTATEMENT_SQL = f"""SELECT report, label, measure, a.value AS closed_value, b.value AS current_value
FROM (WITH {_CLOSED} {core.REPORT_FIGURES_SQL}) a FULL JOIN ({core.REPORT_FIGURES_SQL}) b USING (report, label, measure)"""
