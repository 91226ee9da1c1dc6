"""Dashboard queries over the reports, with their reference SQL where it can state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports, views
from tillroll.plans import sql_common as q
from tillroll.plans.inputs import ShopTables

# Parameters of the dashboard queries as registered.
MONTH_RANGE = ("2022-03", "2023-08")
SEARCH_TERM = "Ka"
SORT_KEY, SORT_ASCENDING = "name", True


def revenue_month_range(spark: SparkSession, folder: str, start_month: str = MONTH_RANGE[0], end_month: str = MONTH_RANGE[1]) -> DataFrame:
    monthly = reports.monthly_revenue(ShopTables(spark, folder).with_catalog)
    return views.month_range(monthly, start_month, end_month).orderBy("order_year_month")


REVENUE_MONTH_RANGE_SQL = q.with_ctes(
    q.ENRICH_CTE,
    f"""SELECT order_year_month, coalesce(sum(amount), 0.0) AS total_revenue FROM completed
WHERE order_year_month IS NOT NULL AND order_year_month >= '{MONTH_RANGE[0]}' AND order_year_month <= '{MONTH_RANGE[1]}'
GROUP BY 1 ORDER BY 1""",
)


def customer_search(spark: SparkSession, folder: str, term: str = SEARCH_TERM) -> DataFrame:
    found = views.text_search(ShopTables(spark, folder).clean_customers, term)
    return found.select("customer_id", "name", "region")


CUSTOMER_SEARCH_SQL = q.with_ctes(
    q.CLEAN_CUSTOMERS_CTE,
    f"""SELECT customer_id, name, region FROM clean_customers
WHERE coalesce(contains(lower(name), lower('{SEARCH_TERM}')), false) OR coalesce(contains(lower(region), lower('{SEARCH_TERM}')), false)""",
)


def sort_top_customers(spark: SparkSession, folder: str, sort_key: str = SORT_KEY, ascending: bool = SORT_ASCENDING) -> DataFrame:
    t = ShopTables(spark, folder)
    return views.sort_rows(reports.top_customers(t.with_catalog, as_of=t.anchor, customers=t.customers_reread), sort_key, ascending)


def top_customers_display(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return views.display_top_customers(reports.top_customers(t.with_catalog, as_of=t.anchor, customers=t.customers_reread))


def regional_analysis_display(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return views.display_regions(reports.regional_analysis(t.enriched, t.customers_reread))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    orders = ShopTables(spark, folder).with_catalog
    return views.chart_series(reports.monthly_revenue(orders), reports.category_performance(orders))


CHART_SERIES_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """, m AS (SELECT order_year_month AS label, coalesce(sum(amount), 0.0) AS value FROM completed
          WHERE order_year_month IS NOT NULL GROUP BY 1),
c AS (SELECT category AS label, coalesce(sum(amount), 0.0) AS value FROM completed WHERE category IS NOT NULL GROUP BY 1)
SELECT 'monthly' AS series, row_number() OVER (ORDER BY label) AS position, label, value FROM m
UNION ALL
SELECT 'category', row_number() OVER (ORDER BY label), label, value FROM c""",
)
