"""The batch jobs bound to a folder of landing tables; outputs go to fresh stores under the
session's checkpoint folder, and each function returns what its job reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import jobs
from tillroll.plans import core
from tillroll.plans import sql_common as q
from tillroll.plans.audits import CLEANING_REPORT_SQL
from tillroll.plans.inputs import ShopTables
from tillroll.session import work_dir


def run_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return jobs.run_cleaning(spark, t.orders, t.customers, work_dir(spark, "clean"))


RUN_CLEANING_SQL = CLEANING_REPORT_SQL


def run_analysis(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    clean_root = work_dir(spark, "clean")
    jobs.run_cleaning(spark, t.orders, t.customers, clean_root)
    return jobs.run_analysis(spark, clean_root, t.catalog, work_dir(spark, "reports"))


RUN_ANALYSIS_SQL = core.JOIN_AUDIT_SQL


def revenue_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return jobs.revenue_refresh(
        spark, t.orders, t.customers, t.catalog, work_dir(spark, "clean"), work_dir(spark, "reports")
    )


REVENUE_REFRESH_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT 'customers_clean' AS output, count(*) AS rows FROM clean_customers
UNION ALL SELECT 'orders_clean', count(*) FROM clean_orders
UNION ALL SELECT 'monthly_revenue', count(DISTINCT order_year_month) FROM completed
UNION ALL SELECT 'top_customers', least(10, (SELECT count(*) FROM (SELECT DISTINCT customer_id, name, region FROM completed
          WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL)))
UNION ALL SELECT 'category_performance', count(DISTINCT category) FROM completed
UNION ALL SELECT 'regional_analysis', (SELECT count(*) FROM (SELECT region FROM cc WHERE region IS NOT NULL
          UNION SELECT region FROM enriched WHERE region IS NOT NULL))""",
)


def _report_frames(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = ShopTables(spark, folder)
    return jobs.reports_from_clean(t.clean_orders, t.clean_customers, t.catalog)


def report_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_reports_csv(spark, _report_frames(spark, folder), work_dir(spark, "export-csv"))


REPORT_EXPORT_CSV_SQL = q.with_ctes(
    q.ENRICH_CTE,
    """SELECT 'monthly_revenue' AS report, count(DISTINCT order_year_month) AS rows FROM completed
UNION ALL SELECT 'top_customers', least(10, (SELECT count(*) FROM (SELECT DISTINCT customer_id, name, region FROM completed
          WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL)))
UNION ALL SELECT 'category_performance', count(DISTINCT category) FROM completed
UNION ALL SELECT 'regional_analysis', (SELECT count(*) FROM (SELECT region FROM cc WHERE region IS NOT NULL
          UNION SELECT region FROM enriched WHERE region IS NOT NULL))""",
)


def report_export_json(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_reports_json(spark, _report_frames(spark, folder), work_dir(spark, "export-json"))
