"""Batch jobs commit whole results: a stopped run is invisible and a rerun is complete."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tillroll import jobs
from tillroll.plans.inputs import ShopTables
from tillroll.sources.tables import TableStore


def test_uncommitted_version_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.commit({"t": spark.range(3)})
    # A job stopped after writing its table but before marking the version committed.
    spark.range(100).write.parquet(os.path.join(root, "version=99999999999999999999-stopped", "t"))
    assert store.read("t").count() == 3
    store.commit({"t": spark.range(5)})
    assert store.read("t").count() == 5
    assert len(store.committed()) == 2


def test_rerun_after_stop_gives_one_complete_result(spark, small_dir):
    t = ShopTables(spark, small_dir)
    clean_root = tempfile.mkdtemp(prefix="clean-")
    report_root = tempfile.mkdtemp(prefix="reports-")
    # A cleaning run that stopped after writing only the customer table.
    t.clean_customers.write.parquet(os.path.join(clean_root, "version=00000000000000000001-stopped", "customers_clean"))
    counts = {r.output: r.rows for r in jobs.revenue_refresh(spark, t.orders, t.customers, t.catalog, clean_root, report_root).collect()}
    again = {r.output: r.rows for r in jobs.revenue_refresh(spark, t.orders, t.customers, t.catalog, clean_root, report_root).collect()}
    assert counts == again
    assert counts["customers_clean"] == t.clean_customers.count()
    assert counts["orders_clean"] == t.clean_orders.count()
    clean = TableStore(spark, clean_root)
    assert_same_rows(rows_of(clean.read("orders_clean")), rows_of(t.clean_orders))
    reports = TableStore(spark, report_root)
    monthly = reports.read("monthly_revenue").orderBy("order_year_month")
    assert monthly.count() == counts["monthly_revenue"]
    assert monthly.where(F.col("total_revenue").isNull()).count() == 0
