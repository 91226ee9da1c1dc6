"""Physical plans: JVM-only expressions, pruned scans, pushed filters, and results that do
not depend on partitioning."""

import importlib
import inspect

import pytest

from tests.compare import assert_same_rows, rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JVM_MODULES = ["core", "audits", "analytics", "views", "approx"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _functions():
    out = []
    for name in JVM_MODULES:
        mod = importlib.import_module(f"tillroll.plans.{name}")
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not fn_name.startswith("_"):
                out.append(pytest.param(fn, id=f"{name}.{fn_name}"))
    return out


@pytest.mark.parametrize("fn", _functions())
def test_no_python_in_plan(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_monthly_revenue_prunes_columns_and_tables(spark, small_dir):
    from tillroll.plans import core

    plan = _plan(core.monthly_revenue(spark, small_dir))
    assert "customer_records" not in plan
    for line in plan.splitlines():
        if "FileScan parquet" in line and "order_records" in line:
            assert "loaded_at" not in line.split("ReadSchema")[-1]


def test_header_filter_reaches_the_scan(spark, small_dir):
    from tillroll.plans import audits

    plan = _plan(audits.header_lines(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id)" in plan or "EqualTo(order_id,order_id)" in plan


@pytest.mark.parametrize("name", ["clean_orders", "clean_customers", "monthly_revenue", "top_customers", "regional_analysis"])
def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir, name):
    from tillroll.plans import core

    fn = getattr(core, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(fn(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(fn(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def test_cleaning_invariants(spark, odd_dir):
    from pyspark.sql import functions as F

    from tillroll.plans.inputs import ShopTables

    t = ShopTables(spark, odd_dir)
    assert t.clean_customers.groupBy("customer_id").count().where("count > 1").count() == 0
    known = t.parsed_orders.where(F.col("amount").isNotNull()).select("source_file", "line_number", F.col("amount").alias("known"))
    changed = known.join(t.clean_orders, ["source_file", "line_number"]).where(F.col("known") != F.col("amount"))
    assert changed.count() == 0


def test_top_k_keeps_k_rows_per_task(spark, small_dir):
    from tillroll.plans import core

    df = core.top_customers(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning(total_spend" not in plan


def test_top_per_group_limits_before_shuffle(spark, small_dir):
    from tillroll.plans import analytics

    df = analytics.top_customers_by_region(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in _plan(df) and "Partial" in _plan(df)
