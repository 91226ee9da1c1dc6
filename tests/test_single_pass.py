"""Results that are read many times do not clean the landing tables anew each time."""

import datetime as dt

import pytest

from tillroll.functions.numbers import parse_amount
from tillroll.operators.quality import split_order_lines
from tillroll.plans.inputs import ShopTables
from tillroll.jobs import reports_from_clean

LOADED = "source_file string, line_number long, loaded_at timestamp"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A folder with a small made-up shop."""
    folder = str(tmp_path_factory.mktemp("shop"))
    at = dt.datetime(2024, 6, 1)
    orders = [
        (f"o{n}", f"c{n % 12}", f"p{n % 3}", str(10 + n), f"2024-{n % 5 + 1:02d}-{n % 27 + 1:02d}", "completed", "orders.csv", n + 2, at)
        for n in range(60)
    ]
    customers = [(f"c{n}", f"Name {n}", f"c{n}@shop.test", "North", "2023-01-05", "customers.csv", n + 2, at) for n in range(12)]
    catalog = [(n, f"p{n}", f"category {n}", 20.0) for n in range(3)]
    tables = {
        "order_records": (orders, f"order_id string, customer_id string, product string, amount string, order_date string, status string, {LOADED}"),
        "customer_records": (customers, f"customer_id string, name string, email string, region string, signup_date string, {LOADED}"),
        "product_catalog": (catalog, "product_id long, product_name string, category string, unit_price double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reports_share_one_cleaning(spark, shop):
    t = ShopTables(spark, shop)
    reports = reports_from_clean(t.clean_orders, t.clean_customers, t.catalog)
    assert {name: df.inputFiles() for name, df in reports.items()} == dict.fromkeys(reports, [])
    assert sum(r.total_revenue for r in reports["monthly_revenue"].collect()) == sum(10 + n for n in range(60))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_amounts_are_parsed_once(spark):
    texts = ["12.50", "\u00a0-3e1\n", "1e999", "-1e999", "NaN", "12d", "1 2", "-0.0", None]
    amounts = spark.createDataFrame([(t,) for t in texts], "amount string").select(parse_amount("amount").alias("parsed"))
    assert [r.parsed for r in amounts.collect()] == [12.5, -30.0, None, None, None, None, None, 0.0, None]
    assert _plan(amounts).lower().count("try_cast") == 1


def test_reasons_are_listed_for_failing_lines_only(spark, shop):
    failed, passed = split_order_lines(ShopTables(spark, shop).orders)
    assert "bad_amount" in _plan(failed) and "bad_amount" not in _plan(passed)
    assert (failed.count(), passed.count()) == (0, 60)
