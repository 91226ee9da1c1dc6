"""Month-end churn flags, restated figures, name repairs and reconciled totals on orders worked out
by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tests.sample import CATALOG_SCHEMA, CUSTOMER_SCHEMA, ORDER_SCHEMA, landing
from tillroll import jobs
from tillroll.operators import joins, reports
from tillroll.operators.cleaning import clean_customers, clean_orders
from tillroll.operators.reconciliation import revenue_reconciliation
from tillroll.operators.views import display_regions

#: Made-up orders; the padding and case of product names are deliberate.
ORDERS = [
    ("1", "7", "Cup", "10", "2023-01-31", "completed"),
    ("2", "7", " cup ", "5", "2023-03-01", "completed"),
    ("3", "8", "Pot", "20", "2023-03-02", "completed"),
    ("4", "9", "Pot", "1", "2023-06-30", "completed"),
    ("5", "7", "Jug", "2", None, "completed"),
    ("6", "8", "CUP", "3", "2023-09-01", "pending"),
]
CUSTOMERS = [("7", "Ann", "a@x.org", "North", "2023-01-01"), ("8", "Bo", "b@x.org", "South", "2023-01-02")]
CATALOG = [(1, "Cup", "Mugs", 9.0), (2, "cup ", "Mugs", 9.0), (3, "Pot", "Pots", 20.0), (4, "Pot", None, 21.0), (5, None, "None", 1.0)]


def _tables(spark):
    orders = spark.createDataFrame(landing(ORDERS, "o.csv"), ORDER_SCHEMA)
    customers = spark.createDataFrame(landing(CUSTOMERS, "c.csv"), CUSTOMER_SCHEMA)
    return orders, customers, spark.createDataFrame(CATALOG, CATALOG_SCHEMA)


def test_churn_flags_at_month_ends(spark):
    orders, customers, _ = _tables(spark)
    orders, customers = clean_orders(orders), clean_customers(customers)
    found = {(r.month_end.month, r.customer_id): (r.last_completed_date, r.churned) for r in reports.churn_flag_history(orders, customers).collect()}
    d = dt.date
    assert found == {
        (1, "7"): (d(2023, 1, 31), False),
        (1, "8"): (None, True),
        (3, "7"): (d(2023, 3, 1), False),
        (3, "8"): (d(2023, 3, 2), False),
        (6, "7"): (d(2023, 3, 1), True),
        (6, "8"): (d(2023, 3, 2), True),
    }
    for month in (1, 3, 6):
        afresh = reports.customer_churn_flags(orders.where(F.month("order_date") <= month), customers, as_of=F.last_day(F.lit(f"2023-{month:02}-01")))
        assert {r.customer_id: r.churned for r in afresh.collect()} == {c: flag for (m, c), (_, flag) in found.items() if m == month}


def test_name_repairs(spark):
    orders, _, catalog = _tables(spark)
    found = {r.product: tuple(r)[1:] for r in joins.product_name_repairs(clean_orders(orders), catalog).collect()}
    assert found == {" cup ": (["Cup", "cup "], 1, 5.0), "Jug": ([], 1, 2.0), "CUP": (["Cup", "cup "], 1, 0.0)}


def test_totals_are_reconciled(spark):
    orders, customers, catalog = _tables(spark)
    orders, customers = clean_orders(orders), clean_customers(customers)
    found = {r.report: tuple(r)[1:] for r in revenue_reconciliation(orders, customers, catalog).collect()}
    assert found == {
        "monthly_revenue": (38.0, 21.0, 2.0, 1, 57.0),
        "category_performance": (38.0, 21.0, 28.0, 4, 31.0),
        "regional_analysis": (38.0, 21.0, 2.0, 2, 57.0),
    }
    built = jobs.build_reports(joins.enrich_orders(orders, customers, catalog), customers)
    for report, (*_, revenue) in found.items():
        assert built[report].agg(F.sum("total_revenue")).first()[0] == revenue


def test_late_lines_move_their_figures_only(spark):
    orders, customers, catalog = _tables(spark)
    closed_at = "2024-01-01T12:00:03"
    rows = jobs.report_restatement(orders, customers, catalog.limit(1), closed_at).where("closed_value IS DISTINCT FROM current_value").collect()
    moved = {(r.report, r.label, r.measure): (r.closed_value, r.current_value) for r in rows if r.report != "top_customers"}
    assert moved == {
        ("monthly_revenue", "2023-06", "total_revenue"): (None, 1.0),
        ("regional_analysis", "North", "num_orders"): (2.0, 3.0),
        ("regional_analysis", "North", "total_revenue"): (15.0, 17.0),
        ("regional_analysis", "North", "avg_revenue_per_customer"): (15.0, 17.0),
        ("regional_analysis", "South", "num_orders"): (1.0, 2.0),
    }


def test_further_columns_are_kept(spark):
    orders, customers, catalog = _tables(spark)
    orders, customers = clean_orders(orders.withColumn("note", F.lit("NA"))), clean_customers(customers.withColumn("note", F.lit("b")))
    wide = joins.enrich_orders_all_columns(orders, customers, catalog.withColumn("note", F.lit("c")))
    assert {"note", "note_customer", "note_product", "loaded_at_customer"} <= set(wide.columns)
    assert {tuple(r) for r in wide.select("note", "note_customer", "note_product").distinct().collect()} == {
        ("NA", "b", "c"), ("NA", "b", None), ("NA", None, "c")
    }
    plain = joins.enrich_orders(orders, customers, catalog)
    assert wide.select(*plain.columns).exceptAll(plain).isEmpty() and wide.count() == plain.count()


def test_regions_as_text(spark):
    rows = [("N", 1200, None, 1.005, None), ("S", 0, 3, -2.5, 1234567.0)]
    table = spark.createDataFrame(rows, "region string, num_customers long, num_orders long, total_revenue double, avg_revenue_per_customer double")
    assert [tuple(r) for r in display_regions(table).collect()] == [
        ("N", "1200", "0", "1.01", "0.00"), ("S", "0", "3", "-2.50", "1234567.00")
    ]
