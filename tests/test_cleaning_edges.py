"""Cleaning rules on hand-made landing rows (values made up for the tests)."""

import datetime as dt


from tillroll.operators.cleaning import clean_customers, clean_orders
from tillroll.operators import joins, reports
from tests.sample import CATALOG_SCHEMA, CUSTOMER_SCHEMA, ORDER_SCHEMA, landing

D = dt.date


def customers(spark, rows):
    return spark.createDataFrame(landing(rows, "c.csv"), CUSTOMER_SCHEMA)


def orders(spark, rows):
    return spark.createDataFrame(landing(rows, "o.csv"), ORDER_SCHEMA)


def test_first_value_picks_layout(spark):
    df = customers(spark, [("1", "a", None, "N", "01/02/2023"), ("2", "b", None, "N", "2023-03-04")])
    got = {r.customer_id: r.signup_date for r in clean_customers(df).collect()}
    assert got == {"1": D(2023, 1, 2), "2": None}


def test_unfitting_first_value_parses_each_row(spark):
    df = customers(spark, [("1", "a", None, "N", "junk"), ("2", "b", None, "N", "2023-03-04"), ("3", "c", None, "N", "13/02/2023")])
    got = {r.customer_id: r.signup_date for r in clean_customers(df).collect()}
    assert got == {"1": None, "2": D(2023, 3, 4), "3": D(2023, 2, 13)}


def test_dedup_rules(spark):
    rows = [
        ("1", "early", None, "N", "2023-01-01"),
        ("1", "late", None, "N", "2023-02-01"),
        ("2", "dated", None, "N", "2023-05-01"),
        ("2", "undated", None, "N", "bad"),
        ("3", "first", None, "N", "2023-01-01"),
        ("3", "second", None, "N", "2023-01-01"),
        (None, "x", None, "N", "2023-01-01"),
        (None, "y", None, "N", "2023-01-01"),
    ]
    got = {r.customer_id: r.name for r in clean_customers(customers(spark, rows)).collect()}
    assert got == {"1": "late", "2": "undated", "3": "second", None: "y"}


def test_missing_email_column_and_extra_column(spark):
    df = spark.createDataFrame([("1", "a", "x")], "customer_id string, name string, extra string")
    out = clean_customers(df).collect()[0]
    assert out.is_valid_email is False and out.extra == "x"


def test_keyless_rows_and_fills(spark):
    rows = [
        (None, None, "P", "10", "2023-01-01", "done"),
        ("1", None, "P", "10", "2023-01-01", "done"),
        (None, "c", "P", "30", "2023-01-01", "done"),
        ("2", "c", "P", None, "2023-01-01", "done"),
        ("3", "c", None, None, "2023-01-01", "done"),
        ("4", "c", "Q", None, "2023-01-01", "done"),
    ]
    got = {r.order_id: r.amount for r in clean_orders(orders(spark, rows)).collect()}
    assert got == {"1": 10.0, None: 30.0, "2": 20.0, "3": 20.0, "4": 20.0}


def test_no_known_amounts_stay_null(spark):
    rows = [("1", "c", "P", None, "2023-01-01", "done"), ("2", "c", "P", "abc", "2023-01-01", "done")]
    assert [r.amount for r in clean_orders(orders(spark, rows)).collect()] == [None, None]


def test_typed_reference_inputs(spark):
    df = spark.createDataFrame(
        [(1, 1, "X", 10.0, "2023-01-01", "done"), (2, 2, "X", None, "2023-01-02", "pending"), (3, 3, "X", 30.0, "2023-01-03", "completed")],
        "order_id long, customer_id long, product string, amount double, order_date string, status string",
    )
    got = sorted((r.amount, r.status) for r in clean_orders(df).collect())
    assert got == [(10.0, "completed"), (20.0, "pending"), (30.0, "completed")]


def test_joins_null_keys_and_repeated_names(spark):
    o = clean_orders(orders(spark, [("1", None, "A", "5", "2023-01-01", "done"), ("2", "9", "B", "7", "2023-01-01", "done")]))
    c = clean_customers(customers(spark, [(None, "nobody", None, "N", "2023-01-01")]))
    cat = spark.createDataFrame([(1, "A", "k", 1.0), (2, "A", "k", 1.0)], CATALOG_SCHEMA)
    e = joins.enrich_orders(o, c, cat).collect()
    assert sorted((r.order_id, r.name, r.product_id) for r in e) == [("1", "nobody", 1), ("1", "nobody", 2), ("2", None, None)]


def test_churn_boundaries(spark):
    rows = [
        ("1", "a", "X", "1", "2023-06-01", "done"),
        ("2", "b", "X", "1", "2023-03-03", "done"),
        ("3", "c", "X", "1", "2023-03-02", "done"),
        ("4", "a", "X", "1", "2023-07-01", "pending"),
    ]
    o = clean_orders(orders(spark, rows))
    anchor = reports.churn_anchor(o).collect()[0]
    assert anchor.anchor_date == D(2023, 6, 1)
    c = clean_customers(customers(spark, [("a", "A", None, "N", "2023-01-01"), ("b", "B", None, "N", "2023-01-01"), ("c", "C", None, "N", "2023-01-01")]))
    flags = {r.customer_id: r.churned for r in reports.customer_churn_flags(o, c).collect()}
    assert flags == {"a": False, "b": False, "c": True}


def test_no_dated_completed_orders_churns_everyone(spark):
    o = clean_orders(orders(spark, [("1", "a", "X", "1", "bad", "done")]))
    c = clean_customers(customers(spark, [("a", "A", None, "N", "2023-01-01")]))
    assert [r.churned for r in reports.customer_churn_flags(o, c).collect()] == [True]


def test_top_k_ties_to_lower_id(spark):
    rows = [(str(i), f"c{i:02d}", "X", "10" if i >= 1 else "5", "2023-01-01", "done") for i in range(1, 12)]
    o = clean_orders(orders(spark, rows))
    c = clean_customers(customers(spark, [(f"c{i:02d}", "N", None, "R", "2023-01-01") for i in range(1, 12)]))
    cat = spark.createDataFrame([], CATALOG_SCHEMA)
    top = reports.top_customers(joins.enrich_orders(o, c, cat)).collect()
    assert [r.customer_id for r in top] == [f"c{i:02d}" for i in range(1, 11)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_views_compose(spark):
    from tillroll.operators import views

    df = spark.createDataFrame(
        [("1", "Kara", None), ("2", None, "kansas"), ("3", "Bo", "North"), ("4", "100%", None)],
        "customer_id string, name string, region string",
    )
    assert sorted(r.customer_id for r in views.text_search(df, "KA").collect()) == ["1", "2"]
    assert [r.customer_id for r in views.text_search(df, "%").collect()] == ["4"]
    assert sorted(r.customer_id for r in views.text_search(df, "").collect()) == ["1", "2", "3", "4"]
    m = spark.createDataFrame([("2023-01", 1.0), ("2023-02", 2.0), ("2023-03", 3.0)], "order_year_month string, total_revenue double")
    assert [r.order_year_month for r in views.month_range(m, "2023-02", "").collect()] == ["2023-02", "2023-03"]
    assert [r.order_year_month for r in views.month_range(m, "", "2023-01").collect()] == ["2023-01"]


def test_display_and_sort(spark):
    from tillroll.operators import views

    top = spark.createDataFrame(
        [(1, "1", "b", None, 1.005, True), (2, "2", "A", "x", 2.5, False), (3, "3", "a", "y", -1.0, None), (4, "4", None, "z", 0.0, False)],
        "rank long, customer_id string, name string, region string, total_spend double, churned boolean",
    )
    shown = [tuple(r) for r in views.display_top_customers(top).collect()]
    assert shown == [(1, "b", "", "1.01", "Yes"), (2, "A", "x", "2.50", "No"), (3, "a", "y", "-1.00", "No"), (4, "", "z", "0.00", "No")]
    by_name = [r.customer_id for r in views.sort_rows(top, "name").collect()]
    assert by_name == ["3", "2", "1", "4"]
    by_name_desc = [r.customer_id for r in views.sort_rows(top, "name", ascending=False).collect()]
    assert by_name_desc == ["1", "2", "3", "4"]
    by_churn = [r.customer_id for r in views.sort_rows(top, "churned").collect()]
    assert by_churn == ["2", "4", "1", "3"]
