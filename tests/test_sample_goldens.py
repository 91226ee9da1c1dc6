"""The sample delivery gives the published clean tables and reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import apply_null_tokens
from tillroll.jobs import build_reports
from tillroll.operators import joins, reports
from tillroll.operators.cleaning import clean_customers, clean_orders
from tests.sample import sample_catalog, sample_customers, sample_orders

D = dt.date


@pytest.fixture(scope="module")
def cleaned(spark):
    customers = apply_null_tokens(sample_customers(spark))
    orders = apply_null_tokens(sample_orders(spark))
    return clean_customers(customers), clean_orders(orders), sample_catalog(spark)


def test_customers_clean(cleaned):
    customers, _, _ = cleaned
    got = {
        r.customer_id: (r.name, r.email, r.region, r.signup_date, r.is_valid_email)
        for r in customers.collect()
    }
    assert got == {
        "1": ("Alice Smith", "alice@example.com", "North", D(2023, 1, 15), True),
        "4": ("Diana Prince", "diana.prince@example", "", D(2023, 3, 20), True),
        "customer_id": ("name", "email", "region", None, False),
        "2": ("Bob Jones", "bob.jones@example.com", "South", None, True),
        "3": ("Charlie", "", "West", None, False),
        "5": ("Edward Nigma", None, "East", None, False),
    }


def test_orders_clean(cleaned):
    _, orders, _ = cleaned
    got = sorted(
        (r.order_id or "", r.customer_id, r.amount, r.order_date, r.status, r.order_year_month) for r in orders.collect()
    )
    assert got == sorted(
        [
            ("1001", "1", 120.5, D(2023, 1, 20), "completed", "2023-01"),
            ("1002", "2", 75.0, D(2023, 2, 20), "completed", "2023-02"),
            ("1003", "3", 75.0, D(2023, 3, 15), "pending", "2023-03"),
            ("1004", None, 200.0, D(2023, 3, 10), "cancelled", "2023-03"),
            ("1005", "4", 75.0, D(2023, 4, 1), "refunded", "2023-04"),
            ("1006", None, 50.0, D(2023, 5, 1), "pending", "2023-05"),
            ("", " ", 30.0, D(2023, 6, 1), "completed", "2023-06"),
        ]
    )


def test_reports(cleaned):
    customers, orders, catalog = cleaned
    enriched = joins.enrich_orders(orders, customers, catalog)
    out = build_reports(enriched, joins.reread(customers))
    assert [tuple(r) for r in out["monthly_revenue"].collect()] == [
        ("2023-01", 120.5),
        ("2023-02", 75.0),
        ("2023-06", 30.0),
    ]
    assert [tuple(r) for r in out["top_customers"].collect()] == [
        (1, "1", "Alice Smith", "North", 120.5, True),
        (2, "2", "Bob Jones", "South", 75.0, True),
    ]
    assert [tuple(r) for r in out["category_performance"].collect()] == [
        ("Gadgets", 225.5, 75.16666666666667, 2)
    ]
    assert [tuple(r) for r in out["regional_analysis"].collect()] == [
        ("East", 1, 0, 0.0, 0.0),
        ("North", 1, 1, 120.5, 120.5),
        ("South", 1, 1, 75.0, 75.0),
        ("West", 1, 1, 0.0, 0.0),
        ("region", 1, 0, 0.0, 0.0),
    ]


def test_join_audit_and_churn_window(cleaned):
    customers, orders, catalog = cleaned
    audit = joins.join_audit(orders, customers, catalog).collect()[0]
    assert (audit.orders_without_customer, audit.orders_without_product) == (3, 1)
    anchor = reports.churn_anchor(orders).collect()[0]
    assert (anchor.anchor_date, anchor.window_start) == (D(2023, 6, 1), D(2023, 3, 3))


def test_cleaning_counts(cleaned, spark):
    from tillroll.operators.cleaning import parse_signup_dates
    from tillroll.operators.quality import cleaning_report

    raw_c = apply_null_tokens(sample_customers(spark))
    raw_o = apply_null_tokens(sample_orders(spark))
    customers, orders, _ = cleaned
    with_parsed = parse_signup_dates(raw_c, out="_p")
    rep = cleaning_report(
        with_parsed, customers, raw_o, orders, F.col("signup_date").isNotNull() & F.col("_p").isNull()
    ).collect()
    got = {(r.table, r.metric, r.column): r.value for r in rep}
    assert got[("customers", "rows_before", None)] == 13
    assert got[("customers", "rows_after", None)] == 6
    assert got[("customers", "duplicates_removed", None)] == 7
    assert got[("customers", "unparseable_dates", None)] == 7
    assert got[("customers", "nulls_before", "email")] == 2
    assert got[("customers", "nulls_after", "email")] == 1
    assert got[("customers", "nulls_after", "signup_date")] == 4
    assert got[("orders", "rows_before", None)] == 7
    assert got[("orders", "rows_after", None)] == 7
    assert got[("orders", "duplicates_removed", None)] == 0
    assert got[("orders", "nulls_before", "amount")] == 2
    assert got[("orders", "nulls_before", "status")] == 1
    assert got[("orders", "nulls_after", "customer_id")] == 2
    assert got[("orders", "nulls_after", "amount")] == 0


def test_blank_as_null_option(spark):
    customers = clean_customers(apply_null_tokens(sample_customers(spark)), blank_as_null=True)
    orders = clean_orders(apply_null_tokens(sample_orders(spark)), blank_as_null=True)
    amounts = {r.order_id: r.amount for r in orders.collect()}
    assert len(amounts) == 6 and None not in amounts
    assert amounts["1002"] == 97.75
    assert reports.churn_anchor(orders).collect()[0].anchor_date == D(2023, 2, 20)
    regions = {r.customer_id: r.region for r in customers.collect()}
    assert regions["4"] == "Unknown"
    top = reports.top_customers(joins.enrich_orders(orders, customers, sample_catalog(spark))).collect()
    assert [(r.customer_id, r.churned) for r in top] == [("1", False), ("2", False)]


def test_header_and_dated_options(spark):
    customers = clean_customers(
        apply_null_tokens(sample_customers(spark)), drop_repeated_header=True, prefer_dated=True, signup_per_row=True
    )
    got = {r.customer_id: r.signup_date for r in customers.collect()}
    assert "customer_id" not in got
    assert got["2"] == D(2023, 2, 15)
    assert got["3"] == D(2023, 10, 5)


def test_as_of_option(spark):
    orders = clean_orders(apply_null_tokens(sample_orders(spark)))
    customers = clean_customers(apply_null_tokens(sample_customers(spark)))
    flags = {r.customer_id: r.churned for r in reports.customer_churn_flags(orders, customers, as_of="2023-02-01").collect()}
    assert flags["1"] is False and flags["2"] is True
