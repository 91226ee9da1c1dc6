"""The shop's small sample delivery, as landing rows built in the tests.

Values are made up for the tests; the spaces and the repeated header line are deliberate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_ROWS = [
    ("1", " Alice Smith ", "ALICE@example.com", "North", "2023-01-15"),
    ("2", "Bob Jones", "bob.jones@EXAMPLE.com", " South ", "15/02/2023"),
    ("3", "   Charlie   ", " ", "West", "03-10-2023"),
    ("3", "   Charlie   ", "charlie@example.com", "West", "2023-10-05"),
    ("4", "Diana Prince", "diana.prince@example", " ", "2023-03-20"),
    ("5", "Edward Nigma", None, "East", "invalid-date"),
]
HEADER = ("customer_id", "name", "email", "region", "signup_date")

ORDER_ROWS = [
    ("1001", "1", "Widget A", "120.5", "2023-01-20", "completed"),
    ("1002", "2", "Widget B", None, "20/02/2023", "Done"),
    ("1003", "3", "Widget C", "75.0", "03-15-2023", "pending"),
    ("1004", None, "Widget A", "200.0", "2023-03-10", "canceled"),
    ("1005", "4", "Widget D", None, "2023-04-01", "Refund"),
    ("1006", None, "Widget E", "50.0", "01/05/2023", None),
    (None, " ", "Widget A", "30.0", "2023-06-01", "completed"),
]

PRODUCT_ROWS = [
    (10, "Widget A", "Gadgets", 100.0),
    (11, "Widget B", "Gadgets", 80.0),
    (12, "Widget C", "Accessories", 70.0),
    (13, "Widget D", "Accessories", 90.0),
    (14, "Widget F", "Services", 150.0),
]

LOADED = dt.datetime(2024, 1, 1, 12, 0, 0)

CUSTOMER_SCHEMA = (
    "customer_id string, name string, email string, region string, signup_date string, "
    "source_file string, line_number long, loaded_at timestamp"
)
ORDER_SCHEMA = (
    "order_id string, customer_id string, product string, amount string, order_date string, status string, "
    "source_file string, line_number long, loaded_at timestamp"
)
CATALOG_SCHEMA = "product_id long, product_name string, category string, unit_price double"


def landing(rows, file_name: str):
    """Rows of one delivered file: line 1 is the header, data from line 2, in file order."""
    return [
        (*r, file_name, i + 2, LOADED + dt.timedelta(seconds=i)) for i, r in enumerate(rows)
    ]


def sample_customers(spark: SparkSession) -> DataFrame:
    rows = CUSTOMER_ROWS + [HEADER] + CUSTOMER_ROWS
    return spark.createDataFrame(landing(rows, "customers.csv"), CUSTOMER_SCHEMA)


def sample_orders(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(landing(ORDER_ROWS, "orders.csv"), ORDER_SCHEMA)


def sample_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRODUCT_ROWS, CATALOG_SCHEMA)
