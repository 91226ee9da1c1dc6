"""Column functions on hand-made edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import (
    NULL_TOKENS,
    SIGNUP_DATE_LAYOUTS,
    apply_null_tokens,
    default_region,
    email_is_valid,
    is_known_status,
    normalize_email,
    normalize_status,
    parse_amount,
    parse_date_first_fit,
    parse_order_date,
    strip_text,
    utc_date,
)

D = dt.date


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_exact(spark):
    values = list(NULL_TOKENS) + ["none", " NA", "NONE", "  ", "x"]
    df = spark.createDataFrame([(v, "f.csv") for v in values], "a string, source_file string")
    out = [r.a for r in apply_null_tokens(df).collect()]
    assert out == [None] * len(NULL_TOKENS) + ["none", " NA", "NONE", "  ", "x"]


def test_strip_unicode_whitespace(spark):
    values = ["\t a b \n", " x ", " y　", "\x1cz\x1f", None, "   "]
    assert _one(spark, values, strip_text) == ["a b", "x", "y", "z", None, ""]


def test_region_and_email(spark):
    assert _one(spark, [None, "nan", " ", " North "], default_region) == ["Unknown", "Unknown", "", "North"]
    assert _one(spark, [" A@B.COM "], normalize_email) == ["a@b.com"]
    assert _one(spark, ["a@b", "@", "a.b", None], email_is_valid) == [True, True, False, False]


def test_order_dates(spark):
    values = ["4/7/2021", "31/02/2021", "25-07-2021", "4/7/21", " 2021-7-4 ", "2021-07-04 10:00:00", "07-25-2021", "not-a-date"]
    assert _one(spark, values, parse_order_date) == [D(2021, 7, 4), None, None, None, D(2021, 7, 4), None, D(2021, 7, 25), None]


def test_reference_date_formats(spark):
    assert _one(spark, ["2023-01-01", "01/02/2023", "03-15-2023"], parse_order_date) == [
        D(2023, 1, 1),
        D(2023, 2, 1),
        D(2023, 3, 15),
    ]


def test_signup_first_fit_with_time(spark):
    values = ["2019-01-05 11:04:00", "01/02/2023", "13/02/2023", "2023/2/3", "0000-00-00"]
    got = _one(spark, values, lambda c: parse_date_first_fit(c, SIGNUP_DATE_LAYOUTS))
    assert got == [D(2019, 1, 5), D(2023, 1, 2), D(2023, 2, 13), D(2023, 2, 3), None]


def test_amounts(spark):
    values = ["1e3", "1,200", "12d", "NaN", " 12.50 ", "-3", ".5", "$12.00", "1e400", "0x1p3", "inf"]
    assert _one(spark, values, parse_amount) == [1000.0, None, None, None, 12.5, -3.0, 0.5, None, None, None, None]


def test_status_mapping(spark):
    values = ["done", "Complete", " COMPLETED ", "pending", "in_progress", "In Progress", "cancelled", "canceled",
              "refunded", "Refund", "on hold", None, "shipped"]
    assert _one(spark, values, normalize_status) == [
        "completed", "completed", "completed", "pending", "pending", "pending", "cancelled", "cancelled",
        "refunded", "refunded", "pending", "pending", "pending",
    ]
    assert _one(spark, ["\tDone\n", "on hold", None], is_known_status) == [True, False, False]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1_700_000_000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert df.select(utc_date("t")).collect()[0][0] == D(2023, 11, 14)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
