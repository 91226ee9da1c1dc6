"""Dashboard shaping of report tables: month ranges, search, re-sorting, display text and
chart series.  Each works on any DataFrame with the named columns and composes with the
others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_SORT_KEYS = ("total_spend", "rank", "position")


def month_range(df: DataFrame, start_month: str = "", end_month: str = "", column: str = "order_year_month") -> DataFrame:
    """Rows whose month text lies in [start_month, end_month]; an empty bound is open."""
    out = df
    if start_month:
        out = out.where(F.col(column) >= F.lit(start_month))
    if end_month:
        out = out.where(F.col(column) <= F.lit(end_month))
    return out


def text_search(df: DataFrame, term: str, columns=("name", "region")) -> DataFrame:
    """Rows where any of ``columns`` contains ``term`` as a literal substring, ignoring case.

    Null fields never match; an empty term keeps rows with any of the fields non-null.
    """
    needle = F.lower(F.lit(term))
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
    return df.where(cond)


def sort_rows(df: DataFrame, key: str, ascending: bool = True, tie: str = "rank", position: str = "position") -> DataFrame:
    """Number rows by ``key`` in either direction, nulls last, ties kept in ``tie`` order.

    Text compares in Unicode collation order (case and accents secondary); numbers and
    booleans compare by value.  Meant for report-sized tables: the numbering is a window
    over the whole input.
    """
    field = df.schema[key].dataType.simpleString()
    value: Column = F.col(key)
    if field == "string":
        value = F.collate(value, "UNICODE")
    order = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    w = Window.orderBy(order, F.col(tie).asc())
    return df.select(F.row_number().over(w).cast("long").alias(position), *df.columns).orderBy(position)


def money_text(c: Column | str) -> Column:
    """A number's shortest decimal form rounded half up to two decimals, as text."""
    c = F.col(c) if isinstance(c, str) else c
    exact = F.round(c.try_cast("decimal(38,18)"), 2).cast("decimal(38,2)").cast("string")
    return F.when(c.isNotNull(), F.coalesce(exact, F.format_string("%.2f", c)))


def display_top_customers(top: DataFrame) -> DataFrame:
    """Top customers as display text: money with two decimals, Yes/No churn, '' for null."""
    return top.select(
        "rank",
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(F.col("region"), F.lit("")).alias("region"),
        money_text("total_spend").alias("total_spend"),
        F.when(F.col("churned"), F.lit("Yes")).otherwise(F.lit("No")).alias("churned"),
    ).orderBy("rank")


def display_regions(regions: DataFrame) -> DataFrame:
    """Regional analysis as display text: counts as plain digits, money with two decimals, 0 for
    null."""
    counts = [F.coalesce(F.col(c).cast("string"), F.lit("0")).alias(c) for c in ("num_customers", "num_orders")]
    money = [F.coalesce(money_text(c), F.lit("0.00")).alias(c) for c in ("total_revenue", "avg_revenue_per_customer")]
    return regions.select("region", *counts, *money)


def chart_series(monthly: DataFrame, categories: DataFrame) -> DataFrame:
    """(series, position, label, value) for the month and category revenue charts."""

    def series(df: DataFrame, name: str, label: str) -> DataFrame:
        w = Window.orderBy(label)
        return df.select(
            F.lit(name).alias("series"),
            F.row_number().over(w).cast("long").alias("position"),
            F.col(label).alias("label"),
            F.col("total_revenue").alias("value"),
        )

    return series(monthly, "monthly", "order_year_month").unionByName(series(categories, "category", "category"))
