"""Data-quality measurements of the landing tables and of the cleaning.

Each function is one grouped aggregate (or a filter) over landing rows; none of them
collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.dates import date_shape, parse_order_date, utc_date
from tillroll.functions.numbers import parse_amount
from tillroll.functions.status import is_known_status, normalize_status
from tillroll.functions.text import NULL_TOKENS, default_region, is_blank, normalize_email, strip_text
from tillroll.sources.landing import ORDER_COLUMNS


def _long_count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _explode_rows(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row frame of many measures into one row per struct."""
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def is_header_line(columns: Sequence[str]) -> Column:
    """True when every data column holds exactly its own name (null when a column is
    null, which filters and counts treat as false).  Plain equalities, so a filter on it
    reaches the parquet scan."""
    cond = None
    for c in columns:
        test = F.col(c) == F.lit(c)
        cond = test if cond is None else cond & test
    return cond


# ---------------------------------------------------------------------------------------
# Cleaning report
# ---------------------------------------------------------------------------------------


def _data_columns(df: DataFrame) -> list[str]:
    """Columns reported on; helper columns starting with '_' are skipped."""
    return [c for c in df.columns if not c.startswith("_")]


def _null_counts(df: DataFrame, prefix: str) -> list[Column]:
    return [_long_count(F.col(c).isNull()).alias(f"{prefix}{i}") for i, c in enumerate(_data_columns(df))]


def _metric(table: str, metric: str, column: str | None, value: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table"),
        F.lit(metric).alias("metric"),
        F.lit(column).cast("string").alias("column"),
        value.cast("long").alias("value"),
    )


def table_report(
    table: str, before: DataFrame, after: DataFrame, dedup: bool, unparseable: Column | None = None
) -> DataFrame:
    """Rows ``(table, metric, column, value)`` for one cleaning.

    One aggregate over the input and one over the cleaned rows; ``duplicates_removed``
    reads the cleaned row count as a scalar subquery.
    """
    b_aggs = [F.count(F.lit(1)).alias("rows_before")] + _null_counts(before, "b")
    if unparseable is not None:
        b_aggs.append(_long_count(unparseable).alias("unparseable_dates"))
    b = before.agg(*b_aggs)
    a = after.agg(F.count(F.lit(1)).alias("rows_after"), *_null_counts(after, "a"))
    rows_after = a.select("rows_after").scalar()
    b_rows = [
        _metric(table, "rows_before", None, F.col("rows_before")),
        _metric(table, "duplicates_removed", None, F.col("rows_before") - rows_after if dedup else F.lit(0)),
    ]
    if unparseable is not None:
        b_rows.append(_metric(table, "unparseable_dates", None, F.col("unparseable_dates")))
    b_rows += [_metric(table, "nulls_before", c, F.col(f"b{i}")) for i, c in enumerate(_data_columns(before))]
    a_rows = [_metric(table, "rows_after", None, F.col("rows_after"))]
    a_rows += [_metric(table, "nulls_after", c, F.col(f"a{i}")) for i, c in enumerate(_data_columns(after))]
    return _explode_rows(b, b_rows).unionByName(_explode_rows(a, a_rows))


def cleaning_report(
    raw_customers: DataFrame,
    clean_customers: DataFrame,
    raw_orders: DataFrame,
    clean_orders: DataFrame,
    unparseable_signups: Column,
) -> DataFrame:
    """Both tables' reports; ``unparseable_signups`` flags raw customer rows whose signup
    date is present but does not parse under the inferred layout."""
    return table_report("customers", raw_customers, clean_customers, True, unparseable_signups).unionByName(
        table_report("orders", raw_orders, clean_orders, False)
    )


# ---------------------------------------------------------------------------------------
# Landing audits
# ---------------------------------------------------------------------------------------


def status_spelling_audit(orders: DataFrame) -> DataFrame:
    """Per raw status text (null included): rows, mapped status, known spelling."""
    return orders.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_status",
        "rows",
        normalize_status("raw_status").alias("mapped"),
        is_known_status("raw_status").alias("known"),
    )


def region_spelling_audit(customers: DataFrame) -> DataFrame:
    """Per raw region text (null included): rows and the cleaned region."""
    return customers.groupBy(F.col("region").alias("raw_region")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_region", "rows", default_region("raw_region").alias("cleaned")
    )


def unparseable_dates(
    customers: DataFrame, parsed_signup: Column, orders: DataFrame
) -> DataFrame:
    """Per (table_name, source_file): present date values and those that do not parse."""

    def per_file(df: DataFrame, name: str, raw: str, parsed: Column) -> DataFrame:
        return df.groupBy("source_file").agg(
            F.count(raw).alias("present"),
            _long_count(F.col(raw).isNotNull() & parsed.isNull()).alias("unparseable"),
        ).select(F.lit(name).alias("table_name"), "source_file", "present", "unparseable")

    return per_file(customers, "customers", "signup_date", parsed_signup).unionByName(
        per_file(orders, "orders", "order_date", parse_order_date("order_date"))
    )


def null_profile(raw: DataFrame, table_name: str, token_columns: Sequence[str]) -> DataFrame:
    """Per column of a landing table as stored: rows, nulls, null tokens and blank values.

    A blank is a non-null value of one or more white-space characters that is not itself
    a null token.  Non-text columns have no tokens or blanks.
    """
    tokens = list(NULL_TOKENS)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    structs = []
    for i, f in enumerate(raw.schema.fields):
        c = F.col(f.name)
        aggs.append(_long_count(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            tok = c.isin(tokens) if f.name in token_columns else F.lit(False)
            aggs.append(_long_count(tok).alias(f"t{i}"))
            aggs.append(_long_count(~tok & (F.length(c) > 0) & is_blank(c)).alias(f"b{i}"))
            t, b = F.col(f"t{i}"), F.col(f"b{i}")
        else:
            t, b = F.lit(0), F.lit(0)
        structs.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").cast("long").alias("nulls"),
                t.cast("long").alias("token_nulls"),
                b.cast("long").alias("blanks"),
            )
        )
    return _explode_rows(raw.agg(*aggs), structs)


def header_lines(raw: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows whose every data column holds exactly its own name."""
    return raw.where(is_header_line(columns)).select(
        F.lit(table_name).alias("table_name"), "source_file", "line_number"
    )


def file_quality_summary(orders: DataFrame) -> DataFrame:
    """Per order file: rows, first load, date and amount failures, headers, double loads.

    ``twice_loaded`` is rows minus distinct line numbers: lines are first reduced per
    (file, line) with a map-side combined aggregate, so a huge file never ships its rows.
    """
    per_line = orders.groupBy("source_file", "line_number").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("loaded_at").alias("_first"),
        _long_count(F.col("order_date").isNotNull() & parse_order_date("order_date").isNull()).alias("_bad_dates"),
        _long_count(F.col("amount").isNull()).alias("_null_amounts"),
        _long_count(F.col("amount").isNotNull() & parse_amount("amount").isNull()).alias("_bad_amounts"),
        _long_count(is_header_line(ORDER_COLUMNS)).alias("_headers"),
    )
    return per_line.groupBy("source_file").agg(
        F.sum("_rows").alias("rows"),
        F.min("_first").alias("first_loaded"),
        F.sum("_bad_dates").alias("bad_dates"),
        F.sum("_null_amounts").alias("null_amounts"),
        F.sum("_bad_amounts").alias("bad_amounts"),
        F.sum("_headers").alias("header_lines"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("twice_loaded"),
    )


def landing_freshness(raw: DataFrame, table_name: str, retry_suffix: str = "_retry.csv") -> DataFrame:
    """One row: rows, files, re-delivered files, first and last load time."""
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")
    )
    return per_file.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count("source_file").alias("files"),
        _long_count(F.col("source_file").endswith(retry_suffix)).alias("retry_files"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )


def late_arrivals(orders: DataFrame, late_days: int = 7) -> DataFrame:
    """Per UTC load month: parsed rows, rows loaded more than ``late_days`` after the order."""
    d = parse_order_date("order_date")
    loaded_day = utc_date("loaded_at")
    parsed = orders.select(
        F.date_format(loaded_day, "yyyy-MM").alias("load_month"),
        F.datediff(loaded_day, d).alias("lag_days"),
    ).where(F.col("lag_days").isNotNull())
    return parsed.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("parsed_rows"),
        _long_count(F.col("lag_days") > late_days).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    ).withColumn("late_share", F.col("late_rows") / F.col("parsed_rows"))


def date_layout_profile(raw: DataFrame, table_name: str, column: str) -> DataFrame:
    """Per shape of the date text (digits as '9'): rows and the smallest example."""
    return raw.groupBy(date_shape(column).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(column).alias("example")
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "shape", "rows", "example")


QUARANTINE_CHECKS = (
    "missing_order_id",
    "missing_customer",
    "missing_product",
    "bad_amount",
    "bad_date",
    "unknown_status",
    "header_line",
)


def _order_tests() -> dict[str, Column]:
    """Per check whether a line fails it; never null."""
    return {
        "missing_order_id": F.col("order_id").isNull(),
        "missing_customer": F.col("customer_id").isNull() | is_blank("customer_id"),
        "missing_product": F.col("product").isNull(),
        "bad_amount": parse_amount("amount").isNull(),
        "bad_date": parse_order_date("order_date").isNull(),
        "unknown_status": ~is_known_status("status"),
        "header_line": F.coalesce(is_header_line(ORDER_COLUMNS), F.lit(False)),
    }


def order_checks(orders: DataFrame) -> DataFrame:
    """Order lines with ``reasons``: the names of the failed checks, in check order."""
    tests = _order_tests()
    reasons = F.array_compact(F.array(*[F.when(tests[n], F.lit(n)) for n in QUARANTINE_CHECKS]))
    return orders.withColumn("reasons", reasons)


def split_order_lines(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quarantined, passed)``: lines failing any check, with ``reasons``, and the rest.

    Reasons are only listed for lines that fail, as making lists costs more than the checks.
    """
    fails = reduce(Column.__or__, _order_tests().values())
    return order_checks(orders.where(fails)), orders.where(~fails)


def duplicate_customer_report(customers: DataFrame) -> DataFrame:
    """Customer ids delivered more than once and how far their copies disagree."""
    keyed = customers.where(F.col("customer_id").isNotNull())
    return (
        keyed.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("name", "email", "region", "signup_date")).alias("distinct_versions"),
            F.count_distinct(normalize_email("email")).alias("distinct_emails"),
            F.count_distinct(strip_text("region")).alias("distinct_regions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("rows") >= 2)
    )


def catalog_duplicate_names(catalog: DataFrame, orders: DataFrame) -> DataFrame:
    """Catalog names listed twice or more, their ids and the order rows they multiply."""
    dups = (
        catalog.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("catalog_rows"), F.array_sort(F.collect_list("product_id")).alias("product_ids"))
        .where(F.col("catalog_rows") >= 2)
    )
    touched = (
        orders.join(dups.select(F.col("product_name").alias("product")), "product", "left_semi")
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    return dups.join(touched, dups["product_name"] == touched["product"], "left").select(
        "product_name", "catalog_rows", "product_ids", F.coalesce(F.col("order_rows"), F.lit(0)).alias("order_rows")
    )




def file_redelivery_diff(orders: DataFrame, retry_suffix: str = "_retry.csv", suffix: str = ".csv") -> DataFrame:
    """Per re-delivered file: its distinct lines, how many match a line of the first
    delivery (same line number), how many of those are identical in every data column,
    how many changed, and how many have no line in the first delivery."""
    lines = orders.dropDuplicates(["source_file", "line_number"])
    retry = lines.where(F.col("source_file").endswith(retry_suffix)).withColumn(
        "_first_file", F.concat(F.expr(f"left(source_file, length(source_file) - {len(retry_suffix)})"), F.lit(suffix))
    )
    first = lines.select(
        F.col("source_file").alias("_first_file"),
        "line_number",
        *[F.col(c).alias(f"_f_{c}") for c in ORDER_COLUMNS],
        F.lit(True).alias("_found"),
    )
    joined = retry.join(first, ["_first_file", "line_number"], "left")
    same = F.lit(True)
    for c in ORDER_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("retry_lines"),
        F.count("_found").alias("matched_lines"),
        F.count(F.when(F.col("_found") & same, F.lit(1))).alias("identical_lines"),
        F.count(F.when(F.col("_found") & ~same, F.lit(1))).alias("changed_lines"),
        F.count(F.when(F.col("_found").isNull(), F.lit(1))).alias("new_lines"),
    )
