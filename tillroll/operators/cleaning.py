"""Cleaning of the order and customer landing tables.

``clean_orders``: date and amount parsing, median filling of missing amounts, status
mapping and the order month; every kept row stays (no deduplication).
``clean_customers``: text normalisation, email validity, signup dates with one inferred
layout and one row per customer id.

Both take landing rows whose null tokens are already nulls (see ``tillroll.sources``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    SIGNUP_DATE_LAYOUTS,
    first_fitting_layout,
    parse_date_first_fit,
    parse_date_with_layout,
    parse_order_date,
    year_month,
)
from tillroll.functions.numbers import parse_amount
from tillroll.functions.status import DEFAULT_STATUS, STATUS_SPELLINGS, normalize_status
from tillroll.functions.text import default_region, email_is_valid, is_blank, normalize_email, strip_text
from tillroll.operators.medians import median_from_histogram, value_histogram
from tillroll.session import materialize

# Load order of landing lines: when they were loaded, then file, then line.
LOAD_ORDER = ("loaded_at", "source_file", "line_number")

#: Most bytes of product medians that are sent to every task.
MOST_SENT_BYTES = 64 << 20

CLEAN_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product",
    "amount",
    "order_date",
    "status",
    "order_year_month",
    "source_file",
    "line_number",
    "loaded_at",
)

CLEAN_CUSTOMER_COLUMNS = (
    "customer_id",
    "name",
    "email",
    "region",
    "signup_date",
    "is_valid_email",
    "source_file",
    "line_number",
    "loaded_at",
)


def _ordered(df: DataFrame, first: Sequence[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in first]
    return df.select(*[c for c in first if c in df.columns], *rest)


# ---------------------------------------------------------------------------------------
# Orders
# ---------------------------------------------------------------------------------------


def drop_keyless_orders(df: DataFrame, keys: Sequence[str] = ("order_id", "customer_id")) -> DataFrame:
    """Drop rows whose keys are all null; a blank key is not null."""
    present = [k for k in keys if k in df.columns]
    if len(present) < len(keys):
        return df
    return df.dropna(how="all", subset=list(keys))


def parsed_orders(df: DataFrame) -> DataFrame:
    """Kept order rows with ``order_date`` and ``amount`` parsed, before any filling."""
    out = df.withColumn("order_date", parse_order_date("order_date"))
    out = drop_keyless_orders(out)
    if "amount" in out.columns:
        out = out.withColumn("amount", parse_amount(F.col("amount").cast("string")))
    return out


def amount_fills(parsed: DataFrame, value: str = "amount", product: str = "product"):
    """Exact medians used to fill missing amounts.

    Returns ``(per_product, global_row)``: per product text ``(product, median_amount,
    known_amounts)`` and a one-row frame ``(median_amount, known_amounts)``.  Both come from
    one histogram of (product, amount), so the order rows are aggregated once.
    """
    # The histogram (one row per product and amount) is written to the checkpoint folder
    # once: the per-product and global medians both read it, so the order rows are
    # scanned twice in all (here, and when the fills are joined back).
    hist = materialize(value_histogram(parsed, value, [product]))
    per_product = (
        median_from_histogram(hist, value, [product], "median_amount")
        .where(F.col(product).isNotNull())
        .withColumnRenamed("known", "known_amounts")
    )
    overall = hist.groupBy(value).agg(F.sum("_n").alias("_n"))
    global_med = median_from_histogram(overall, value, (), "median_amount").withColumnRenamed(
        "known", "known_amounts"
    )
    spark = parsed.sparkSession
    empty = spark.range(1).select(
        F.lit(None).cast("double").alias("median_amount"), F.lit(0).cast("long").alias("known_amounts")
    )
    global_row = global_med.unionByName(empty).agg(
        F.max("median_amount").alias("median_amount"), F.max("known_amounts").alias("known_amounts")
    )
    return per_product, global_row


def fill_amounts(
    parsed: DataFrame, per_product: DataFrame, global_median: Column, product: str = "product"
) -> DataFrame:
    """Fill null amounts with the product's median, then with ``global_median``.

    The medians have one row per product, so the left join repeats no order.  While they are
    small, every task gets them all and no order moves.  Otherwise rows are dealt by product only
    if they lack an amount; the others are spread evenly and match nothing.
    """
    med = materialize(per_product.select(F.col(product).alias("_fill_product"), F.lit(0).cast("long").alias("_fill_spread"), F.col("median_amount").alias("_fill")))
    size = med.agg(F.sum(F.octet_length("_fill_product") + 64)).first()[0] or 0
    missing = F.col("amount").isNull()
    if size <= MOST_SENT_BYTES:
        rows, med, keys = parsed, F.broadcast(med), missing & (F.col(product) == F.col("_fill_product"))
    else:
        spread = F.when(missing, F.lit(0)).otherwise(F.xxhash64(*parsed.columns).bitwiseOR(F.lit(1)))
        rows = parsed.withColumn("_spread", spread).withColumn("_wanted", F.when(missing, F.col(product)).otherwise(F.lit("")))
        keys = (F.col("_wanted") == F.col("_fill_product")) & (F.col("_spread") == F.col("_fill_spread"))
    filled = F.coalesce("amount", "_fill", global_median).alias("amount")
    return rows.join(med, keys, "left").select(*[filled if c == "amount" else F.col(c) for c in parsed.columns])


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Treat values made only of white space as missing in ``columns``."""
    present = [c for c in columns if c in df.columns]
    return df.select(
        *[F.when(~is_blank(c), F.col(c)).alias(c) if c in present else F.col(c) for c in df.columns]
    )


def drop_header_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose every data column holds exactly its own name."""
    present = [c for c in columns if c in df.columns]
    cond = F.lit(True)
    for c in present:
        cond = cond & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    return df.where(~cond)


ORDER_DATA_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date", "status")
CUSTOMER_DATA_COLUMNS = ("customer_id", "name", "email", "region", "signup_date")


def clean_orders(
    orders: DataFrame,
    spellings: Mapping[str, str] = STATUS_SPELLINGS,
    default_status: str = DEFAULT_STATUS,
    blank_as_null: bool = False,
    drop_repeated_header: bool = False,
    fill: bool = True,
) -> DataFrame:
    """Clean order lines.

    Dates: first of yyyy-M-d, d/M/yyyy, M-d-yyyy that fits, else null.  Keyless rows
    (order_id and customer_id both null) are dropped.  Amounts: finite numbers, else
    null; a null amount takes its product's exact median over all kept rows, then the
    median of all known amounts.  Status: mapped spelling or ``default_status``.

    Options: ``blank_as_null`` treats white-space-only values as missing (so a blank
    customer id no longer keeps a keyless order); ``drop_repeated_header`` drops header
    lines repeated inside files instead of keeping them as data; ``fill=False`` leaves
    missing amounts null, which saves two passes where amounts are not used.
    """
    if blank_as_null:
        orders = blank_to_null(orders, ORDER_DATA_COLUMNS)
    if drop_repeated_header:
        orders = drop_header_lines(orders, ORDER_DATA_COLUMNS)
    out = parsed_orders(orders)
    if fill and "amount" in out.columns:
        per_product, global_row = amount_fills(out)
        out = fill_amounts(out, per_product, global_row.select("median_amount").scalar())
    if "status" in out.columns:
        out = out.withColumn("status", normalize_status("status", spellings, default_status))
    out = out.withColumn("order_year_month", year_month("order_date"))
    return _ordered(out, CLEAN_ORDER_COLUMNS)


# ---------------------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------------------


def inferred_signup_layout(df: DataFrame, date_col: str = "signup_date", layouts=SIGNUP_DATE_LAYOUTS) -> Column:
    """Scalar column: the layout index of the first non-null date in load order.

    Null when that first value fits no layout.  One global aggregate (``min_by``) finds the
    value; only that one value is tried against the layouts.
    """
    order_key = F.struct(*[F.col(c) for c in LOAD_ORDER if c in df.columns])
    first = df.where(F.col(date_col).isNotNull()).agg(
        F.min_by(date_col, order_key).alias(date_col)
    )
    return first.select(first_fitting_layout(date_col, layouts).alias("layout")).scalar()


def parse_signup_dates(
    df: DataFrame,
    date_col: str = "signup_date",
    layouts=SIGNUP_DATE_LAYOUTS,
    out: str | None = None,
    per_row: bool = False,
) -> DataFrame:
    """Parse signup dates with the layout inferred from the first value in load order.

    Values that do not fit the inferred layout become null.  If the first value fits no
    layout, each value takes its own first fitting layout; ``per_row`` always does that.
    """
    if per_row:
        return df.withColumn(out or date_col, parse_date_first_fit(date_col, layouts))
    # The layout is a scalar subquery; as its own column it is computed once, not once
    # per layout branch.
    with_layout = df.withColumn("_layout", inferred_signup_layout(df, date_col, layouts))
    layout = F.col("_layout")
    parsed = F.when(layout.isNull(), parse_date_first_fit(date_col, layouts)).otherwise(
        parse_date_with_layout(date_col, layout, layouts)
    )
    return with_layout.withColumn(out or date_col, parsed).drop("_layout")


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[Column], rank_col: str = "_rank"
) -> DataFrame:
    """Keep the first row per ``key`` under ``order`` (null keys form one group).

    ``row_number() == 1`` lets Spark limit each group before and after the shuffle
    (WindowGroupLimit), so a hot key does not ship all its rows.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def normalize_customers(df: DataFrame, require_dot: bool = False) -> DataFrame:
    """Strip name and region, default region, normalise email and flag its validity."""
    out = df
    if "name" in out.columns:
        out = out.withColumn("name", strip_text("name"))
    if "region" in out.columns:
        out = out.withColumn("region", default_region("region"))
    if "email" in out.columns:
        out = out.withColumn("email", normalize_email("email"))
        out = out.withColumn("is_valid_email", email_is_valid("email", require_dot))
    else:
        out = out.withColumn("is_valid_email", F.lit(False))
    return out


def clean_customers(
    customers: DataFrame,
    require_dot: bool = False,
    blank_as_null: bool = False,
    drop_repeated_header: bool = False,
    signup_per_row: bool = False,
    prefer_dated: bool = False,
) -> DataFrame:
    """Clean customer lines and keep one row per customer id.

    The winner per id is the latest signup date, a null date counting as latest, ties to
    the later line in load order.

    Options: ``require_dot`` also asks a valid email for a dot; ``blank_as_null`` treats
    white-space-only values as missing (a blank region then becomes 'Unknown');
    ``drop_repeated_header`` drops repeated header lines; ``signup_per_row`` parses each
    signup date with its own first fitting layout; ``prefer_dated`` lets a parsed date
    win over a missing one.
    """
    if blank_as_null:
        customers = blank_to_null(customers, CUSTOMER_DATA_COLUMNS)
    if drop_repeated_header:
        customers = drop_header_lines(customers, CUSTOMER_DATA_COLUMNS)
    out = normalize_customers(customers, require_dot)
    if "signup_date" in out.columns:
        out = parse_signup_dates(out, per_row=signup_per_row)
    if "customer_id" in out.columns:
        order = []
        if "signup_date" in out.columns:
            date = F.col("signup_date")
            order.append(date.desc_nulls_last() if prefer_dated else date.desc_nulls_first())
        order += [F.col(c).desc() for c in LOAD_ORDER if c in out.columns]
        if not any(c in out.columns for c in LOAD_ORDER):
            # No load columns: scan order (taken before any shuffle) stands for file order.
            out = out.withColumn("_scan_seq", F.monotonically_increasing_id())
            order.append(F.col("_scan_seq").desc())
        out = latest_per_key(out, "customer_id", order).drop("_scan_seq")
    return _ordered(out, CLEAN_CUSTOMER_COLUMNS)
