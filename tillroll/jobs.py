"""The batch jobs: cleaning, analysis, the end-to-end refresh and report exports.

Every job takes its inputs as DataFrames (or a store to read from) and a store folder to
commit its outputs to; see ``tillroll.sources.tables`` for the commit protocol.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import joins, quality, reports, state
from tillroll.operators.cleaning import clean_customers, clean_orders, parse_signup_dates
from tillroll.session import materialize
from tillroll.sources.delivered import read_delivered_csv
from tillroll.sources.export import CSV_OPTIONS, JSON_OPTIONS, csv_ready, json_records, read_csv_report, replace_exports
from tillroll.sources.landing import CATALOG_COLUMNS, CUSTOMER_COLUMNS, ORDER_COLUMNS
from tillroll.sources.tables import TableStore

CLEAN_TABLES = ("customers_clean", "orders_clean")
REPORTS = ("monthly_revenue", "top_customers", "category_performance", "regional_analysis")
REPORT_ORDER = {
    "monthly_revenue": ["order_year_month"],
    "top_customers": ["rank"],
    "category_performance": ["category"],
    "regional_analysis": ["region"],
}

# Columns of the enriched orders that the four reports read.
_REPORT_COLUMNS = ("order_id", "customer_id", "amount", "order_date", "status", "order_year_month", "name", "region", "category")


def run_cleaning(spark: SparkSession, orders: DataFrame, customers: DataFrame, store_root: str) -> DataFrame:
    """Clean both landing tables, commit ``customers_clean`` and ``orders_clean`` together,
    and return the cleaning report (computed over the committed tables)."""
    store = TableStore(spark, store_root)
    store.commit({"customers_clean": clean_customers(customers), "orders_clean": clean_orders(orders)})
    with_parsed = parse_signup_dates(customers, out="_signup_parsed")
    unparseable = F.col("signup_date").isNotNull() & F.col("_signup_parsed").isNull()
    return quality.cleaning_report(
        with_parsed, store.read("customers_clean"), orders, store.read("orders_clean"), unparseable
    )


def build_reports(enriched: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    return {
        "monthly_revenue": reports.monthly_revenue(enriched),
        "top_customers": reports.top_customers(enriched),
        "category_performance": reports.category_performance(enriched),
        "regional_analysis": reports.regional_analysis(enriched, customers),
    }


def reports_from_clean(orders: DataFrame, customers: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The four reports from clean orders and customers, which are cleaned and joined only once."""
    known = materialize(customers)
    enriched = materialize(joins.enrich_orders(orders, known, catalog).select(*_REPORT_COLUMNS))
    return build_reports(enriched, joins.reread(known))


def run_analysis(
    spark: SparkSession, clean_store_root: str, catalog: DataFrame, report_store_root: str
) -> DataFrame:
    """Read the committed clean tables, enrich the orders, commit the four reports
    together and return the join audit.

    The enriched rows feed four aggregates, so a narrow projection of them is persisted
    for the duration of the job (memory first, spilling to disk; lost blocks are
    recomputed from the committed tables).
    """
    clean = TableStore(spark, clean_store_root)
    orders = clean.read("orders_clean")
    customers = clean.read("customers_clean")
    enriched = joins.enrich_orders(orders, customers, catalog).select(*_REPORT_COLUMNS)
    enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        TableStore(spark, report_store_root).commit(build_reports(enriched, joins.reread(customers)))
    finally:
        enriched.unpersist()
    return joins.join_audit(orders, customers, catalog)


def revenue_refresh(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    clean_store_root: str,
    report_store_root: str,
) -> DataFrame:
    """Cleaning, then analysis once both clean tables are committed; one row per output
    with the number of rows written."""
    run_cleaning(spark, orders, customers, clean_store_root)
    run_analysis(spark, clean_store_root, catalog, report_store_root)
    clean, rep = TableStore(spark, clean_store_root), TableStore(spark, report_store_root)
    counts = [clean.read(n).agg(F.lit(n).alias("output"), F.count(F.lit(1)).alias("rows")) for n in CLEAN_TABLES]
    counts += [rep.read(n).agg(F.lit(n).alias("output"), F.count(F.lit(1)).alias("rows")) for n in REPORTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_reports_csv(spark: SparkSession, report_frames: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as a headered CSV folder in ``folder`` (one file, rows in report order),
    replacing the earlier one, and return ``(report, rows)`` counted from the written files."""
    ready = {n: csv_ready(df.orderBy(*REPORT_ORDER[n])).coalesce(1) for n, df in report_frames.items()}
    replace_exports(spark, folder, ready, "csv", CSV_OPTIONS)
    counts = [
        read_csv_report(spark, f"{folder}/{n}", df.schema).agg(F.lit(n).alias("report"), F.count(F.lit(1)).alias("rows"))
        for n, df in report_frames.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def export_reports_json(spark: SparkSession, report_frames: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as a folder of JSON records in ``folder`` (nulls kept), replacing the
    earlier one, and return ``(report, position, record)`` in report order."""
    ready = {n: df.orderBy(*REPORT_ORDER[n]).coalesce(1) for n, df in report_frames.items()}
    replace_exports(spark, folder, ready, "json", JSON_OPTIONS)
    records = []
    for n, df in report_frames.items():
        back = spark.read.schema(df.schema).json(f"{folder}/{n}")
        records.append(json_records(back, REPORT_ORDER[n]).select(F.lit(n).alias("report"), "position", "record"))
    return reduce(DataFrame.unionByName, records)


# Per report: the column that labels its rows, and its figures.
REPORT_FIGURES = {
    "monthly_revenue": ("order_year_month", ["total_revenue"]),
    "top_customers": ("customer_id", ["total_spend", "churned"]),
    "category_performance": ("category", ["total_revenue", "average_order_value", "num_orders"]),
    "regional_analysis": ("region", ["num_customers", "num_orders", "total_revenue", "avg_revenue_per_customer"]),
}


def report_figures(report: str, df: DataFrame) -> DataFrame:
    """``(report, label, measure, value)``: every figure of a report in a row of its own."""
    label, measures = REPORT_FIGURES[report]
    figures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    return df.select(F.lit(report).alias("report"), F.col(label).alias("label"), figures.alias("figure")).select("report", "label", "figure.*")


def report_restatement(orders: DataFrame, customers: DataFrame, catalog: DataFrame, closed_at: str) -> DataFrame:
    """``(report, label, measure, closed_value, current_value)``: every figure of the reports as it
    was from the lines loaded before ``closed_at``, and as it is from all lines.

    Medians, customer rows and the churn anchor come from each state's own lines.  A figure that
    one state lacks is null there.
    """

    def figures(before: Column, value: str) -> DataFrame:
        built = reports_from_clean(clean_orders(orders.where(before)), clean_customers(customers.where(before)), catalog)
        rows = reduce(DataFrame.unionByName, [report_figures(n, df) for n, df in built.items()])
        return rows.withColumnRenamed("value", value)

    closed = figures(F.col("loaded_at") < F.lit(closed_at).cast("timestamp"), "closed_value")
    return closed.join(figures(F.lit(True), "current_value"), ["report", "label", "measure"], "full")


def csv_to_reports(
    spark: SparkSession, orders: Sequence[str], customers: Sequence[str], products: Sequence[str], folder: str
) -> DataFrame:
    """The whole run from raw CSV files to reports.

    ``orders``, ``customers`` and ``products`` are paths of headered CSV files or folders of them.
    Writes ``customers_clean``, ``orders_clean`` and the four reports as headered CSV to their own
    folders in ``folder``, replacing earlier ones, and returns the reports' figures as read back.
    A missing file and a zero-byte file each raise their own error before anything is written.
    """
    order_lines = read_delivered_csv(spark, orders, ORDER_COLUMNS).drop("extra_columns")
    customer_lines = read_delivered_csv(spark, customers, CUSTOMER_COLUMNS).drop("extra_columns")
    raw_catalog = read_delivered_csv(spark, products, CATALOG_COLUMNS)
    number, price = F.col("product_id").try_cast("long"), F.col("unit_price").try_cast("double")
    catalog = raw_catalog.select(number.alias("product_id"), "product_name", "category", price.alias("unit_price"))

    clean = {"customers_clean": clean_customers(customer_lines), "orders_clean": clean_orders(order_lines)}
    replace_exports(spark, folder, {n: csv_ready(df) for n, df in clean.items()}, "csv", CSV_OPTIONS)
    known, bought = (read_csv_report(spark, f"{folder}/{n}", df.schema) for n, df in clean.items())
    enriched = joins.enrich_orders(bought, known, catalog, match_null_products=True).select(*_REPORT_COLUMNS)
    enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        built = build_reports(enriched, joins.reread(known))
        export_reports_csv(spark, built, folder)
    finally:
        enriched.unpersist()
    back = [report_figures(n, read_csv_report(spark, f"{folder}/{n}", df.schema)) for n, df in built.items()]
    return reduce(DataFrame.unionByName, back)


# ---------------------------------------------------------------------------------------
# State tables kept in a store
# ---------------------------------------------------------------------------------------


def merge_order_state(spark: SparkSession, lines: DataFrame, store_root: str) -> DataFrame:
    """Merge order lines into the current-orders table of ``store_root``; lines merged
    before change nothing.  Returns the table after the merge."""
    store = TableStore(spark, store_root)
    current = store.read("current") if store.current() else None
    found = state.new_order_lines(lines, store.read_all("merged_lines"))
    if found:
        new, keys = found
        store.commit({"current": state.merge_current_orders(current, new), "merged_lines": keys})
    return store.read("current").select(*state.CURRENT_ORDER_COLUMNS)


def update_customer_history(spark: SparkSession, lines: DataFrame, store_root: str) -> DataFrame:
    """Merge customer lines not merged before into the history table of ``store_root``.
    Lines may arrive in any order.  Returns the history after the merge."""
    store = TableStore(spark, store_root)
    new = state.contact_lines(lines)
    if store.current() is None:
        history = state.customer_history(lines)
    else:
        merged = store.read_all("contact_lines")
        new = new.join(merged, list(state.LINE_KEY), "left_anti")
        history = state.merge_customer_history(store.read("history"), merged, new)
    store.commit({"history": history.select(*state.HISTORY_COLUMNS), "contact_lines": new})
    return store.read("history")


def clean_checked_orders(spark: SparkSession, orders: DataFrame, store_root: str) -> DataFrame:
    """Commit order lines that fail a check to the table ``quarantine``, with the reasons, and
    the cleaned other lines to ``orders_clean``.  Returns the quarantined lines.

    Every line is in one of the two tables, as often as it was delivered.
    """
    store = TableStore(spark, store_root)
    failed, passed = quality.split_order_lines(orders)
    store.commit({"quarantine": failed, "orders_clean": clean_orders(passed)})
    return store.read("quarantine")


def incremental_clean_orders(spark: SparkSession, lines: DataFrame, store_root: str) -> DataFrame:
    """Clean only landing files not processed by an earlier committed run, then return the
    clean orders of every processed line, amounts filled from medians over all of them.

    Each run commits the parsed rows, amount histogram and file names of its new files as
    one version; the filled table is derived on read, so a new line can move earlier
    fills without rewriting earlier rows.  A stopped run commits nothing.
    """
    store = TableStore(spark, store_root)
    batch = state.new_files(lines, store.read_all("files"))
    rows, hist, files = state.clean_batch(batch)
    store.commit({"rows": rows, "hist": hist, "files": files})
    return state.fill_from_histograms(store.read_all("rows"), store.read_all("hist"))
