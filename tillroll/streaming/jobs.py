"""Streaming jobs over landing lines.

All run with ``availableNow`` triggers by default (process what has landed, then stop),
which suits scheduled runs; pass another trigger for a continuously running query.
Order lines are de-duplicated on ``(source_file, line_number)``.  The state remembers every
key, because files may land in any order and a line must never be taken for late; it is
spread over the cluster, and the RocksDB state store keeps it on disk.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import SIGNUP_DATE_LAYOUTS, parse_date_first_fit, parse_order_date, utc_date, year_month
from tillroll.functions.numbers import parse_amount
from tillroll.functions.status import is_known_status, normalize_status
from tillroll.operators.cleaning import CLEAN_ORDER_COLUMNS, LOAD_ORDER, normalize_customers
from tillroll.operators.prefix import prefix_before
from tillroll.sources.tables import TableStore

LINE_KEY = ["source_file", "line_number"]


def _run(writer, checkpoint: str, trigger: dict | None = None) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()


def _batch_committer(store: TableStore, build: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """foreachBatch function committing ``build(batch, id)`` once per batch id."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id:012d}"
        if store.has_tag(tag):
            return
        store.commit(build(batch, batch_id), tag=tag)

    return commit


def once_per_line(lines: DataFrame) -> DataFrame:
    """Each (source_file, line_number) once, however often and however late it was delivered."""
    return lines.dropDuplicates(LINE_KEY)


def clean_line(lines: DataFrame) -> DataFrame:
    """Per-line order cleaning without amount filling; keyless lines dropped."""
    d = parse_order_date("order_date")
    return lines.where(F.col("order_id").isNotNull() | F.col("customer_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "product",
        parse_amount("amount").alias("amount"),
        d.alias("order_date"),
        normalize_status("status").alias("status"),
        year_month(d).alias("order_year_month"),
        "source_file",
        "line_number",
        "loaded_at",
    )


def counted_lines(lines: DataFrame) -> DataFrame:
    """Clean lines that count as revenue: completed, with a parsed date and amount."""
    return clean_line(lines).where(
        (F.col("status") == "completed") & F.col("order_date").isNotNull() & F.col("amount").isNotNull()
    )


def landing_dedup(spark: SparkSession, lines: DataFrame, root: str, trigger=None) -> DataFrame:
    """Append each distinct line once to a parquet table; returns the table."""
    sink = os.path.join(root, "lines")
    _run(once_per_line(lines).writeStream.format("parquet").option("path", sink), os.path.join(root, "_checkpoint"), trigger)
    return spark.read.parquet(sink)


def clean_orders_sink(spark: SparkSession, lines: DataFrame, root: str, trigger=None) -> DataFrame:
    """Append each distinct line, cleaned without filling, to a parquet table."""
    sink = os.path.join(root, "clean_orders")
    cleaned = clean_line(once_per_line(lines)).select(*CLEAN_ORDER_COLUMNS)
    _run(cleaned.writeStream.format("parquet").option("path", sink), os.path.join(root, "_checkpoint"), trigger)
    return spark.read.parquet(sink)


def monthly_revenue(spark: SparkSession, lines: DataFrame, root: str, trigger=None) -> DataFrame:
    """Monthly revenue of counted lines, kept current in a table replaced per batch."""
    store = TableStore(spark, os.path.join(root, "table"))
    totals = (
        counted_lines(once_per_line(lines))
        .groupBy("order_year_month")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_lines"))
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        _batch_committer(store, lambda batch, _: {"monthly_revenue": batch})
    )
    _run(writer, os.path.join(root, "_checkpoint"), trigger)
    return store.read("monthly_revenue")


def quality_counts(spark: SparkSession, lines: DataFrame, root: str, trigger=None) -> DataFrame:
    """Running quality counts per UTC load day; every arriving row counts."""
    store = TableStore(spark, os.path.join(root, "table"))
    counts = lines.groupBy(utc_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("order_id").isNull(), F.lit(1))).alias("null_order_ids"),
        F.count(F.when(parse_order_date("order_date").isNull(), F.lit(1))).alias("bad_dates"),
        F.count(F.when(parse_amount("amount").isNull(), F.lit(1))).alias("bad_amounts"),
        F.count(F.when(~is_known_status("status"), F.lit(1))).alias("unknown_statuses"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _batch_committer(store, lambda batch, _: {"quality_counts": batch})
    )
    _run(writer, os.path.join(root, "_checkpoint"), trigger)
    return store.read("quality_counts")


def customer_upsert(spark: SparkSession, lines: DataFrame, root: str, trigger=None) -> DataFrame:
    """Current customers: per id the latest loaded line, cleaned line by line (each signup
    date takes its own first fitting layout).  The streaming aggregate emits changed ids;
    each batch commits them as a delta and the table keeps the latest row per id."""
    store = TableStore(spark, os.path.join(root, "table"))
    cleaned = normalize_customers(lines.where(F.col("customer_id").isNotNull())).withColumn(
        "signup_date", parse_date_first_fit("signup_date", SIGNUP_DATE_LAYOUTS)
    )
    values = ["name", "email", "region", "signup_date", "is_valid_email", "loaded_at"]
    load_key = F.struct(*[F.col(c) for c in LOAD_ORDER])
    latest = cleaned.groupBy("customer_id").agg(
        F.max(F.struct(load_key.alias("k"), F.struct(*values).alias("v"))).alias("_latest")
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(
        _batch_committer(store, lambda batch, _: {"changes": batch})
    )
    _run(writer, os.path.join(root, "_checkpoint"), trigger)
    changes = store.read_all("changes")
    if changes is None:
        return spark.createDataFrame([], "customer_id string, name string, email string, region string, signup_date date, is_valid_email boolean, loaded_at timestamp")
    current = changes.groupBy("customer_id").agg(F.max("_latest").alias("_latest"))
    return current.select("customer_id", *[F.col(f"_latest.v.{c}").alias(c) for c in values])


def late_cutoff_revenue(spark: SparkSession, lines: DataFrame, root: str, days: int = 30, trigger=None) -> DataFrame:
    """Daily revenue of counted lines, dropping a line whose order date is more than
    ``days`` before the latest order date of counted lines loaded strictly earlier.

    Batches are taken to arrive in load order.  Each batch keeps the latest order date of each
    of its load times; the latest earlier date of a line is a distributed prefix maximum over
    these and the previous batches' load times, so lines of one load time never count against
    each other, in whichever batches they arrive.
    """
    store = TableStore(spark, os.path.join(root, "table"))

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        counted = counted_lines(batch)
        per_time = counted.groupBy("loaded_at").agg(F.max("order_date").alias("latest"))
        earlier = store.read_all("load_times")
        times = per_time if earlier is None else per_time.unionByName(earlier).groupBy("loaded_at").agg(F.max("latest").alias("latest"))
        before = prefix_before(times, "loaded_at", "latest", "max", "_before").select("loaded_at", "_before")
        decided = counted.join(before, "loaded_at").withColumn("_mark", F.date_sub("_before", days))
        decided = decided.withColumn("_kept", F.col("_mark").isNull() | (F.col("order_date") >= F.col("_mark")))
        daily = decided.groupBy("order_date").agg(
            F.coalesce(F.sum(F.when(F.col("_kept"), F.col("amount"))), F.lit(0.0)).alias("revenue"),
            F.count(F.when(F.col("_kept"), F.lit(1))).alias("kept_lines"),
            F.count(F.when(~F.col("_kept"), F.lit(1))).alias("dropped_lines"),
        )
        return {"daily": daily, "load_times": per_time}

    writer = once_per_line(lines).writeStream.foreachBatch(_batch_committer(store, build))
    _run(writer, os.path.join(root, "_checkpoint"), trigger)
    daily = store.read_all("daily")
    if daily is None:
        return spark.createDataFrame([], "order_date date, revenue double, kept_lines long, dropped_lines long")
    return (
        daily.groupBy("order_date")
        .agg(F.sum("revenue").alias("revenue"), F.sum("kept_lines").alias("kept_lines"), F.sum("dropped_lines").alias("dropped_lines"))
        .where(F.col("kept_lines") > 0)
    )
