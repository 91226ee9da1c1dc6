"""State tables kept current from landing lines: current orders, customer history,
identity clusters and the incremental clean orders table.

Merges only read what is new: lines already merged are recognised by their
``(source_file, line_number)`` key (copies of a line share it), and landing files already
cleaned by their name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_order_date, year_month
from tillroll.functions.numbers import parse_amount
from tillroll.functions.status import normalize_status
from tillroll.functions.text import normalize_email, strip_text
from tillroll.operators.cleaning import LOAD_ORDER, CLEAN_ORDER_COLUMNS, drop_keyless_orders, fill_amounts
from tillroll.operators.components import connected_components
from tillroll.operators.medians import median_from_histogram
from tillroll.session import materialize

LINE_KEY = ("source_file", "line_number")


def _load_key() -> Column:
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


# ---------------------------------------------------------------------------------------
# Current orders
# ---------------------------------------------------------------------------------------

CURRENT_ORDER_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date", "status", "loaded_at", "versions")


#: Most new lines whose keys are sent to every task.
MOST_SENT_LINES = 200_000


def new_order_lines(lines: DataFrame, merged_lines: DataFrame | None) -> tuple[DataFrame, DataFrame] | None:
    """``(new, keys)``: the lines with an order id that were not merged before and their keys, or
    None where there are none.

    ``merged_lines`` holds the keys of every line merged so far.  Keys alone are compared, so that
    lines merged before are never moved whole.
    """
    lines = lines.where(F.col("order_id").isNotNull())
    if merged_lines is None:
        return lines, lines.select(*LINE_KEY)
    other = ("_file", "_line")
    same = [F.col(k).eqNullSafe(F.col(o)) for k, o in zip(LINE_KEY, other)]
    # Small files may hold the keys of very many lines, so they are not sent to every task.
    merged = merged_lines.select(*LINE_KEY).toDF(*other).hint("merge")
    keys = materialize(lines.select(*LINE_KEY).join(merged, same, "left_anti"))
    found = keys.count()
    if not found:
        return None
    wanted = keys.toDF(*other)
    return lines.join(F.broadcast(wanted) if found <= MOST_SENT_LINES else wanted, same, "left_semi"), keys


def merge_current_orders(current: DataFrame | None, new: DataFrame) -> DataFrame:
    """The current-orders state after merging the lines ``new``, none of which was merged before.

    ``current`` holds one row per order id with its latest line's values, that line's
    key and ``versions``.  Lines are parsed first and move once, with the state's rows.
    """
    rows = new.select(
        "order_id",
        "customer_id",
        "product",
        parse_amount("amount").alias("amount"),
        parse_order_date("order_date").alias("order_date"),
        normalize_status("status").alias("status"),
        "loaded_at",
        F.lit(1).cast("long").alias("versions"),
        *LINE_KEY,
    )
    if current is not None:
        rows = current.unionByName(rows)
    latest_first = Window.partitionBy("order_id").orderBy(_load_key().desc())
    whole = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.withColumn("_r", F.row_number().over(latest_first)).withColumn("versions", F.sum("versions").over(whole))
    return ranked.where(F.col("_r") == 1).drop("_r")


# ---------------------------------------------------------------------------------------
# Customer history (validity intervals)
# ---------------------------------------------------------------------------------------

HISTORY_COLUMNS = ("customer_id", "valid_from", "valid_to", "name", "email", "region", "is_current")


def contact_lines(lines: DataFrame) -> DataFrame:
    """Contact details of every line with a customer id, cleaned, with the line's load order."""
    return lines.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        strip_text("name").alias("name"),
        normalize_email("email").alias("email"),
        strip_text("region").alias("region"),
        *LOAD_ORDER,
    )


def _versions(rows: DataFrame) -> DataFrame:
    """Version starts of consecutive equal contact details, with closing times."""
    w = Window.partitionBy("customer_id").orderBy(*LOAD_ORDER)
    details = F.struct("name", "email", "region")
    starts = rows.withColumn("_prev", F.lag(details).over(w)).where(
        F.col("_prev").isNull() | ~details.eqNullSafe(F.col("_prev"))
    )
    nxt = F.lead("loaded_at").over(Window.partitionBy("customer_id").orderBy(*LOAD_ORDER))
    return starts.select(
        "customer_id",
        F.col("loaded_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "name",
        "email",
        "region",
        nxt.isNull().alias("is_current"),
    )


def customer_history(lines: DataFrame) -> DataFrame:
    """Validity intervals of each customer's (name, email, region) by load time."""
    return _versions(contact_lines(lines))


def merge_customer_history(history: DataFrame, merged: DataFrame, new: DataFrame) -> DataFrame:
    """Add new contact lines to the history, in whatever order lines arrive.

    ``merged`` holds the contact lines merged before.  Customers without new lines keep
    their rows untouched; the others' versions are built again from all their lines, so a
    line loaded earlier than known ones splits or moves the versions around it.
    """
    touched = new.select("customer_id").distinct()
    untouched = history.join(touched, "customer_id", "left_anti")
    replay = _versions(merged.join(touched, "customer_id", "left_semi").unionByName(new))
    return untouched.unionByName(replay.select(*HISTORY_COLUMNS))


# ---------------------------------------------------------------------------------------
# Identity resolution (connected components over shared emails)
# ---------------------------------------------------------------------------------------


def email_links(lines: DataFrame) -> DataFrame:
    """Distinct (email, customer_id) pairs of valid normalised emails."""
    e = normalize_email("email")
    return (
        lines.where(F.col("customer_id").isNotNull())
        .select(e.alias("email"), "customer_id")
        .where(F.col("email").isNotNull() & F.col("email").contains("@"))
        .distinct()
    )


def identity_clusters(lines: DataFrame) -> DataFrame:
    """Connected components of customer ids linked by a shared email; a cluster is named by its
    smallest id.

    Every id is linked to the smallest id of each of its emails, so an address shared by any
    number of ids gives one link for each.
    """
    nodes = lines.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    links = materialize(email_links(lines))
    firsts = links.groupBy("email").agg(F.min("customer_id").alias("first"))
    found = connected_components(links.join(firsts, "email").select("customer_id", "first"))
    found = found.select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"))
    labels = nodes.join(found, "customer_id", "left").withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


# ---------------------------------------------------------------------------------------
# Incremental clean orders
# ---------------------------------------------------------------------------------------


def new_files(lines: DataFrame, processed_files: DataFrame | None) -> DataFrame:
    """Landing lines of files not processed before."""
    if processed_files is None:
        return lines
    return lines.join(processed_files, "source_file", "left_anti")


def clean_batch(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean a batch of landing lines without filling amounts.

    Returns ``(rows, histogram, files)``: parsed kept rows, the batch's amount histogram
    per (product, amount) and the batch's file names.
    """
    rows = drop_keyless_orders(lines.withColumn("order_date", parse_order_date("order_date")))
    rows = rows.select(
        "order_id",
        "customer_id",
        "product",
        parse_amount("amount").alias("amount"),
        "order_date",
        normalize_status("status").alias("status"),
        year_month("order_date").alias("order_year_month"),
        "source_file",
        "line_number",
        "loaded_at",
    )
    hist = rows.where(F.col("amount").isNotNull()).groupBy("product", "amount").agg(F.count(F.lit(1)).alias("_n"))
    files = lines.select("source_file").distinct()
    return rows, hist, files


def fill_from_histograms(rows: DataFrame, hist: DataFrame) -> DataFrame:
    """Fill null amounts of all processed rows from the summed batch histograms."""
    total = hist.groupBy("product", "amount").agg(F.sum("_n").alias("_n"))
    per_product = median_from_histogram(total.where(F.col("product").isNotNull()), "amount", ["product"], "median_amount")
    overall = total.groupBy("amount").agg(F.sum("_n").alias("_n"))
    global_median = median_from_histogram(overall, "amount", (), "median_amount").select("median_amount")
    return fill_amounts(rows, per_product, global_median.scalar()).select(*CLEAN_ORDER_COLUMNS)
