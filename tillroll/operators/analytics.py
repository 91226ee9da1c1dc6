"""Customer and revenue analytics over cleaned or enriched orders.

Row-heavy inputs are first reduced with map-side combined aggregates to one row per
(customer, day) or (customer, month) before any per-customer window, so a bulk buyer's
window covers at most its calendar days, not its order lines.  Windows without a
partition key only run over calendar days or months, whose number does not grow with
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import year_month
from tillroll.functions.status import normalize_status
from tillroll.operators.medians import exact_median
from tillroll.operators.ranking import quintile_score
from tillroll.operators.reports import COMPLETED, completed_orders
from tillroll.session import materialize


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _buyers(orders: DataFrame) -> DataFrame:
    """Completed rows with a customer id and an order date."""
    return completed_orders(orders).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _month_index(ym: Column) -> Column:
    """'yyyy-MM' as a month count, for calendar-month arithmetic."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def monthly_revenue_by_category(enriched: DataFrame) -> DataFrame:
    return (
        completed_orders(enriched)
        .where(F.col("order_year_month").isNotNull() & F.col("category").isNotNull())
        .groupBy("order_year_month", "category")
        .agg(_sum0("amount").alias("total_revenue"), F.count("order_id").alias("num_orders"))
    )


def monthly_revenue_by_region(enriched: DataFrame) -> DataFrame:
    return (
        completed_orders(enriched)
        .where(F.col("order_year_month").isNotNull() & F.col("region").isNotNull())
        .groupBy("order_year_month", "region")
        .agg(_sum0("amount").alias("total_revenue"), F.count_distinct("customer_id").alias("buying_customers"))
    )


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month", "status")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_distinct("order_id").alias("distinct_orders"),
            _sum0("amount").alias("amount_total"),
        )
    )


def refund_rate_by_category(enriched: DataFrame) -> DataFrame:
    settled = enriched.where(F.col("category").isNotNull() & F.col("status").isin(COMPLETED, "refunded"))
    refunded = F.col("status") == F.lit("refunded")
    return (
        settled.groupBy("category")
        .agg(
            F.count(F.when(~refunded, F.lit(1))).alias("completed_rows"),
            F.count(F.when(refunded, F.lit(1))).alias("refunded_rows"),
            F.coalesce(F.sum(F.when(refunded, F.col("amount"))), F.lit(0.0)).alias("refunded_amount"),
        )
        .select(
            "category",
            "completed_rows",
            "refunded_rows",
            (F.col("refunded_rows") / (F.col("completed_rows") + F.col("refunded_rows"))).alias("refund_rate"),
            "refunded_amount",
        )
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    return (
        completed_orders(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("completed_orders"),
            _sum0("amount").alias("total_spend"),
        )
        .withColumn("active_days", F.datediff("last_order_date", "first_order_date"))
    )


def _customer_months(orders: DataFrame) -> DataFrame:
    """One row per (customer_id, order month) of buyers, with that month's amount."""
    return (
        _buyers(orders)
        .groupBy("customer_id", F.col("order_year_month").alias("month"))
        .agg(_sum0("amount").alias("_amount"))
    )


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    cm = _customer_months(orders)
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = cm.withColumn("_new", F.col("month") == first)
    return tagged.groupBy(F.col("month").alias("order_year_month")).agg(
        F.count(F.when(F.col("_new"), F.lit(1))).alias("new_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_amount"))), F.lit(0.0)).alias("new_revenue"),
        F.count(F.when(~F.col("_new"), F.lit(1))).alias("returning_customers"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_amount"))), F.lit(0.0)).alias("returning_revenue"),
    )


def _customer_days(orders: DataFrame) -> DataFrame:
    return _buyers(orders).select("customer_id", "order_date").distinct()


def days_between_orders(orders: DataFrame) -> DataFrame:
    days = _customer_days(orders)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
            F.max("_gap").alias("max_gap_days"),
        )
        .where(F.col("order_days") >= 2)
        .select(
            "customer_id",
            "order_days",
            (F.datediff("_last", "_first") / (F.col("order_days") - 1)).alias("mean_gap_days"),
            F.col("max_gap_days").cast("int"),
        )
    )


def second_purchase_rate(orders: DataFrame, days: int = 90) -> DataFrame:
    cd = _customer_days(orders)
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    tagged = cd.withColumn("_first", first)
    again = (F.col("order_date") > F.col("_first")) & (F.col("order_date") <= F.date_add("_first", days))
    per_customer = tagged.groupBy("customer_id").agg(
        F.min("_first").alias("_first"), F.max(again).alias("_again")
    )
    return (
        per_customer.groupBy(year_month("_first").alias("first_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"), F.count(F.when(F.col("_again"), F.lit(1))).alias("repeat_customers"))
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("new_customers"))
    )


def signup_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    cohort = customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull()).select(
        "customer_id", year_month("signup_date").alias("cohort_month")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = _buyers(orders).select("customer_id", "order_year_month").distinct()
    active = months.join(cohort, "customer_id").withColumn(
        "month_offset", (_month_index(F.col("order_year_month")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    counts = (
        active.where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue beside the previous calendar month's, when that month exists."""
    cur = monthly.withColumn("_m", _month_index(F.col("order_year_month")))
    prev = monthly.select(
        (_month_index(F.col("order_year_month")) + 1).alias("_m"), F.col("total_revenue").alias("prev_revenue")
    )
    return (
        cur.join(prev, "_m", "left")
        .select(
            "order_year_month",
            "total_revenue",
            "prev_revenue",
            F.when(F.col("prev_revenue") != 0, (F.col("total_revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).alias(
                "growth"
            ),
        )
        .orderBy("order_year_month")
    )


def rolling_revenue(orders: DataFrame, days: int = 90) -> DataFrame:
    """Daily completed revenue for every calendar day of the order span, with the sum over
    the day and the ``days`` days before it."""
    done = completed_orders(orders).where(F.col("order_date").isNotNull())
    daily = done.groupBy(F.col("order_date").alias("day")).agg(_sum0("amount").alias("_rev"))
    span = done.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    calendar = span.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    full = calendar.join(daily, "day", "left").withColumn("daily_revenue", F.coalesce(F.col("_rev"), F.lit(0.0)))
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    return full.select("day", "daily_revenue", F.sum("daily_revenue").over(trailing).alias("trailing_revenue"))


def rfm_scores(orders: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Recency, frequency and spend scores 1-5 of buying customers; ``anchor`` defaults
    to the latest completed order date of ``orders``."""
    buyers = _buyers(orders)
    if anchor is None:
        anchor = completed_orders(orders).agg(F.max("order_date")).scalar()
    per_customer = buyers.groupBy("customer_id").agg(
        F.datediff(anchor, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        _sum0("amount").alias("monetary"),
    )
    # Scores join the values back to their ranks; materialising fixes the double sums so
    # both sides hold the same bits.
    per_customer = materialize(per_customer)
    scored = quintile_score(per_customer, "recency_days", "r_score", descending=True)
    scored = quintile_score(scored, "frequency", "f_score")
    scored = quintile_score(scored, "monetary", "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per group under ``order``, numbered 1..k without shared ranks.

    ``row_number() <= k`` lets Spark keep only k rows per group on each side of the
    shuffle (WindowGroupLimit), so a large group ships k rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_products_per_category(enriched: DataFrame, k: int = 5) -> DataFrame:
    revenue = (
        completed_orders(enriched)
        .where(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(_sum0("amount").alias("revenue"), F.max("product_name").alias("product_name"))
    )
    top = top_per_group(revenue, "category", [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return top.select("category", "rank", "product_id", "product_name", "revenue")


def top_customers_by_region(spend: DataFrame, k: int = 3) -> DataFrame:
    top = top_per_group(spend, "region", [F.col("total_spend").desc(), F.col("customer_id").asc()], k)
    return top.select("region", "rank", "customer_id", "name", "total_spend")


def monthly_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per = (
        completed_orders(orders)
        .where(F.col("order_year_month").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("order_year_month", "customer_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    known = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(True).alias("_known")
    ).distinct()
    return (
        per.join(known, "customer_id", "left")
        .groupBy("order_year_month")
        .agg(
            F.count(F.lit(1)).alias("buying_ids"),
            F.count("_known").alias("known_customers"),
            F.sum("_rows").alias("completed_rows"),
        )
    )


def order_status_transitions(lines: DataFrame) -> DataFrame:
    """How orders move between statuses across landing files.

    Distinct landing lines (copies of a line count once) with an order id, in load
    order per order id; each change of the normalised status from one line to the next
    is a transition.  One row per (from_status, to_status) with the number of orders
    that made it and the number of times it was made.
    """
    keyed = lines.where(F.col("order_id").isNotNull()).dropDuplicates(["source_file", "line_number"])
    w = Window.partitionBy("order_id").orderBy("loaded_at", "source_file", "line_number")
    steps = keyed.select("order_id", normalize_status("status").alias("to_status"), "loaded_at", "source_file", "line_number")
    steps = steps.withColumn("from_status", F.lag("to_status").over(w)).where(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status"))
    )
    return steps.groupBy("from_status", "to_status").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("transitions")
    )


def product_price_drift(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product text and order year: the exact median completed amount, its number of
    rows, the catalog price (smallest product_id of that name) and their ratio."""
    done = completed_orders(orders).where(F.col("product").isNotNull() & F.col("order_date").isNotNull())
    done = done.withColumn("order_year", F.year("order_date"))
    med = exact_median(done, "amount", ["product", "order_year"], "median_amount")
    rows = done.groupBy("product", "order_year").agg(F.count(F.lit(1)).alias("completed_rows"))
    price = catalog.groupBy("product_name").agg(F.min_by("unit_price", "product_id").alias("unit_price"))
    joined = rows.join(med, ["product", "order_year"], "left").join(
        price, F.col("product") == F.col("product_name"), "left"
    )
    return joined.select(
        "product",
        "order_year",
        "completed_rows",
        "median_amount",
        "unit_price",
        F.when(F.col("unit_price") > 0, F.col("median_amount") / F.col("unit_price")).alias("price_ratio"),
    )


def customer_reactivation(orders: DataFrame, customers: DataFrame, anchor: Column | None = None, days: int = 90) -> DataFrame:
    """How often a churn flag is wrong: customers who bought on or before a cut-off
    (anchor - days) but not in the ``days`` days up to it are flagged churned at the
    cut-off; those buying again after it, up to the anchor, are reactivated.  Per
    customer region (the cleaned region, null left out)."""
    buyers = _buyers(orders)
    if anchor is None:
        anchor = completed_orders(orders).agg(F.max("order_date")).scalar()
    marked = buyers.withColumn("_cut", F.date_sub(anchor, days)).withColumn("_anchor", anchor)
    per = marked.groupBy("customer_id").agg(
        F.max(F.when(F.col("order_date") <= F.col("_cut"), F.col("order_date"))).alias("_last_before"),
        F.max(F.col("_cut")).alias("_cut"),
        F.max((F.col("order_date") > F.col("_cut")) & (F.col("order_date") <= F.col("_anchor"))).alias("_after"),
    )
    flagged = per.where(
        F.col("_last_before").isNotNull() & (F.col("_last_before") < F.date_sub(F.col("_cut"), days))
    )
    regions = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "region")
    joined = flagged.join(regions, "customer_id").where(F.col("region").isNotNull())
    return (
        joined.groupBy("region")
        .agg(F.count(F.lit(1)).alias("churned_at_cutoff"), F.count(F.when(F.col("_after"), F.lit(1))).alias("reactivated"))
        .withColumn("reactivation_rate", F.col("reactivated") / F.col("churned_at_cutoff"))
    )
