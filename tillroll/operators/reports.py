"""Revenue reports over enriched orders.

All revenue is the sum of ``amount`` over rows whose status is ``completed``; refunds are
excluded, not subtracted.  Grouped reports drop groups with a null key.  Reports that
have an order come back sorted, and carry their key so a reader can re-sort them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPLETED = "completed"
CHURN_DAYS = 90


def completed_orders(df: DataFrame, status: str = COMPLETED) -> DataFrame:
    return df.where(F.col("status") == F.lit(status))


def _sum0(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0))


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Completed revenue per non-null order month, ascending."""
    return (
        completed_orders(enriched)
        .where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month")
        .agg(_sum0("amount").alias("total_revenue"))
        .orderBy("order_year_month")
    )


def churn_anchor(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """One row: the latest completed order date and the start of the activity window."""
    anchor = completed_orders(orders).agg(F.max("order_date").alias("anchor_date"))
    return anchor.select("anchor_date", F.date_sub("anchor_date", days).alias("window_start"))


def anchor_date(orders: DataFrame, as_of=None) -> Column:
    """Scalar column: latest completed order date (null when there is none), or
    ``as_of`` when given (a date, its text, or a column computed elsewhere)."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is not None:
        return F.lit(as_of).cast("date")
    return completed_orders(orders).agg(F.max("order_date")).scalar()


def is_churned(last_date: Column, anchor: Column, days: int = CHURN_DAYS) -> Column:
    """True unless ``last_date`` lies in [anchor - days, anchor]; true when either is null."""
    active = (last_date >= F.date_sub(anchor, days)) & (last_date <= anchor)
    return F.coalesce(~active, F.lit(True))


def _spend(orders: DataFrame, customers: DataFrame | None) -> DataFrame:
    done = completed_orders(orders).where(F.col("customer_id").isNotNull())
    figures = [
        _sum0("amount").alias("total_spend"),
        F.count(F.lit(1)).alias("completed_rows"),
        F.max("order_date").alias("_last"),
    ]
    named = F.col("name").isNotNull() & F.col("region").isNotNull()
    if customers is None:
        return done.where(named).groupBy("customer_id", "name", "region").agg(*figures)
    totals = done.groupBy("customer_id").agg(*figures)
    known = customers.where(named).select("customer_id", "name", "region")
    return known.join(totals, "customer_id")


def customer_spend(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Completed spend per (customer_id, name, region), none of them null.

    ``orders`` are enriched orders; or, with ``customers`` (one row per id) given, orders
    without customer details.  These are summed per id first, so one row for each customer
    meets the customer table instead of every order line.
    """
    return _spend(orders, customers).drop("_last")


def top_customers(
    orders: DataFrame, k: int = 10, days: int = CHURN_DAYS, as_of=None, customers: DataFrame | None = None
) -> DataFrame:
    """The k customers with the highest completed spend, ties to the lower customer_id,
    with a churn flag.  ``orders`` and ``customers`` are as in ``customer_spend``.

    Customers come from a one-row-per-id table, so every completed row of an id in a
    spend group carries the same name and region: the group's latest order date is the
    id's latest completed date.  One aggregate, a bounded top-k and a scalar anchor.
    """
    completed = completed_orders(orders)
    spend = _spend(orders, customers).drop("completed_rows")
    # Sort and limit stay adjacent so Spark keeps k rows per task (TakeOrderedAndProject);
    # the anchor is attached above the ranking window, where it cannot be pushed between.
    top = spend.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()))
    ranked = top.withColumn("rank", rank.cast("long")).withColumn("_anchor", anchor_date(completed, as_of))
    return ranked.select(
        "rank",
        "customer_id",
        "name",
        "region",
        "total_spend",
        is_churned(F.col("_last"), F.col("_anchor"), days).alias("churned"),
    ).orderBy("rank")


def category_performance(enriched: DataFrame) -> DataFrame:
    """Per category: completed revenue, revenue per known amount, rows with an order id."""
    return (
        completed_orders(enriched)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            _sum0("amount").alias("total_revenue"),
            F.count("amount").alias("_known"),
            F.count("order_id").alias("num_orders"),
        )
        .select(
            "category",
            "total_revenue",
            F.when(F.col("_known") > 0, F.col("total_revenue") / F.col("_known")).alias("average_order_value"),
            "num_orders",
        )
        .orderBy("category")
    )


def regional_analysis(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Per region: customers, distinct orders (any status), completed revenue, revenue
    per customer.  Regions from either side appear; missing figures are 0."""
    by_customers = (
        customers.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count_distinct("customer_id").alias("num_customers"))
    )
    by_orders = (
        enriched.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count_distinct("order_id").alias("num_orders"),
            _sum0(F.when(F.col("status") == F.lit(COMPLETED), F.coalesce(F.col("amount"), F.lit(0.0)))).alias(
                "total_revenue"
            ),
        )
    )
    joined = by_customers.join(by_orders, "region", "full")
    n = F.coalesce(F.col("num_customers"), F.lit(0)).cast("long")
    rev = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    return joined.select(
        "region",
        n.alias("num_customers"),
        F.coalesce(F.col("num_orders"), F.lit(0)).cast("long").alias("num_orders"),
        rev.alias("total_revenue"),
        F.when(n > 0, rev / n).otherwise(F.lit(0.0)).alias("avg_revenue_per_customer"),
    ).orderBy("region")


def last_completed_dates(orders: DataFrame) -> DataFrame:
    """Per non-null customer_id: latest completed order date."""
    return (
        completed_orders(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_completed_date"))
    )


def customer_churn_flags(orders: DataFrame, customers: DataFrame, days: int = CHURN_DAYS, as_of=None) -> DataFrame:
    """Churn flag for every customer with an id.

    ``orders`` may be clean or enriched orders: the customer lookup never drops or
    re-keys rows and catalog copies do not move a maximum, so both give the same dates.
    """
    last = last_completed_dates(orders)
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id")
    joined = ids.join(last, "customer_id", "left").withColumn("_anchor", anchor_date(orders, as_of))
    return joined.select(
        "customer_id",
        "last_completed_date",
        is_churned(F.col("last_completed_date"), F.col("_anchor"), days).alias("churned"),
    )


def active_customers(orders: DataFrame, days: int = CHURN_DAYS, as_of=None) -> DataFrame:
    """Distinct non-null customer ids with a completed order in [anchor - days, anchor]."""
    anchor = F.col("_anchor")
    return (
        completed_orders(orders)
        .where(F.col("customer_id").isNotNull())
        .withColumn("_anchor", anchor_date(orders, as_of))
        .where((F.col("order_date") >= F.date_sub(anchor, days)) & (F.col("order_date") <= anchor))
        .select("customer_id")
        .distinct()
    )


def churn_rate_by_region(flags: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of churned customers per non-null region."""
    regions = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "region")
    joined = flags.join(regions, "customer_id", "left").where(F.col("region").isNotNull())
    return (
        joined.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("churned"), F.lit(1))).alias("churned_customers"),
        )
        .select(
            "region",
            "customers",
            "churned_customers",
            (F.col("churned_customers") / F.col("customers")).alias("churn_rate"),
        )
        .orderBy("region")
    )


def churn_flag_history(orders: DataFrame, customers: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """``(month_end, customer_id, last_completed_date, churned)``: every customer's churn flag as it
    was at the end of each month with a completed order.

    Orders are reduced to a customer's latest date in each month.  That date is then carried
    forward over the month ends.
    """
    done = completed_orders(orders).where(F.col("order_date").isNotNull())
    month_ends = done.agg(F.collect_set(F.last_day("order_date"))).scalar()
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id", F.explode(month_ends).alias("month_end"))
    latest = done.groupBy("customer_id", F.last_day("order_date").alias("month_end")).agg(F.max("order_date").alias("latest"))
    so_far = Window.partitionBy("customer_id").orderBy("month_end")
    history = ids.join(latest, ["customer_id", "month_end"], "left").withColumn("last_completed_date", F.max("latest").over(so_far))
    churned = is_churned(F.col("last_completed_date"), F.col("month_end"), days)
    return history.select("month_end", "customer_id", "last_completed_date", churned.alias("churned"))
