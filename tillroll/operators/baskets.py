"""What customers buy together, and what they may want next.

A purchase is a customer and a product that the customer completed an order for, however often.
Products are paired within each customer's purchases.  Rarely bought products are left out before
that, and the pairs of a customer with very many products are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports import completed_orders
from tillroll.session import materialize

#: Products of one customer that a task pairs with the customer's others.
PAIRED_AT_ONCE = 50

RECOMMENDED = 5
#: Share of customers who bought both products of a link.
LINK_SHARE = 0.0005
#: How far a pair must lie above chance, in standard deviations, to link its products.
LINK_DEVIATIONS = 4.0
#: Customers added to both sides of a lift, so that links seen rarely count for little.
LINK_PRIOR = 20.0
#: Most links that start at one product.
MOST_LINKS = 50


def purchases(orders: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, product)`` of completed orders, both known."""
    known = F.col("customer_id").isNotNull() & F.col("product").isNotNull()
    return completed_orders(orders).where(known).select("customer_id", "product").distinct()


def _popular(bought: DataFrame, least_share: float) -> DataFrame:
    """``(product, buyers, everyone)`` of products that the share ``least_share`` of customers
    bought.  There are at most ``1 / least_share`` times as many as a mean customer's products."""
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")).withColumn("everyone", everyone)
    return buyers.where(F.col("buyers") >= F.col("everyone") * least_share)


def bought_together(bought: DataFrame, least_share: float = 0.01, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """Pairs of different products that the share ``least_share`` of all customers bought.

    ``bought`` has distinct ``(customer_id, product)``.  Returns ``(product_a, product_b, customers,
    support, lift)`` with ``product_a`` first in binary order: how many bought both, their share of
    all customers, and how many times that is what independent buying would give.
    """
    popular = materialize(_popular(bought, least_share))
    of_customer = Window.partitionBy("customer_id")
    baskets = bought.join(popular, "product").withColumn("parts", F.ceil(F.count(F.lit(1)).over(of_customer) / at_once).cast("int"))
    part = F.pmod(F.xxhash64("product"), F.col("parts")).cast("int")
    first = baskets.select("customer_id", part.alias("part"), F.col("product").alias("product_a"))
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    second = baskets.select("customer_id", parts.alias("part"), F.col("product").alias("product_b"))
    pairs = first.join(second, ["customer_id", "part"]).where("product_a < product_b")
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
    a = popular.select(F.col("product").alias("product_a"), F.col("buyers").alias("buyers_a"), "everyone")
    b = popular.select(F.col("product").alias("product_b"), F.col("buyers").alias("buyers_b"))
    return (
        counts.join(a, "product_a")
        .where(F.col("customers") >= F.col("everyone") * least_share)
        .join(b, "product_b")
        .select(
            "product_a",
            "product_b",
            "customers",
            (F.col("customers") / F.col("everyone")).alias("support"),
            (F.col("customers") * F.col("everyone") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"),
        )
    )


def product_links(bought: DataFrame) -> DataFrame:
    """``(product, other, gain)``: products whose buyers buy ``other`` more often than chance
    explains.  ``gain`` is the logarithm of how much more often.

    Customers who buy a lot bring any two products together, so chance is raised by how much
    their baskets add to the number of pairs.
    """
    size = F.col("size").cast("double")
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size"))
    uneven = sizes.agg(F.count(F.lit(1)) * F.sum(size * (size - 1)) / F.pow(F.sum(size), F.lit(2))).scalar()
    pairs = bought_together(bought, LINK_SHARE).withColumn("uneven", uneven)
    chance = F.col("customers") / F.col("lift") * F.col("uneven")
    linked = pairs.where(F.col("customers") - chance > LINK_DEVIATIONS * F.sqrt(chance))
    gain = F.log((F.col("customers") + LINK_PRIOR) / (chance + LINK_PRIOR)).alias("gain")
    linked = linked.select("product_a", "product_b", gain)
    both = linked.toDF("product", "other", "gain").union(linked.select("product_b", "product_a", "gain"))
    strongest = Window.partitionBy("product").orderBy(F.desc("gain"), "other")
    return both.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= MOST_LINKS).drop("place")


def _first(rows: DataFrame, order: list[Column], most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)


def recommend_products(bought: DataFrame, customers: DataFrame, products: DataFrame, most: int = RECOMMENDED) -> DataFrame:
    """``(customer_id, rank, product_name)``: the products that each customer is likeliest to buy
    next, without those bought already.

    A product is rated by how many customers bought it, times the gains of its links to the
    customer's products.  ``bought`` has distinct ``(customer_id, product)``; ``customers`` and
    ``products`` hold the ids and names to use.  A customer without purchases gets the products
    with most buyers.  Only a customer who has bought nearly all products gets fewer than ``most``.
    """
    names = products.select(F.col("product_name").alias("product")).where("product IS NOT NULL").distinct()
    ids = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    bought = materialize(bought.join(names, "product"))
    buyers = names.join(bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")), "product", "left")
    buyers = buyers.select("product", F.coalesce("buyers", F.lit(0)).alias("buyers"))
    # The catalog is far smaller than the orders; one window numbers its names.
    ranked = materialize(buyers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "product"))))
    places = bought.join(ranked, "product").groupBy("customer_id").agg(F.collect_list("place").alias("had"))
    had = F.coalesce("had", F.array().cast("array<int>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size(had) + most), had), 1, most)
    usual = ids.join(places, "customer_id", "left").select("customer_id", F.explode(free).alias("place"))
    usual = usual.join(ranked, "place").select("customer_id", "product", F.lit(0.0).alias("gain"))
    linked = bought.join(product_links(bought), "product").select("customer_id", F.col("other").alias("product"), "gain")
    linked = linked.join(ids, "customer_id", "left_semi").join(bought, ["customer_id", "product"], "left_anti")
    rated = usual.union(linked).groupBy("customer_id", "product").agg(F.sum("gain").alias("gain")).join(ranked, "product")
    rating = F.log1p("buyers") + F.col("gain")
    chosen = _first(rated.withColumn("rating", rating), [F.desc("rating"), F.col("product")], most)
    return chosen.select("customer_id", "rank", F.col("product").alias("product_name"))
