"""Frequent product pairs and recommendations, against brute force and held-out purchases."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, duck, rows_of, sql_rows
from tillroll.operators.baskets import bought_together, purchases, recommend_products
from tillroll.plans.baskets import PRODUCTS_BOUGHT_TOGETHER_SQL, products_bought_together


def _bought(spark, pairs):
    return spark.createDataFrame(sorted(pairs), "customer_id string, product string")


@pytest.fixture(scope="module")
def market():
    """Made-up purchases: each customer likes one of five groups of ten products; one customer
    bought everything."""
    rng = random.Random(4)
    pairs = {("all", f"p{i:02}") for i in range(50)}
    for c in range(400):
        liked = [f"p{10 * (c % 5) + i:02}" for i in range(10)]
        pairs |= {(f"c{c}", p) for p in [*rng.sample(liked, 4), f"p{rng.randrange(50):02}"]}
    return pairs


@pytest.mark.parametrize("at_once", [3, 50])
def test_pairs_equal_brute_force(spark, market, at_once):
    baskets = {}
    for customer, product in market:
        baskets.setdefault(customer, set()).add(product)
    buyers = Counter(p for _, p in market)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    n = len(baskets)
    want = [(a, b, k, k / n, k * n / (buyers[a] * buyers[b])) for (a, b), k in both.items() if k >= 0.05 * n]
    assert 0 < len(want) < len(both)
    assert_same_rows(rows_of(bought_together(_bought(spark, market), 0.05, at_once)), sorted(want))


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_pairs_equal_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same_rows(rows_of(products_bought_together(spark, folder)), sql_rows(duck(folder), PRODUCTS_BOUGHT_TOGETHER_SQL))


def test_purchases_are_distinct_completed_and_known(spark):
    rows = [("1", "a", "completed"), ("1", "a", "completed"), ("1", "b", "pending"), (None, "a", "completed"), ("2", None, "completed")]
    orders = spark.createDataFrame(rows, "customer_id string, product string, status string")
    assert [tuple(r) for r in purchases(orders).collect()] == [("1", "a")]


def test_recommendations_find_what_was_held_out(spark, market):
    rng = random.Random(6)
    by_customer = {}
    for c, p in sorted(market):
        by_customer.setdefault(c, []).append(p)
    held = {c: rng.choice(ps) for c, ps in by_customer.items() if c != "all"}
    known = {(c, p) for c, p in market if held.get(c) != p} | {("all", "gone from the catalog"), ("no customer", "p01")}
    customers = spark.createDataFrame([(c,) for c in [*by_customer, "new", None, "new"]], "customer_id string")
    products = spark.createDataFrame([(f"p{i:02}",) for i in range(52)] + [(None,), ("p01",)], "product_name string")
    found = {}
    for r in recommend_products(_bought(spark, known), customers, products).collect():
        found.setdefault(r.customer_id, {})[r.rank] = r.product_name
    assert found.keys() == {*by_customer, "new"}
    assert found["all"] == {1: "p50", 2: "p51"}
    assert all(sorted(five) == [1, 2, 3, 4, 5] and len(set(five.values())) == 5 for c, five in found.items() if c != "all")
    assert not {(c, p) for c, five in found.items() for p in five.values()} & known
    usual = [p for p, _ in sorted(Counter(p for _, p in known if p < "q" and p[0] == "p").items(), key=lambda x: (-x[1], x[0]))]
    assert list(dict(sorted(found["new"].items())).values()) == usual[:5]
    hits = sum(p in found[c].values() for c, p in held.items()) / len(held)
    popular = sum(p in [u for u in usual if (c, u) not in known][:5] for c, p in held.items()) / len(held)
    assert hits > 2 * popular
