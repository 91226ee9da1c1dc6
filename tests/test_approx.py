"""Approximate summaries stay within their stated error bounds (checked by brute force)."""

import bisect

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx
from tillroll.plans import approx as approx_plans
from tillroll.plans.inputs import ShopTables


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return ShopTables(spark, odd_dir)


def _known(tables):
    vals = {}
    for r in tables.parsed_orders.where("product is not null and amount is not null").select("product", "amount").collect():
        vals.setdefault(r.product, []).append(r.amount)
    return {k: sorted(v) for k, v in vals.items()}


def _shares(values, x):
    n = len(values)
    return bisect.bisect_left(values, x) / n, bisect.bisect_right(values, x) / n


def test_distinct_customers_within_bounds(tables):
    got = {(r.order_year_month, r.region): r.approx_customers for r in approx.approx_distinct_customers(tables.enriched).collect()}
    exact = {
        (r.order_year_month, r.region): r.n
        for r in tables.enriched.where("status = 'completed' and order_year_month is not null and region is not null")
        .groupBy("order_year_month", "region")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_are_members_within_rank_error(tables):
    vals = _known(tables)
    for r in approx.approx_amount_quantiles(tables.parsed_orders).collect():
        v = vals[r.product]
        assert r.known_amounts == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, at = _shares(v, x)
            assert x in v and below <= q + 0.01 and at >= q - 0.01


def test_approximate_fill(tables):
    vals = _known(tables)
    everything = sorted(x for v in vals.values() for x in v)
    parsed = {(r.source_file, r.line_number): r.amount for r in tables.parsed_orders.collect()}
    out = approx.impute_amounts_approx(tables.orders).collect()
    assert len(out) == tables.clean_orders.count()
    fills = {}
    for r in out:
        original = parsed[(r.source_file, r.line_number)]
        if original is not None:
            assert r.amount == original
        elif r.amount is not None:
            v = vals.get(r.product) or everything
            below, at = _shares(v, r.amount)
            assert below <= 0.51 and at >= 0.49
            fills.setdefault(r.product, set()).add(r.amount)
    assert all(len(s) == 1 for s in fills.values())


def test_heavy_hitters(tables):
    rows = tables.orders.select("product").collect()
    n = len(rows)
    counts = {}
    for r in rows:
        if r.product is not None:
            counts[r.product] = counts.get(r.product, 0) + 1
    got = {r.product: r.approx_rows for r in approx.heavy_hitters(tables.orders).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_sample_is_reproducible(spark, odd_dir):
    a = sorted(map(tuple, approx_plans.sampled_revenue_estimate(spark, odd_dir).collect()))
    b = sorted(map(tuple, approx_plans.sampled_revenue_estimate(spark, odd_dir).collect()))
    assert a == b and len(a) > 0


def test_daily_buyer_sketches_roll_up(tables):
    sketches = approx.buyer_sketches_by_day(tables.enriched)
    got = {(r.month, r.region): r.approx_buyers for r in approx.roll_up_buyers(sketches, "month").collect()}
    exact = {
        (r.month, r.region): r.n
        for r in tables.enriched.where("status = 'completed' and order_date is not null and region is not null")
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "region")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    assert all(got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
