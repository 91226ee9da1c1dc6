"""Incremental and streaming jobs agree with their batch definitions, across split runs
and restarts."""

import datetime
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tillroll import jobs
from tillroll.operators import state
from tillroll.plans.inputs import ShopTables
from tillroll.sources.landing import ORDER_RECORDS, table_path
from tillroll.streaming import jobs as stream_jobs
from tillroll.streaming.sources import order_line_stream


def _store(name):
    return os.path.join(tempfile.mkdtemp(prefix="tillroll-test-"), f"{name}-{uuid.uuid4().hex[:6]}")


def _halves(df, column):
    """Split lines into two runs: by the median load time, or by a hash of the file name."""
    if column == "loaded_at":
        pivot = df.agg(F.percentile_approx(column, 0.5)).collect()[0][0]
        return df.where(F.col(column) <= pivot), df.where(F.col(column) > pivot)
    side = F.pmod(F.xxhash64(column), F.lit(2)) == 0
    return df.where(side), df.where(~side)


def test_incremental_clean_equals_full_clean(spark, odd_dir):
    t = ShopTables(spark, odd_dir)
    first, second = _halves(t.orders, "source_file")
    root = _store("incremental")
    jobs.incremental_clean_orders(spark, first, root)
    jobs.incremental_clean_orders(spark, first, root)
    out = jobs.incremental_clean_orders(spark, t.orders, root)
    assert_same_rows(rows_of(out), rows_of(t.clean_orders))


def test_order_state_merge_is_idempotent(spark, odd_dir):
    t = ShopTables(spark, odd_dir)
    first, second = _halves(t.orders, "loaded_at")
    split_root, full_root = _store("split"), _store("full")
    jobs.merge_order_state(spark, first, split_root)
    jobs.merge_order_state(spark, second, split_root)
    split = jobs.merge_order_state(spark, t.orders, split_root)
    full = jobs.merge_order_state(spark, t.orders, full_root)
    assert_same_rows(rows_of(split), rows_of(full))


def test_order_state_merge_rewrites_nothing_without_new_lines(spark):
    from tests.sample import ORDER_SCHEMA
    from tillroll.sources.tables import TableStore

    # Made-up lines: order 1 is loaded twice from one line, then changes its status.
    def line(order, status, file):
        return (order, "7", "Lamp", "12.50", "2024-05-01", status, file, 2, datetime.datetime(2024, 5, 2))

    root = _store("unchanged")
    first = spark.createDataFrame([line("1", "pending", "a.csv"), line("1", "pending", "a.csv"), line("2", "done", "b.csv")], ORDER_SCHEMA)
    jobs.merge_order_state(spark, first, root)
    jobs.merge_order_state(spark, first, root)
    assert len(TableStore(spark, root).committed()) == 1
    late = spark.createDataFrame([line("1", "done", "c.csv")], ORDER_SCHEMA)
    merged = jobs.merge_order_state(spark, first.unionByName(late), root)
    assert sorted((r.order_id, r.status, r.amount, r.versions) for r in merged.collect()) == [("1", "completed", 12.5, 3), ("2", "completed", 12.5, 1)]


def test_customer_history_merge_matches_full_history(spark, odd_dir):
    t = ShopTables(spark, odd_dir)
    first, second = _halves(t.customers, "loaded_at")
    root = _store("history")
    jobs.update_customer_history(spark, first, root)
    merged = jobs.update_customer_history(spark, second, root)
    again = jobs.update_customer_history(spark, second, root)
    full = state.customer_history(t.customers)
    assert_same_rows(rows_of(merged), rows_of(full))
    assert_same_rows(rows_of(again), rows_of(full))


def test_customer_history_takes_lines_in_any_order(spark):
    from tests.sample import CUSTOMER_SCHEMA

    # Made-up lines of one customer: the address changes on day 5 and back on day 10.
    def line(day, email):
        return ("7", "Ann", email, "North", "2023-01-01", f"d{day}.csv", 1, datetime.datetime(2024, 5, day))

    root = _store("any-order")
    first = spark.createDataFrame([line(1, "a@x.org"), line(10, "a@x.org")], CUSTOMER_SCHEMA)
    late = spark.createDataFrame([line(5, "b@x.org")], CUSTOMER_SCHEMA)
    assert jobs.update_customer_history(spark, first, root).count() == 1
    merged = jobs.update_customer_history(spark, late, root).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.email, r.is_current) for r in merged] == [
        (1, 5, "a@x.org", False),
        (5, 10, "b@x.org", False),
        (10, None, "a@x.org", True),
    ]


def test_checked_orders_hold_every_line_once(spark, odd_dir):
    from tillroll.sources.tables import TableStore

    orders, root = ShopTables(spark, odd_dir).orders, _store("checked")
    jobs.clean_checked_orders(spark, orders, root)
    store = TableStore(spark, root)
    failed, passed = store.read("quarantine"), store.read("orders_clean")
    assert failed.count() > 0 and passed.count() > 0
    key = ["source_file", "line_number"]
    both = failed.select(*key).unionByName(passed.select(*key))
    assert_same_rows(rows_of(both), rows_of(orders.select(*key)))
    assert passed.where("amount IS NULL OR order_date IS NULL").isEmpty()


def test_identity_clusters_match_union_find(spark, odd_dir):
    t = ShopTables(spark, odd_dir)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in state.identity_clusters(t.customers).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_email = {}
    for r in t.customers.select("customer_id", "email").collect():
        if r.customer_id is None:
            continue
        parent.setdefault(r.customer_id, r.customer_id)
        e = r.email.strip().lower() if r.email is not None else None
        if e and "@" in e:
            other = first_by_email.setdefault(e, r.customer_id)
            a, b = find(other), find(r.customer_id)
            if a != b:
                parent[a] = b
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    expected = {}
    for members in groups.values():
        low = min(members, key=lambda s: s.encode("utf-8"))
        for x in members:
            expected[x] = (low, len(members))
    assert got == expected


@pytest.fixture()
def landing_split(spark, small_dir):
    """A landing folder holding the order lines as two delivered parquet files."""
    folder = tempfile.mkdtemp(prefix="tillroll-landing-")
    lines = spark.read.parquet(table_path(small_dir, ORDER_RECORDS))
    first, second = _halves(lines, "loaded_at")
    return folder, first, second, lines


def _stream(spark, folder, schema):
    return order_line_stream(spark, folder, schema)


def test_stream_restart_counts_each_line_once(spark, small_dir, landing_split):
    folder, first, second, lines = landing_split
    root = _store("stream")
    first.coalesce(1).write.mode("append").parquet(folder)
    stream_jobs.monthly_revenue(spark, _stream(spark, folder, lines.schema), root)
    stream_jobs.monthly_revenue(spark, _stream(spark, folder, lines.schema), root)
    second.coalesce(1).write.mode("append").parquet(folder)
    first.coalesce(1).write.mode("append").parquet(folder)
    got = stream_jobs.monthly_revenue(spark, _stream(spark, folder, lines.schema), root)

    from tillroll.sources.landing import order_landing

    distinct = order_landing(lines).dropDuplicates(["source_file", "line_number"])
    expected = (
        stream_jobs.counted_lines(distinct)
        .groupBy("order_year_month")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_lines"))
    )
    assert_same_rows(rows_of(got), rows_of(expected))


def test_stream_sink_appends_each_line_once(spark, landing_split):
    folder, first, second, lines = landing_split
    root = _store("sink")
    first.coalesce(1).write.mode("append").parquet(folder)
    stream_jobs.landing_dedup(spark, _stream(spark, folder, lines.schema), root)
    second.coalesce(1).write.mode("append").parquet(folder)
    out = stream_jobs.landing_dedup(spark, _stream(spark, folder, lines.schema), root)
    assert out.count() == lines.dropDuplicates(["source_file", "line_number"]).count()
    assert out.groupBy("source_file", "line_number").count().where("count > 1").count() == 0


def test_older_lines_that_land_later_are_kept(spark, landing_split):
    folder, first, second, lines = landing_split
    root = _store("late")
    second.coalesce(1).write.mode("append").parquet(folder)
    stream_jobs.landing_dedup(spark, _stream(spark, folder, lines.schema), root)
    first.repartition(4).write.mode("append").parquet(folder)
    stream = order_line_stream(spark, folder, lines.schema, files_per_trigger=1, tokens=False)
    out = stream_jobs.landing_dedup(spark, stream, root)
    assert out.count() == lines.dropDuplicates(["source_file", "line_number"]).count()


def test_lines_of_one_load_time_do_not_cut_each_other_off(spark):
    from tests.sample import ORDER_SCHEMA

    # Made-up lines: the first two share a load time but land in different files.
    noon, later = datetime.datetime(2024, 5, 1, 12), datetime.datetime(2024, 5, 2, 12)
    days = [("2024-04-30", noon), ("2024-01-01", noon), ("2024-01-02", later), ("2024-04-20", later)]
    folder, root = tempfile.mkdtemp(prefix="tillroll-landing-"), _store("cutoff")
    for number, (day, loaded) in enumerate(days):
        row = (str(number), "c", "p", "10", day, "completed", "f.csv", number, loaded)
        lines = spark.createDataFrame([row], ORDER_SCHEMA)
        lines.coalesce(1).write.mode("append").parquet(folder)
        out = stream_jobs.late_cutoff_revenue(spark, _stream(spark, folder, lines.schema), root)
    kept = {str(r.order_date) for r in out.collect()}
    assert kept == {"2024-04-30", "2024-01-01", "2024-04-20"}


def test_identity_clusters_settle_fast_on_long_chains(spark):
    from tests.sample import CUSTOMER_SCHEMA, landing

    # Made-up customers: id i shares an email with id i+1, a chain of 300 ids.
    rows = []
    for i in range(300):
        rows.append((f"c{i:03d}", "x", f"m{i}@example.com", "N", "2023-01-01"))
        rows.append((f"c{i:03d}", "x", f"m{i + 1}@example.com", "N", "2023-01-01"))
    lines = spark.createDataFrame(landing(rows, "chain.csv"), CUSTOMER_SCHEMA)
    out = state.identity_clusters(lines).collect()
    assert len(out) == 300
    assert {(r.cluster_id, r.cluster_size) for r in out} == {("c000", 300)}
