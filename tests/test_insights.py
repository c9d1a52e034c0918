"""Approximate answers within their stated bounds; clusters and models checked plainly."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from brute import WHITESPACE
from conftest import duck, tables
from shoplens import schemas
from shoplens.operators import graphs, sketches
from shoplens.sources.tables import read_table

VALUE_SQL = ("SELECT CAST(COALESCE(list_sum(list_transform(order_items, lambda i: "
             "CAST(i.product_specs.price AS DECIMAL(18,2)) * i.quantity)), 0) AS DOUBLE) FROM shop_orders")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, data_dir, scale):
    tables_dir = tables(data_dir, scale)
    orders = read_table(spark, tables_dir, "shop_orders")
    con = duck(tables_dir)
    est = {r[0]: r[1] for r in sketches.approx_distinct_customers(orders).collect()}
    exact = dict(con.execute(sketches.APPROX_DISTINCT_CUSTOMERS_EXACT_SQL).fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    values = sorted(r[0] for r in con.execute(VALUE_SQL).fetchall())

    def quantile(q):
        return values[max(0, math.ceil(q * len(values)) - 1)]
    for row in sketches.approx_order_total_quantiles(orders).collect():
        assert quantile(row.p - 0.01) <= row.value <= quantile(row.p + 0.01)

    counts = dict(con.execute("SELECT p, COUNT(*) FROM (SELECT UNNEST(order_items).product_specs.product.product_id "
                              "AS p FROM shop_orders) GROUP BY 1").fetchall())
    n = sum(counts.values())
    for share in (0.01, 0.002):
        top = {r.product_id: r.approx_items for r in sketches.approx_top_products(orders, share).collect()}
        assert all(p in top for p, c in counts.items() if c >= share * n)
        assert all(counts[p] >= (share - 0.001) * n and counts[p] - 0.001 * n <= v <= counts[p]
                   for p, v in top.items())


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for cid, phone, email in rows:
        find(cid)
        keys = [("p", phone)] if phone is not None else []
        if email is not None:
            keys.append(("e", email.strip(WHITESPACE).lower()))
        for key in keys:
            if key in owner:
                a, b = find(cid), find(owner[key])
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = cid
    return {cid: find(cid) for cid, _, _ in rows}


def test_identity_clusters_on_made_up_chain(spark):
    # Made-up customers: 5-3 share a phone, 3-9 an email up to case and spaces, 9-1 another phone.
    rows = [(5, 6000000001, "a@x.test"), (3, 6000000001, " B@X.test"), (9, 6000000002, "b@x.test"),
            (1, 6000000002, None), (7, 6000000007, None), (7, 6000000007, None), (8, 6000000008, "a@x.test ")]
    customers = spark.createDataFrame([(c, ("F", "L"), e, p, "x", 30, 1) for c, p, e in rows], schemas.CUSTOMER)
    got = {r.customer_id: r.cluster_id for r in graphs.customer_identity_clusters(customers).collect()}
    assert got == {5: 1, 3: 1, 9: 1, 1: 1, 8: 1, 7: 7}
    assert got == union_find_clusters(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_dir, scale):
    customers = read_table(spark, tables(data_dir, scale), "customers")
    got = {r.customer_id: r.cluster_id for r in graphs.customer_identity_clusters(customers).collect()}
    rows = [(r.customer_id, r.contact_no, r.email) for r in customers.collect()]
    assert got == union_find_clusters(rows)


def test_identity_clusters_on_a_long_chain(spark):
    # Made-up chain: customer i shares a phone with i+1 (odd i) or an email with i+1 (even i).
    n = 64
    rows = []
    for i in range(1, n + 1):
        phone = 6000000000 + (i + 1) // 2
        email = f"m{i // 2}@x.test"
        rows.append((i, phone, email))
    customers = spark.createDataFrame([(c, ("F", "L"), e, p, "x", 30, 1) for c, p, e in rows], schemas.CUSTOMER)
    got = {r.customer_id: r.cluster_id for r in graphs.customer_identity_clusters(customers).collect()}
    assert got == union_find_clusters(rows)
    assert set(got.values()) == {1}


@pytest.mark.parametrize("block", [2, 3])
def test_frequent_pairs_block_path_matches_sql(spark, data_dir, block):
    tables_dir = tables(data_dir, "sf0.01")
    got = graphs.frequent_product_pairs(read_table(spark, tables_dir, "shop_orders"), block=block).collect()
    want = duck(tables_dir).execute(graphs.FREQUENT_PRODUCT_PAIRS_SQL).fetchall()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_links_of_a_busy_id_stay_spread_over_tasks(spark):
    hub = spark.range(1, 40_001, numPartitions=8).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    others = spark.range(50_000, 130_000, 2, numPartitions=8).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    links = hub.select(F.col("b").alias("a"), F.col("a").alias("b")).union(others)
    joined = graphs.with_least(links, links.count())
    sizes = [r.n for r in joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(sizes) == links.count() and max(sizes) < 0.3 * sum(sizes)
    found = graphs.connected_components(links)
    assert found.where("component = 0").count() == 40_001
    assert found.where("id > 40000 and component != id - id % 2").count() == 0


@pytest.fixture()
def seven_tasks(spark, monkeypatch):
    """700 orders of three products each, for which pairs are formed in seven tasks."""
    monkeypatch.setattr(graphs, "ORDERS_PER_TASK", 100)
    items = "transform(array(id % 5, id % 7 + 5, 20), p -> struct(struct(struct(p AS product_id) AS product) AS product_specs))"
    return spark.range(700).select(F.col("id").alias("order_id"), F.expr(items).alias("order_items"))


SEVEN = r"hashpartitioning\(order_id#\d+L?, 7\)"


def test_tasks_that_form_pairs_grow_in_number_not_in_orders(seven_tasks, capsys):
    pairs = graphs.frequent_product_pairs(seven_tasks)
    pairs.explain()
    assert re.search(SEVEN, capsys.readouterr().out)
    want = Counter(p for i in range(700) for p in combinations((i % 5, i % 7 + 5, 20), 2))
    assert {(r["product_a"], r["product_b"]): r["orders"] for r in pairs.collect()} == want


def test_lift_forms_its_pairs_in_as_many_tasks(seven_tasks, capsys):
    lift = graphs.product_pair_lift(seven_tasks)
    lift.explain()
    assert re.search(SEVEN, capsys.readouterr().out)
    assert lift.count() == 5 * 7 + 5 + 7 and all(r["lift"] == pytest.approx(1) for r in lift.collect())
