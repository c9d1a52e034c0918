"""Generated data: ranges, unique ids, snapshots, and the stream equal to the batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import bag, tables
from shoplens.operators import generate
from shoplens.plans.feeds import order_feed_stream
from shoplens.sources.tables import read_table


def test_unique_ids_are_a_permutation(spark):
    for n in (1, 7, 100, 1001):
        ids = sorted(r.id for r in generate.unique_ids(spark, n, seed=5).collect())
        assert ids == list(range(1, n + 1))


def test_customers_and_products_in_range(spark):
    c = generate.generate_customers(spark, 200, seed=1)
    stats = c.agg(F.min("age"), F.max("age"), F.min("contact_no"), F.max("contact_no"),
                  F.min("gender_id"), F.max("gender_id"), F.count_distinct("customer_id")).first()
    assert 18 <= stats[0] and stats[1] <= 80 and 6000000000 <= stats[2] and stats[3] <= 9999999999
    assert 1 <= stats[4] and stats[5] <= 3 and stats[6] == 200
    p = generate.generate_products(spark, 300, seed=1)
    assert p.where((F.col("quantity") == 0) != (F.col("availability_status") == 0)).count() == 0
    assert {r[0] for r in p.select("product.size_id").distinct().collect()} <= set(generate.SIZE_IDS)
    assert p.where(~F.col("price").between(899, 3999)).count() == 0


def test_orders_follow_the_rules_and_ignore_partitioning(spark):
    customers = generate.generate_customers(spark, 40, seed=2)
    products = generate.generate_products(spark, 60, seed=2)
    orders = generate.generate_orders(customers, products, 150, seed=2)
    rows = orders.collect()
    assert sorted(r.order_id for r in rows) == list(range(1, 151))
    cust = {r.customer_id: r for r in customers.collect()}
    orderable = {tuple(r) for r in products.where(F.col("product.size_id").between(1, 6)
                                                  & (F.col("quantity") >= 1)).collect()}
    for r in rows:
        assert r.payment_id == r.order_id and 1 <= len(r.order_items) <= 6
        assert r.customer == cust[r.customer.customer_id]
        for item in r.order_items:
            assert tuple(item.product_specs) in orderable
            assert 1 <= item.quantity <= item.product_specs.quantity + 1 and 1 <= item.order_status_id <= 8
    again = generate.generate_orders(customers.repartition(7), products.repartition(3), 150, seed=2)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_order_feed_grows_with_the_customers(spark, data_dir):
    tables_dir = tables(data_dir, "sf0.001")
    lines = order_feed_stream(spark, tables_dir, rows_per_batch=100)
    n = read_table(spark, tables_dir, "customers").count()
    assert sorted(r.order_id for r in lines.collect()) == list(range(1, n + 1))


def test_order_items_for_given_ids(spark):
    products = generate.generate_products(spark, 40, seed=3)
    ids = spark.range(1, 21).withColumnRenamed("id", "order_id")
    items = generate.generate_order_items(ids, products, seed=3).collect()
    assert sorted(r.order_id for r in items) == list(range(1, 21))
    assert all(1 <= len(r.order_items) <= 6 for r in items)


def test_a_batch_of_orders_broadcasts_only_numbers(spark, monkeypatch):
    pools = generate.order_pools(generate.generate_customers(spark, 20), generate.generate_products(spark, 40))
    positions = spark.range(30).withColumnRenamed("id", "position")
    sent, broadcast = [], F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: broadcast(sent.append(df) or df))
    few = generate.orders_at(positions, pools, 30, few=True)
    assert len(sent) == 2 and {kind for df in sent for _, kind in df.dtypes} <= {"int", "bigint"}
    assert bag(few.collect()) == bag(generate.orders_at(positions, pools, 30).collect())
