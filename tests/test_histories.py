"""Histories, prices, stock and flat tables against plain Python over the stored tables."""

from __future__ import annotations

import statistics
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brute import classify
from conftest import bag, tables
from shoplens.operators import normalise
from shoplens.plans import analytics, exchange, histories, merges
from shoplens.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def landed(spark, tables_dir, kind):
    """(arrived_at, source_file, line_no, record) of every valid line, in order of arrival."""
    lines = read_table(spark, tables_dir, "feed_lines").where(F.col("source_file").startswith(f"landing/{kind}/")).collect()
    parsed = [(r, classify(r.value or "", kind)) for r in lines]
    return sorted(((r.arrived_at, r.source_file, r.line_no, obj) for r, (state, obj) in parsed if state == "valid"),
                  key=lambda r: r[:3])


def variant(product):
    return product["product_id"], product["size_id"], product["color"]


@pytest.mark.parametrize("scale", SCALES)
def test_customer_history(spark, data_dir, tmp_path, scale):
    tables_dir = tables(data_dir, scale)
    flat = lambda c: (c["customer_id"], c["name"] and c["name"]["first_name"], c["name"] and c["name"]["last_name"], c["email"],
                      c["contact_no"], c["address"], c["age"], c["gender_id"])
    starts = defaultdict(list)
    for at, _, _, obj in landed(spark, tables_dir, "customers"):
        versions = starts[obj["customer_id"]]
        if not versions or versions[-1][1] != flat(obj):
            versions.append((at, flat(obj)))
    want = [(*record, None, starts[record[0]][0][0] if starts[record[0]] else None) for record in
            {flat(r.asDict(True)) for r in read_table(spark, tables_dir, "customers").collect()}]
    for versions in starts.values():
        want += [(*record, at, versions[i + 1][0] if i + 1 < len(versions) else None) for i, (at, record) in enumerate(versions)]
    got = histories.customer_history(spark, tables_dir, str(tmp_path / "out")).collect()
    assert bag(got) == bag([(*row, row[-1] is None) for row in want])
    assert exchange.quarantine_of(spark, str(tmp_path / "out")).count() > 0


@pytest.mark.parametrize("scale", SCALES)
def test_price_at_order_time(spark, data_dir, scale):
    tables_dir = tables(data_dir, scale)
    stored = defaultdict(list)
    for r in read_table(spark, tables_dir, "products").collect():
        stored[variant(r.product)].append(r.price)
    changes = defaultdict(list)
    for at, _, _, obj in landed(spark, tables_dir, "products"):
        changes[variant(obj["product"])].append((at, float(obj["price"])))
    cents = lambda price: round(Decimal(repr(price)), 2)
    want = []
    for at, file, line, order in landed(spark, tables_dir, "orders"):
        for i, item in enumerate(order["order_items"], 1):
            key, charged = variant(item["product_specs"]["product"]), float(item["product_specs"]["price"])
            price = next((p for t, p in reversed(changes[key]) if t <= at), min(stored[key], default=None))
            over = None if price is None else float((cents(charged) - cents(price)) * item["quantity"])
            want.append((file, line, i, order["order_id"], *key, charged, price, over))
    assert bag(histories.price_at_order_time(spark, tables_dir).collect()) == bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_allocate_stock(spark, data_dir, scale):
    tables_dir = tables(data_dir, scale)
    left = defaultdict(int)
    for r in read_table(spark, tables_dir, "products").distinct().collect():
        left[variant(r.product)] += r.quantity
    left = defaultdict(int, {key: max(units, 0) for key, units in left.items()})
    seen, want = set(), []
    for _, _, _, order in landed(spark, tables_dir, "orders"):
        if order["order_id"] in seen:
            continue
        seen.add(order["order_id"])
        for i, item in enumerate(order["order_items"], 1):
            if item["order_status_id"] in (1, 2) and item["quantity"] >= 1:
                key, units = variant(item["product_specs"]["product"]), item["quantity"]
                given = min(units, left[key])
                left[key] -= given
                want.append((order["order_id"], i, *key, units, given, units - given))
    assert bag(histories.allocate_stock(spark, tables_dir).collect()) == bag(want)


def test_feed_anomalies(spark, data_dir):
    tables_dir = tables(data_dir, "odd")
    counts = defaultdict(int)
    for r in read_table(spark, tables_dir, "feed_lines").collect():
        counts[r.source_file.split("/")[1], r.arrived_at.replace(minute=0, second=0, microsecond=0)] += 1
    first, last = min(h for _, h in counts), max(h for _, h in counts)
    hours = [first + timedelta(hours=i) for i in range(int((last - first).total_seconds() // 3600) + 1)]
    want = []
    for kind in {k for k, _ in counts}:
        for hour in hours:
            same = [counts.get((kind, h), 0) for h in hours if h.hour == hour.hour]
            middle = statistics.median(same)
            spread = max(1.4826 * statistics.median(abs(n - middle) for n in same), 1)
            lines = counts.get((kind, hour), 0)
            want.append((kind, hour, lines, float(middle), float(spread), abs(lines - middle) > 3 * spread))
    assert bag(exchange.feed_anomalies(spark, tables_dir).collect()) == bag(want)


def test_orders_find_their_versions_without_a_shuffle(spark, data_dir):
    orders = read_table(spark, tables(data_dir, "sf0.001"), "shop_orders")
    versions = orders.select(F.lit(-1).cast("long").alias("customer_key"), F.col("customer").alias("snapshot"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the versions were a large table
    try:
        plan = normalise._keyed(orders, "customer", versions, "customer_key")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("shared", [False, True])
def test_flat_tables_join_to_the_orders_again(spark, data_dir, tmp_path, monkeypatch, shared):
    if shared:  # with three hashes for all versions, nearly all of them need a key of their own
        monkeypatch.setattr(normalise, "_hash", lambda snapshot: F.pmod(F.xxhash64(snapshot), F.lit(3)))
    orders = read_table(spark, tables(data_dir, "odd" if not shared else "sf0.001"), "shop_orders")
    normalise.normalise_orders(orders, str(tmp_path / "flat"))
    back = normalise.nested_orders(spark, str(tmp_path / "flat"))
    changed = orders.exceptAll(back.select(*orders.columns))
    assert changed.count() == 0 and back.count() == orders.count()
    for name, key in (("customer_versions", "customer_key"), ("product_versions", "product_key"), ("orders", "order_key")):
        table = spark.read.parquet(str(tmp_path / "flat" / name))
        assert table.select(key).distinct().count() == table.count()


@pytest.mark.parametrize("scale", SCALES)
def test_key_figures_by_day(spark, data_dir, tmp_path, scale):
    tables_dir = tables(data_dir, scale)
    cents = lambda items: sum(round(Decimal(repr(float(p))), 2) * n for p, n in items)
    held = defaultdict(list)
    for r in read_table(spark, tables_dir, "shop_orders").collect():
        held[r.order_id].append((r.customer.customer_id, cents((i.product_specs.price, i.quantity) for i in r.order_items)))
    lines = landed(spark, tables_dir, "orders")
    want, day, last = [], lines[0][0].date(), lines[-1][0].date()
    while day <= last:
        for at, _, _, order in lines:
            if at.date() == day:
                value = cents((i["product_specs"]["price"], i["quantity"]) for i in order["order_items"])
                held[order["order_id"]] = [(order["customer"]["customer_id"], value)]
        counts, spend = defaultdict(int), defaultdict(Decimal)
        for customer, value in (row for rows in held.values() for row in rows):
            counts[customer] += 1
            spend[customer] += value
        again = sum(n > 1 for n in counts.values())
        want.append((day, sum(counts.values()), len(counts), again, again * 100 / len(counts),
                     sum(s >= 500000 for s in spend.values()), float(sum(spend.values()))))
        day += timedelta(days=1)
    got = merges.key_figures_by_day(spark, tables_dir, str(tmp_path / "out"))
    assert bag(got.collect()) == bag(want)
    assert merges.read_current(spark, str(tmp_path / "out" / "shop_orders")).count() == want[-1][1]


def test_restock_needs(spark, data_dir):
    tables_dir = tables(data_dir, "odd")
    stock, needed = defaultdict(int), defaultdict(int)
    for r in read_table(spark, tables_dir, "products").distinct().collect():
        stock[variant(r.product)] += r.quantity
    for order in read_table(spark, tables_dir, "shop_orders").distinct().collect():
        for item in order.order_items:
            if item.order_status_id in (1, 2):
                needed[variant(item.product_specs.product)] += item.quantity
    want = [(*key, units, stock[key], units - stock[key]) for key, units in needed.items() if units > stock[key]]
    assert bag(analytics.restock_needs(spark, tables_dir).collect()) == bag(want)
