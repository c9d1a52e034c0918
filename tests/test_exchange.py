"""Round trips through comma-ended JSON lines, lookup folders and merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brute import classify, latest_per_key
from conftest import bag, tables
from shoplens import schemas
from shoplens.operators import merge
from shoplens.plans import exchange, merges
from shoplens.sources import feed, versions
from shoplens.sources.tables import read_table


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def test_export_lines_ingest_back_exactly(spark, data_dir, scratch):
    tables_dir = tables(data_dir, "odd")
    lines = exchange.export_json_lines(spark, tables_dir, scratch)
    assert all(r.line.endswith(",") for r in lines.limit(50).collect())
    kinds = {"customers": "customers", "products": "products", "shop_orders": "orders"}
    for table, kind in kinds.items():
        rows = lines.where(F.col("table") == table).select(
            F.lit(f"landing/{kind}/export.jsonl").alias("source_file"),
            F.monotonically_increasing_id().alias("line_no"),
            F.lit(None).cast("timestamp").alias("arrived_at"), F.col("line").alias("value"))
        valid, quarantine = feed.ingest_lines(rows, kind)
        assert quarantine.count() == 0
        back = valid.drop("source_file", "line_no")
        assert bag(back.collect()) == bag(read_table(spark, tables_dir, table).collect())


def test_overwrite_lookup_twice_keeps_one_copy(spark, data_dir, scratch):
    tables_dir = tables(data_dir, "sf0.01")
    first = exchange.overwrite_lookup_json(spark, tables_dir, scratch)
    want = bag(first.collect())
    second = exchange.overwrite_lookup_json(spark, tables_dir, scratch)
    assert bag(second.collect()) == want
    # Any reader of the folder sees each row once.
    assert spark.read.text(f"{scratch}/genders").count() == read_table(spark, tables_dir, "genders").count()


def test_ingest_lookup_lines_is_a_multiset_round_trip(spark, data_dir, scratch):
    tables_dir = tables(data_dir, "odd")
    got = exchange.ingest_lookup_lines(spark, tables_dir, scratch)
    want = []
    for kind, (name, key, label, _) in schemas.LOOKUPS.items():
        want += [(kind, r[0], r[1]) for r in read_table(spark, tables_dir, name).select(key, label).collect()]
    assert bag(got.collect()) == bag(want)


def _feed_rows(spark, tables_dir, kind):
    lines = read_table(spark, tables_dir, "feed_lines").where(
        F.col("source_file").startswith(f"landing/{kind}/")).collect()
    out = []
    for r in lines:
        status, obj = classify(r.value, kind)
        if status == "valid":
            out.append((r.arrived_at, r.source_file, r.line_no, obj))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_merge_matches_plain_python(spark, data_dir, scratch, scale):
    tables_dir = tables(data_dir, scale)
    root = os.path.join(scratch, "customers")
    merged = merges.upsert_customers_from_feed(spark, tables_dir, root)
    winners = latest_per_key(_feed_rows(spark, tables_dir, "customers"), lambda o: o["customer_id"])
    stored = [r for r in read_table(spark, tables_dir, "customers").collect() if r.customer_id not in winners]
    want = [(r.customer_id, r.name.first_name if r.name else None, r.name.last_name if r.name else None,
             r.email, r.contact_no, r.address, r.age, r.gender_id, False) for r in stored]
    want += [(o["customer_id"], o["name"]["first_name"], o["name"]["last_name"], o["email"], o["contact_no"],
              o["address"], o["age"], o["gender_id"], True) for o in winners.values()]
    assert bag(merged.collect()) == bag(want)
    again = merges.upsert_customers_from_feed(spark, tables_dir, root)
    assert bag(again.collect()) == bag(merged.collect())


def test_product_merge_keys_on_the_variant(spark, data_dir, scratch):
    tables_dir = tables(data_dir, "odd")
    merged = merges.upsert_products_from_feed(spark, tables_dir, os.path.join(scratch, "p"))
    winners = latest_per_key(_feed_rows(spark, tables_dir, "products"),
                             lambda o: (o["product"]["product_id"], o["product"]["size_id"], o["product"]["color"]))
    from_feed = merged.where("from_feed").count()
    assert from_feed == len(winners)
    stored = read_table(spark, tables_dir, "products").collect()
    kept = [r for r in stored if (r.product.product_id, r.product.size_id, r.product.color) not in winners]
    assert merged.count() == len(kept) + len(winners)


def test_order_merge_counts(spark, data_dir, scratch):
    tables_dir = tables(data_dir, "sf0.01")
    merged = merges.upsert_orders_from_feed(spark, tables_dir, os.path.join(scratch, "o"))
    winners = latest_per_key(_feed_rows(spark, tables_dir, "orders"), lambda o: o["order_id"])
    stored = read_table(spark, tables_dir, "shop_orders").select("order_id").collect()
    kept = [r for r in stored if r.order_id not in winners]
    assert merged.count() == len(kept) + len(winners)
    assert merged.where("from_feed").count() == len(winners)


def test_unfinished_version_is_ignored_and_skipped(spark, scratch):
    root = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, "a")], "id int, label string")
    first = versions.next_path(spark, root)
    df.write.parquet(first)
    os.makedirs(os.path.join(root, "v=2"))  # a write that died before committing
    assert versions.versions(spark, root) == [1]
    assert versions.current_path(spark, root).endswith("v=1")
    assert versions.next_path(spark, root).endswith("v=3")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_merge_content_matches_plain_python(spark, data_dir, scratch, scale):
    from decimal import Decimal
    tables_dir = tables(data_dir, scale)
    merged = merges.upsert_orders_from_feed(spark, tables_dir, os.path.join(scratch, "orders"))
    winners = latest_per_key(_feed_rows(spark, tables_dir, "orders"), lambda o: o["order_id"])

    def total(items):
        return float(sum((Decimal(str(float(i["product_specs"]["price"]))).quantize(Decimal("0.01"))
                          * i["quantity"] for i in items), Decimal(0)))

    want = []
    for r in read_table(spark, tables_dir, "shop_orders").collect():
        if r.order_id not in winners:
            items = [i.asDict(True) for i in r.order_items]
            want.append((r.order_id, r.customer.customer_id, r.payment_id, len(items), total(items), False))
    for o in winners.values():
        want.append((o["order_id"], o["customer"]["customer_id"], o["payment_id"], len(o["order_items"]),
                     total(o["order_items"]), True))
    assert bag(merged.collect()) == bag(want)


def test_a_merge_shuffles_only_rows_that_may_be_replaced(spark, capsys):
    stored = spark.range(1000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("key"), F.lit("old").alias("text"))
    winners = spark.createDataFrame([(3, "new"), (None, "new"), (5000, "new")], "key int, text string")
    merged = merge.upsert(stored, winners, lambda df: [df["key"]], ["key", "text"])
    merged.explain()
    assert "_bits" in capsys.readouterr().out
    found = {(r["key"], r["text"], r["from_feed"]) for r in merged.collect()}
    kept = {(i, "old", False) for i in range(1000) if i % 50 and i != 3}
    assert merged.count() == len(found) and found == kept | {(3, "new", True), (None, "new", True), (5000, "new", True)}
