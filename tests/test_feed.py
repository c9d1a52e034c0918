"""Feed parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brute import classify
from conftest import tables
from shoplens import schemas
from shoplens.sources import feed
from shoplens.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", ["customers", "products", "orders"])
def test_validity_matches_plain_python(spark, data_dir, scale, kind):
    lines = read_table(spark, tables(data_dir, scale), "feed_lines")
    parsed = feed.parse_lines(lines, kind)
    got = {(r.source_file, r.line_no): ("blank" if r.blank else "valid" if r.valid else "invalid")
           for r in parsed.select("source_file", "line_no", "blank", "valid").collect()}
    rows = lines.where(F.col("source_file").startswith(f"landing/{kind}/")).collect()
    want = {(r.source_file, r.line_no): classify(r.value, kind)[0] for r in rows}
    assert got == want
    valid, quarantine = feed.ingest_lines(lines, kind)
    blank = sum(1 for v in want.values() if v == "blank")
    assert valid.count() + quarantine.count() + blank == len(rows)


# Lines made up for the test: odd spacing, wrong types, truncation, escapes and extra fields.
ODD_LINES = [
    ('{"customer_id": 1, "name": {"first_name": "A", "last_name": "B"}, "email": null, '
     '"contact_no": 6000000001, "address": "x", "age": 30, "gender_id": 1},', "valid"),
    ('   {"customer_id": 2, "name": {"first_name": "\\u00d8ka", "last_name": " B"}, "email": " E ", '
     '"contact_no": 6000000002, "address": null, "age": 30, "gender_id": 9, "coupon": "X"} , ', "valid"),
    ('{"customer_id": "3", "name": {"first_name": "A", "last_name": "B"}, "email": null, '
     '"contact_no": 6000000003, "address": "x", "age": 30, "gender_id": 1},', "invalid"),
    ('{"customer_id": 4, "name": {"first_name": "A"}, "email": null, '
     '"contact_no": 6000000004, "address": "x", "age": 30, "gender_id": 1},', "invalid"),
    ('{"customer_id": 5, "name": {"first_name": "A", "last_name": "B"}, "email": 5, '
     '"contact_no": 6000000005, "address": "x", "age": 30, "gender_id": 1},', "invalid"),
    ('{"customer_id": 6, "name": {"first_name": "A", "last_name": "B"}, "email": null, '
     '"contact_no": 6000000006, "address": "x", "age": 3000000000, "gender_id": 1},', "invalid"),
    ('{"customer_id": 7, "name": {"first_name": "A", "last_name": "B"}, "email": null, '
     '"contact_no": 6000000007, "address": "x", "age": 30.0, "gender_id": 1},', "invalid"),
    ('{"customer_id": 8, "name": {"first_name": "A", "last_na', "invalid"),
    ("   \t ", "blank"),
    ("[1, 2],", "invalid"),
    ('{"customer_id": 9, "name": null, "email": null, "contact_no": 6000000009, '
     '"address": "x", "age": 30, "gender_id": 1},', "invalid"),
]


def test_odd_customer_lines(spark):
    rows = [("landing/customers/made-up.jsonl", i + 1, None, text) for i, (text, _) in enumerate(ODD_LINES)]
    lines = spark.createDataFrame(rows, schemas.FEED)
    parsed = feed.parse_lines(lines, "customers").orderBy("line_no").collect()
    got = ["blank" if r.blank else "valid" if r.valid else "invalid" for r in parsed]
    assert got == [status for _, status in ODD_LINES]
    assert [classify(text, "customers")[0] for text, _ in ODD_LINES] == got
    second = parsed[1].record
    assert second.name.first_name == "Øka" and second.name.last_name == " B" and second.email == " E "


def test_orders_without_items_read_as_empty(spark):
    text = ('{"order_id": 1, "customer": {"customer_id": 1, "name": {"first_name": "A", "last_name": "B"}, '
            '"email": null, "contact_no": 6000000001, "address": "x", "age": 30, "gender_id": 1}, '
            '"payment_id": 1},')
    lines = spark.createDataFrame([("landing/orders/made-up.jsonl", 1, None, text)], schemas.FEED)
    valid, quarantine = feed.ingest_lines(lines, "orders")
    assert quarantine.count() == 0
    assert valid.first().order_items == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_value_by_week_matches_plain_python(spark, data_dir, scale):
    import datetime as dt
    from decimal import Decimal
    from shoplens.operators.feed_trends import order_value_by_week
    lines = read_table(spark, tables(data_dir, scale), "feed_lines")
    want = {}
    for r in lines.where(F.col("source_file").startswith("landing/orders/")).collect():
        status, obj = classify(r.value, "orders")
        if status != "valid":
            continue
        at = r.arrived_at.astimezone(dt.timezone.utc)
        monday = (at - dt.timedelta(days=at.weekday())).replace(hour=0, minute=0, second=0, microsecond=0)
        w = want.setdefault(monday, [0, set(), set(), Decimal(0)])
        w[0] += 1
        w[1].add(obj["order_id"])
        w[2].add(obj["customer"]["customer_id"])
        w[3] += sum(Decimal(str(float(i["product_specs"]["price"]))).quantize(Decimal("0.01")) * i["quantity"]
                    for i in obj["order_items"])
    got = {r.week_start.astimezone(dt.timezone.utc): (r.order_lines, r.orders, r.customers, r.order_value)
           for r in order_value_by_week(lines).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2]), float(v[3])) for k, v in want.items()}


def test_any_leading_white_space_is_trimmed(spark):
    # Made-up line after a form feed, a vertical tab and a blank.
    line = '\x0c\x0b {"product":{"product_id":1,"size_id":2,"color":"Red"},"product_name":"Shirt","brand":"B",' \
           '"material":"m","price":5.0,"quantity":1,"availability_status":1},'
    lines = spark.createDataFrame([("landing/products/a.json", 1, line)], "source_file string, line_no long, value string")
    valid, quarantine = feed.ingest_lines(lines, "products")
    assert [r.product.product_id for r in valid.collect()] == [1]
    assert quarantine.count() == 0


def test_a_filter_on_validity_parses_each_line_once(spark, capsys):
    # Made-up line of a made-up file.
    lines = spark.createDataFrame([("landing/orders/a.jsonl", 1, "{},")], "source_file string, line_no long, value string")
    feed.parse_lines(lines, "orders").where("valid").select("record.order_id").explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("from_json(VariantType") == 1
