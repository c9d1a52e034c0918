"""Figures drawn from made-up feed lines, whose right answers are worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime
from shoplens import schemas
from shoplens.operators import feed_trends
from shoplens.sources.tables import read_table

CUSTOMER = {"name": {"first_name": "F", "last_name": "L"}, "email": None, "contact_no": 6000000001,
            "address": "x", "age": 30, "gender_id": 1}


def _lines(spark, kind, rows):
    """Made-up lines: (file, line number, arrival, record)."""
    return spark.createDataFrame([(f"landing/{kind}/{f}.json", n, at, json.dumps(r) + ",") for f, n, at, r in rows],
                                 schemas.FEED)


def test_customers_return_in_later_weeks(spark):
    order = lambda oid, cid: {"order_id": oid, "customer": CUSTOMER | {"customer_id": cid}, "payment_id": oid}
    week1, sunday, week3 = datetime(2024, 1, 1), datetime(2024, 1, 7, 23, 59), datetime(2024, 1, 15)
    lines = _lines(spark, "orders", [
        ("a", 1, week1, order(1, 10)), ("a", 2, sunday, order(2, 10)), ("b", 1, week1, order(3, 20)),
        ("c", 1, week3, order(4, 10)), ("c", 2, week3, order(3, 20)),  # order 3 lands again: no new order
        ("c", 3, week3, order(5, 30))])
    got = {tuple(r) for r in feed_trends.weekly_cohort_retention(lines).collect()}
    assert got == {(date(2024, 1, 1), 0, 2, 2, 100.0), (date(2024, 1, 1), 2, 2, 1, 50.0),
                   (date(2024, 1, 15), 0, 1, 1, 100.0)}


def test_the_last_product_name_wins(spark):
    def product(pid, name, size):
        return {"product": {"product_id": pid, "size_id": size, "color": "Red"}, "product_name": name, "brand": "B",
                "material": "m", "price": 5, "quantity": 1, "availability_status": 1}
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    lines = _lines(spark, "products", [
        ("b", 1, late, product(1, None, 2)), ("a", 9, late, product(1, "Shirt", 1)),
        ("a", 1, early, product(2, "Jeans", 1)), ("a", 2, early, product(2, "Skirt", 1))])
    assert {tuple(r) for r in feed_trends.latest_product_names(lines).collect()} == {(1, None), (2, "Skirt")}
