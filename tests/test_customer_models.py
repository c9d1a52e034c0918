"""Recommendations and purchase rates on made-up shops with known answers."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from shoplens.operators import purchase_rates
from shoplens.sources.tables import read_table

ITEM = "struct<product_specs:struct<product:struct<product_id:bigint>>>"


def shop(spark, baskets):
    """Made-up orders: (order id, customer id, product ids)."""
    rows = [(o, (c,), [(((p,),),) for p in ids]) for o, c, ids in baskets]
    return spark.createDataFrame(rows, f"order_id bigint, customer struct<customer_id:bigint>, order_items array<{ITEM}>")


def stock(spark, ids, quantity=5):
    return spark.createDataFrame([((i,), quantity) for i in ids], "product struct<product_id:bigint>, quantity int")


def _likelihood(r, a, customers):
    return sum(math.lgamma(r + x) - math.lgamma(r) + r * math.log(a / (a + t)) + (x * math.log(t / (a + t)) if x else 0)
               for x, t in customers)


def test_rates_have_the_greatest_likelihood(spark):
    random = np.random.default_rng(4)
    days = random.uniform(0, 28, 800)
    customers = [(int(x), float(t)) for x, t in zip(random.poisson(random.gamma(0.7, 1 / 9, 800) * days), days)]
    r, a = purchase_rates.fit_rates(spark.createDataFrame(customers, "repeat_orders long, days double"))
    best = _likelihood(r, a, customers)
    for step in (1e-3, 1e-2, 0.3):
        around = [_likelihood(r * (1 + i * step), a * (1 + j * step), customers) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]
        assert best > max(around)
    slope = (_likelihood(r, a * 1.0001, customers) - _likelihood(r, a / 1.0001, customers)) / 2e-4
    assert abs(slope) < 1e-4 and 0.4 < r < 1.2


@pytest.mark.parametrize("again,want", [(1, 28 * 3 / 30), (0, 0.0)])
def test_one_rate_for_all_without_a_finite_optimum(spark, again, want):
    start = datetime(2024, 1, 1)
    orders = [(10 * c + i, (c,), start + timedelta(days=10 * i), "f", 10 * c + i) for c in range(3) for i in range(1 + again)]
    if not again:
        orders.append((99, (9,), start + timedelta(days=10), "f", 99))
    frame = spark.createDataFrame(orders, "order_id long, customer struct<customer_id:long>, arrived_at timestamp, source_file string, line_no long")
    found = purchase_rates.expected_repeat_orders(frame).collect()
    assert {r.repeat_orders for r in found} == {again} and all(r.expected_orders == pytest.approx(want) for r in found)
