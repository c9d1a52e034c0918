"""Order checks on tables whose repeated and unknown ids are too many to broadcast."""

from __future__ import annotations

from shoplens import schemas
from shoplens.operators.quality import check_orders


def test_sound_orders_stay_out_of_the_joins(spark, capsys):
    order = lambda i, customer: (i, (customer, None, None, None, None, None, None), i, [])
    orders = spark.createDataFrame([order(i, 1) for i in range(50)] + [order(7, 1), order(60, 2), order(61, None)], schemas.ORDER)
    customers = spark.createDataFrame([(1, None, None, None, None, None, None)], schemas.CUSTOMER)
    statuses = spark.createDataFrame([(1, "Placed")], schemas.ORDER_STATUS)
    checked = check_orders(orders, customers, statuses)
    found = sorted((r["order_id"], r["reasons"][1:]) for r in checked.collect())
    expected = [(i, ["duplicate_order_id"] if i == 7 else []) for i in [*range(50), 7]]
    assert found == sorted([*expected, (60, ["unknown_customer"]), (61, ["unknown_customer"])])
    checked.explain()
    assert "Union" in capsys.readouterr().out
