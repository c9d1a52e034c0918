"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters.

* Distinct customers per address use HyperLogLog++ (``approx_count_distinct``)
  at 1% relative standard deviation.
* Order-value quantiles use Spark's Greenwald-Khanna based
  ``percentile_approx`` with accuracy 10000 (rank error at most 1/10000).
* Frequent products are first found by Spark's ``approx_top_k`` sketch; only
  these few candidates are then counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money
from shoplens.functions.literals import long_array

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct snapshot customer ids per snapshot address (null its own group)."""
    return (orders.groupBy(F.col("customer.address").alias("address"))
            .agg(F.approx_count_distinct("customer.customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def approx_order_total_quantiles(orders: DataFrame, quantiles=QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """(p, value) for each requested quantile of order value (0 for an empty order)."""
    values = orders.select(money.order_value().cast("double").alias("v"))
    qs = values.agg(F.percentile_approx("v", list(quantiles), accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in quantiles])
    return qs.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("value")))).select(
        F.col("p").cast("double"), F.col("value").cast("double"))


def approx_top_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all items, with their number of items.

    At most 1 / share products reach the share.  The sketch tracks so many ids
    that all of them are among its 2 / share first ones, whose ids fit a filter.
    """
    items = orders.select(F.explode("order_items.product_specs.product.product_id").alias("product_id"))
    candidates = math.ceil(2 / share)
    total, top = items.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(product_id, {candidates}, {50 * candidates})")).first()
    likely = items.where(F.array_contains(long_array([t.item for t in top or [] if t.item is not None]), F.col("product_id")))
    return (likely.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("approx_items"))
            .where(F.col("approx_items") >= share * total * (1 - 1e-12)))


APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = """
SELECT customer.address AS address, CAST(COUNT(DISTINCT customer.customer_id) AS DOUBLE) AS customers
FROM shop_orders GROUP BY 1
"""
