"""Product variants that open orders need more of than the shop holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_STATUSES = (1, 2)
"""Confirmed and processed: ordered, not yet shipped."""


def restock_needs(orders: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, size_id, color, open_units, stock, shortage) where open units exceed the stock.

    Rows stored twice count once.  Only orders with open items are compared
    whole for that; a variant missing from the products has no stock.
    """
    is_open = lambda item: item["order_status_id"].isin(*OPEN_STATUSES)
    items = (orders.where(F.exists("order_items", is_open)).distinct()
             .select(F.explode(F.filter("order_items", is_open)).alias("item")))
    needed = (items.groupBy("item.product_specs.product.product_id", "item.product_specs.product.size_id",
                            "item.product_specs.product.color")
              .agg(F.sum("item.quantity").alias("open_units")))
    held = (products.distinct().groupBy(F.col("product.product_id").alias("_id"), F.col("product.size_id").alias("_size"),
                                        F.col("product.color").alias("_color"))
            .agg(F.sum("quantity").alias("_stock")))
    same = (F.col("product_id").eqNullSafe(F.col("_id")) & F.col("size_id").eqNullSafe(F.col("_size"))
            & F.col("color").eqNullSafe(F.col("_color")))
    stock = F.coalesce("_stock", F.lit(0).cast("long"))
    return (needed.join(held, same, "left").where(F.col("open_units") > stock)
            .select("product_id", "size_id", "color", "open_units", stock.alias("stock"),
                    (F.col("open_units") - stock).alias("shortage")))


RESTOCK_NEEDS_SQL = """
WITH items AS (SELECT UNNEST(order_items) AS i FROM (SELECT DISTINCT * FROM shop_orders)),
needed AS (SELECT i.product_specs.product.product_id AS product_id, i.product_specs.product.size_id AS size_id,
                  i.product_specs.product.color AS color, SUM(i.quantity) AS open_units
           FROM items WHERE i.order_status_id IN (1, 2) GROUP BY ALL),
held AS (SELECT product.product_id AS pid, product.size_id AS sid, product.color AS col, SUM(quantity) AS stock
         FROM (SELECT DISTINCT * FROM products) GROUP BY ALL)
SELECT product_id, size_id, color, CAST(open_units AS BIGINT) AS open_units,
       CAST(COALESCE(stock, 0) AS BIGINT) AS stock, CAST(open_units - COALESCE(stock, 0) AS BIGINT) AS shortage
FROM needed LEFT JOIN held ON product_id IS NOT DISTINCT FROM pid AND size_id IS NOT DISTINCT FROM sid
  AND color IS NOT DISTINCT FROM col
WHERE open_units > COALESCE(stock, 0)
"""
