"""Order analytics: order values, customer spend, retention and product sales.

Every order row counts, repeated rows and repeated order ids included; an
item's sales value is its units bought times its embedded price, whatever
its status.  Sums are exact decimals turned into doubles last (see
:mod:`shoplens.functions.money`).

Per-order values fold the item arrays in place (no explode, no shuffle).
Per-customer and per-product results aggregate with map-side partial
aggregation, so a customer or product holding a large share of all rows
does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money


def order_facts(orders: DataFrame) -> DataFrame:
    """One row per order row: order_id, customer_id and the exact order value."""
    return orders.select(
        "order_id",
        F.col("customer.customer_id").alias("customer_id"),
        money.order_value().alias("value"))


def order_totals(orders: DataFrame) -> DataFrame:
    """Value of every order row (repeats kept); 0 for an order without items."""
    return order_facts(orders).select("order_id", F.col("value").cast("double").alias("order_total"))


def order_total(orders: DataFrame, order_id: int = 82) -> DataFrame:
    """Value of each stored row of one order id; the filter reaches the scan."""
    return order_totals(orders.where(F.col("order_id") == F.lit(order_id)))


def _spend(orders: DataFrame) -> DataFrame:
    return (order_facts(orders).groupBy("customer_id")
            .agg(F.sum("value").alias("spend")))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Total spend per snapshot customer id, over all its order rows."""
    return _spend(orders).select("customer_id", F.col("spend").cast("double").alias("total_spend"))


def customer_totals(orders: DataFrame) -> DataFrame:
    """(customer_id, order_count, spend) in one pass, for reports that need several figures per customer."""
    return order_facts(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"), F.sum("value").alias("spend"))


def premium_among(customers: DataFrame, threshold: float = 500000) -> DataFrame:
    """Those of ``customers (customer_id, spend)`` whose exact spend is at least ``threshold``."""
    bound = F.lit(str(threshold)).cast(money.AMOUNT)
    return customers.where(F.col("spend") >= bound).select("customer_id", F.col("spend").cast("double").alias("total_spend"))


def premium_customers(orders: DataFrame, threshold: float = 500000) -> DataFrame:
    """Customers whose exact total spend is at least ``threshold``."""
    return premium_among(_spend(orders), threshold)


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Number of order rows (not distinct ids) per snapshot customer id."""
    return (orders.groupBy(F.col("customer.customer_id").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def retention_rate(orders: DataFrame) -> DataFrame:
    """(total_customers, repeat_customers, retention_rate) over all time."""
    return retention_among(orders_per_customer(orders))


def retention_among(counts: DataFrame) -> DataFrame:
    """The retention figures of ``counts (customer_id, order_count)``.

    The rate is repeat * 100 / total as a double, null when nobody ordered.
    Both counts come from one pass over the per-customer counts.
    """
    agg = counts.agg(F.count(F.lit(1)).alias("total_customers"),
                     F.count(F.when(F.col("order_count") > 1, True)).alias("repeat_customers"))
    return agg.select(
        F.col("total_customers").cast("bigint"),
        F.col("repeat_customers").cast("bigint"),
        F.when(F.col("total_customers") > 0,
               F.col("repeat_customers").cast("double") * F.lit(100.0)
               / F.col("total_customers").cast("double")).alias("retention_rate"))


def order_items_flat(orders: DataFrame, *extra: str) -> DataFrame:
    """One row per item with product_id, product_name, units and price.

    The item fields are taken as leaf arrays and zipped, which keeps nested
    column pruning; ``extra`` names top-level order columns to carry along.
    """
    arrays = orders.select(
        *extra,
        F.col("order_items.product_specs.product.product_id").alias("product_id"),
        F.col("order_items.product_specs.product_name").alias("product_name"),
        F.col("order_items.quantity").alias("units"),
        F.col("order_items.product_specs.price").alias("price"))
    return arrays.select(*extra, F.inline(F.arrays_zip("product_id", "product_name", "units", "price")))


def order_line_sales(orders: DataFrame) -> DataFrame:
    """One sales row per order item: units times embedded price."""
    items = order_items_flat(orders)
    return items.select("product_id", "product_name",
                        money.line_value("units", "price").cast("double").alias("sales"))


def _product_sales(orders: DataFrame) -> DataFrame:
    items = order_items_flat(orders)
    return (items.groupBy("product_id", "product_name")
            .agg(F.sum(money.line_value("units", "price")).alias("sales")))


def sales_by_product(orders: DataFrame) -> DataFrame:
    """Total sales per embedded (product_id, product_name); sizes and colours merge."""
    return _product_sales(orders).select(
        "product_id", "product_name", F.col("sales").cast("double").alias("total_sales"))


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per snapshot customer: order rows, distinct orders, items, units, spend, average value.

    Rows are first reduced per (customer, order id), then per customer, so the
    distinct count needs no row expansion and copies collapse early.
    """
    facts = orders.select(
        "order_id",
        F.col("customer.customer_id").alias("customer_id"),
        money.item_count().cast("bigint").alias("items"),
        money.order_units().alias("units"),
        money.order_value().alias("value"))
    per_order = facts.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("items").alias("items"),
        F.sum("units").alias("units"), F.sum("value").alias("spend"))
    agg = per_order.groupBy("customer_id").agg(
        F.sum("rows").alias("order_count"),
        F.count(F.lit(1)).alias("distinct_orders"),
        F.sum("items").alias("items"),
        F.sum("units").alias("units"),
        F.sum("spend").alias("spend"))
    return agg.select(
        "customer_id", F.col("order_count").cast("bigint"), F.col("distinct_orders").cast("bigint"),
        F.col("items").cast("bigint"), F.col("units").cast("bigint"),
        F.col("spend").cast("double").alias("total_spend"),
        (F.col("spend").cast("double") / F.col("order_count").cast("double")).alias("avg_order_value"))


def top_customers_by_spend(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend; ties by ascending customer id."""
    ranked = _spend(orders).orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                         F.col("spend").cast("double").alias("total_spend"))


def top_products_by_sales(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling (product_id, product_name) pairs by sales value."""
    order = [F.col("sales").desc(), F.col("product_id").asc(), F.col("product_name").asc_nulls_last()]
    ranked = _product_sales(orders).orderBy(*order).limit(k)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "product_id", "product_name",
                         F.col("sales").cast("double").alias("total_sales"))


def order_size_histogram(orders: DataFrame) -> DataFrame:
    """Number of order rows per item count (0 for an empty order)."""
    return (orders.groupBy(money.item_count().alias("item_count"))
            .agg(F.count(F.lit(1)).alias("orders")))


def units_over_stock_items(orders: DataFrame) -> DataFrame:
    """Items whose units bought exceed the stock recorded in their product snapshot."""
    arrays = orders.select(
        "order_id",
        F.col("order_items.product_specs.product.product_id").alias("product_id"),
        F.col("order_items.quantity").alias("units"),
        F.col("order_items.product_specs.quantity").alias("stock"))
    items = arrays.select("order_id", F.posexplode(F.arrays_zip("product_id", "units", "stock"))
                          .alias("pos", "item"))
    return (items.where(F.col("item.units") > F.col("item.stock"))
            .select("order_id", (F.col("pos") + 1).cast("int").alias("item_no"),
                    F.col("item.product_id").alias("product_id"),
                    F.col("item.units").alias("units"), F.col("item.stock").alias("stock")))


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids stored on two or more rows, with their row count and distinct versions.

    Row counts come from a cheap id-only aggregate; only rows of repeated ids
    are then compared in full, so the wide shuffle covers duplicates alone.
    """
    counts = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") > 1))
    repeated = orders.join(counts.select("order_id"), "order_id", "left_semi")
    versions = (repeated.groupBy("order_id")
                .agg(F.count_distinct(F.struct(*[F.col(c) for c in orders.columns])).alias("versions")))
    return counts.join(versions, "order_id").select(
        "order_id", F.col("row_count").cast("bigint"), F.col("versions").cast("bigint"))


# Expected-result SQL (DuckDB, tables registered as views under their names).  The
# tests run each against the same Parquet files and compare with the
# operators above; it computes on flat lists rather than Spark's nested folds.

ORDER_VALUE_SQL = ("COALESCE(list_sum(list_transform(order_items, "
                   "lambda i: CAST(i.product_specs.price AS DECIMAL(18,2)) * i.quantity)), 0)")

ORDER_TOTALS_SQL = f"""
SELECT order_id, CAST({ORDER_VALUE_SQL} AS DOUBLE) AS order_total FROM shop_orders
"""

ORDER_TOTAL_82_SQL = f"""
SELECT order_id, CAST({ORDER_VALUE_SQL} AS DOUBLE) AS order_total FROM shop_orders
WHERE order_id = 82
"""

CUSTOMER_SPEND_SQL = f"""
SELECT customer.customer_id AS customer_id, CAST(SUM({ORDER_VALUE_SQL}) AS DOUBLE) AS total_spend
FROM shop_orders GROUP BY 1
"""

PREMIUM_CUSTOMERS_SQL = f"""
SELECT customer.customer_id AS customer_id, CAST(SUM({ORDER_VALUE_SQL}) AS DOUBLE) AS total_spend
FROM shop_orders GROUP BY 1 HAVING SUM({ORDER_VALUE_SQL}) >= 500000
"""

ORDERS_PER_CUSTOMER_SQL = """
SELECT customer.customer_id AS customer_id, COUNT(*) AS order_count FROM shop_orders GROUP BY 1
"""

RETENTION_RATE_SQL = """
WITH c AS (SELECT customer.customer_id AS id, COUNT(*) AS n FROM shop_orders GROUP BY 1)
SELECT CAST(COUNT(*) AS BIGINT) AS total_customers,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_customers,
       CASE WHEN COUNT(*) > 0
            THEN CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) * 100 / COUNT(*) END AS retention_rate
FROM c
"""

ORDER_LINE_SALES_SQL = """
SELECT i.product_specs.product.product_id AS product_id, i.product_specs.product_name AS product_name,
       CAST(CAST(i.product_specs.price AS DECIMAL(18,2)) * i.quantity AS DOUBLE) AS sales
FROM (SELECT UNNEST(order_items) AS i FROM shop_orders)
"""

SALES_BY_PRODUCT_SQL = """
SELECT i.product_specs.product.product_id AS product_id, i.product_specs.product_name AS product_name,
       CAST(SUM(CAST(i.product_specs.price AS DECIMAL(18,2)) * i.quantity) AS DOUBLE) AS total_sales
FROM (SELECT UNNEST(order_items) AS i FROM shop_orders) GROUP BY 1, 2
"""

CUSTOMER_ORDER_STATS_SQL = f"""
SELECT customer.customer_id AS customer_id, COUNT(*) AS order_count,
       COUNT(DISTINCT order_id) AS distinct_orders,
       CAST(SUM(len(order_items)) AS BIGINT) AS items,
       CAST(SUM(COALESCE(list_sum(list_transform(order_items, lambda i: i.quantity)), 0)) AS BIGINT) AS units,
       CAST(SUM({ORDER_VALUE_SQL}) AS DOUBLE) AS total_spend,
       CAST(SUM({ORDER_VALUE_SQL}) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM shop_orders GROUP BY 1
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH s AS (SELECT customer.customer_id AS customer_id, SUM({ORDER_VALUE_SQL}) AS spend
           FROM shop_orders GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, CAST(spend AS DOUBLE) AS total_spend
FROM s ORDER BY spend DESC, customer_id LIMIT 10
"""

TOP_PRODUCTS_BY_SALES_SQL = """
WITH s AS (SELECT i.product_specs.product.product_id AS product_id,
                  i.product_specs.product_name AS product_name,
                  SUM(CAST(i.product_specs.price AS DECIMAL(18,2)) * i.quantity) AS sales
           FROM (SELECT UNNEST(order_items) AS i FROM shop_orders) GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, product_id, product_name NULLS LAST) AS INTEGER) AS rank,
       product_id, product_name, CAST(sales AS DOUBLE) AS total_sales
FROM s ORDER BY sales DESC, product_id, product_name NULLS LAST LIMIT 10
"""

ORDER_SIZE_HISTOGRAM_SQL = """
SELECT CAST(len(order_items) AS INTEGER) AS item_count, COUNT(*) AS orders FROM shop_orders GROUP BY 1
"""

UNITS_OVER_STOCK_ITEMS_SQL = """
SELECT order_id, CAST(pos AS INTEGER) AS item_no, i.product_specs.product.product_id AS product_id,
       i.quantity AS units, i.product_specs.quantity AS stock
FROM (SELECT order_id, UNNEST(order_items) AS i, UNNEST(generate_series(1, len(order_items))) AS pos
      FROM shop_orders)
WHERE i.quantity > i.product_specs.quantity
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS row_count,
       COUNT(DISTINCT {'c': customer, 'p': payment_id, 'i': order_items}) AS versions
FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1
"""
