"""Jobs that follow landed records through time, and the flat tables of the nested orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import histories, normalise
from shoplens.plans.exchange import stage_lines
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table


def customer_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each customer with the time it was valid; invalid lines are quarantined beside it."""
    out = out_dir or new_work_dir(spark, "customer-history")
    changes = stage_lines(read_table(spark, tables_dir, "feed_lines"), "customers", out)
    histories.customer_history(read_table(spark, tables_dir, "customers"), changes).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def price_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What landed order items were charged, against the catalogue price when they arrived."""
    out, lines = new_work_dir(spark, "prices"), read_table(spark, tables_dir, "feed_lines")
    return histories.price_at_order_time(stage_lines(lines, "orders", f"{out}/orders"), stage_lines(lines, "products", f"{out}/products"),
                                         read_table(spark, tables_dir, "products"))


def allocate_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock on hand given to landed orders in the order of their arrival."""
    orders = stage_lines(read_table(spark, tables_dir, "feed_lines"), "orders", new_work_dir(spark, "stock"))
    return histories.allocate_stock(orders, read_table(spark, tables_dir, "products"))


def normalise_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the stored orders into four flat tables; returns the items."""
    out = out_dir or new_work_dir(spark, "flat-orders")
    normalise.normalise_orders(read_table(spark, tables_dir, "shop_orders"), out)
    return spark.read.parquet(f"{out}/items")
