"""Generated orders over the shop's own customers and products, as a table or as a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import generate
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table
from shoplens.streaming.order_feed import run_order_feed


def generate_orders(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 0) -> DataFrame:
    """n new orders, by default as many as there are customers."""
    customers = read_table(spark, tables_dir, "customers")
    return generate.generate_orders(customers, read_table(spark, tables_dir, "products"),
                                    customers.count() if n is None else n, seed)


def order_feed_stream(spark: SparkSession, tables_dir: str, n: int | None = None, rows_per_batch: int = 1,
                      seed: int = 0) -> DataFrame:
    """Append n generated orders, by default as many as there are customers, as comma-ended JSON lines; return the lines.

    Each micro-batch appends ``rows_per_batch`` orders and takes about a second.
    """
    base = new_work_dir(spark, "order-feed")
    customers = read_table(spark, tables_dir, "customers")
    return run_order_feed(spark, customers, read_table(spark, tables_dir, "products"), f"{base}/lines", f"{base}/checkpoint",
                          customers.count() if n is None else n, rows_per_batch, seed)
