"""Load the shop's Parquet tables from a folder holding ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("customers", "products", "shop_orders", "feed_lines",
               "genders", "sizes", "order_statuses")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
