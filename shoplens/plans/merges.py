"""Merge valid landed records into versioned stored tables.

The stored table is a versioned folder (see :mod:`shoplens.sources.versions`):
a merge reads the current version and commits the merged rows as the next
one, so the table is updated in place without deleting what readers may be
scanning.  Invalid feed lines are quarantined next to the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import money
from shoplens.operators import daily_figures, merge
from shoplens.plans.exchange import stage_lines
from shoplens.session import new_work_dir
from shoplens.sources import versions
from shoplens.sources.tables import read_table

_KINDS = {
    # table name -> (feed kind, key function, record columns)
    "customers": ("customers", merge.customer_key, [f.name for f in schemas.CUSTOMER.fields]),
    "products": ("products", merge.product_key, [f.name for f in schemas.PRODUCT.fields]),
    "shop_orders": ("orders", merge.order_key, [f.name for f in schemas.ORDER.fields]),
}


def write_version(df: DataFrame, root: str) -> str:
    """Commit ``df`` as the next version of the table at ``root``."""
    target = versions.next_path(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, root: str) -> DataFrame:
    current = versions.current_path(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(current)


def merge_records(stored: DataFrame, table: str, root: str, records: DataFrame) -> DataFrame:
    """Commit ``stored`` with the latest of the landed ``records`` per key as the next version at ``root``, read back."""
    _, key_fn, cols = _KINDS[table]
    winners = merge.latest_per_key(records, key_fn(records), cols)
    write_version(merge.upsert(stored, winners, key_fn, cols), root)
    return read_current(stored.sparkSession, root)


def merge_feed(spark: SparkSession, table: str, root: str, lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge the valid feed lines of ``table``'s kind into the versioned table at ``root``.

    The feed is parsed once and staged under ``<root>_feed/<run>``, where the
    invalid lines stay as this run's quarantine.  ``stored`` holds the rows to
    start from while the table has no version yet.  Returns the new current
    version, read back.
    """
    records = stage_lines(lines, _KINDS[table][0], f"{root.rstrip('/')}_feed/run-{uuid.uuid4().hex[:12]}")
    started = stored is None or versions.versions(spark, root)
    return merge_records(read_current(spark, root) if started else stored, table, root, records)


def quarantine_of_merges(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined feed line of every merge into the table at ``root``."""
    return (spark.read.option("basePath", f"{root.rstrip('/')}_feed")
            .parquet(f"{root.rstrip('/')}_feed/*/parsed/valid=false")
            .select("source_file", "line_no", "value"))


def _merged_table(spark: SparkSession, tables_dir: str, table: str, root: str | None) -> DataFrame:
    return merge_feed(spark, table, root or new_work_dir(spark, f"{table}-table"), read_table(spark, tables_dir, "feed_lines"),
                      read_table(spark, tables_dir, table))


def upsert_customers_from_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Customers merged with the latest landed record per customer_id, flattened."""
    merged = _merged_table(spark, tables_dir, "customers", root)
    return merged.select("customer_id", F.col("name.first_name").alias("first_name"),
                         F.col("name.last_name").alias("last_name"), "email", "contact_no",
                         "address", "age", "gender_id", "from_feed")


def upsert_products_from_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Products merged with the latest landed record per variant, flattened."""
    merged = _merged_table(spark, tables_dir, "products", root)
    return merged.select("product.product_id", "product.size_id", "product.color", "product_name",
                         "brand", "material", "price", "quantity", "availability_status", "from_feed")


def upsert_orders_from_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Orders merged with the latest landed record per order_id, summarised per row."""
    merged = _merged_table(spark, tables_dir, "shop_orders", root)
    return merged.select("order_id", F.col("customer.customer_id").alias("customer_id"), "payment_id",
                         money.item_count().alias("item_count"),
                         money.order_value().cast("double").alias("order_total"), "from_feed")


def key_figures_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The shop's key figures at the end of each day on which landed orders merge into the stored ones.

    Writes the merged orders, the daily figures and the invalid lines under ``out_dir``.
    """
    out = out_dir or new_work_dir(spark, "key-figures")
    stored = read_table(spark, tables_dir, "shop_orders")
    records = stage_lines(read_table(spark, tables_dir, "feed_lines"), "orders", f"{out}/lines")
    merge_records(stored, "shop_orders", f"{out}/shop_orders", records)
    daily_figures.key_figures_by_day(stored, records).write.parquet(f"{out}/figures")
    return spark.read.parquet(f"{out}/figures")
