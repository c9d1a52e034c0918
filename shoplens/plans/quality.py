"""Data-quality jobs: drift and orphan reports, and validation with a quarantine.

A validation job writes every checked row once, partitioned by ``valid``:
``valid=true`` is the clean table and ``valid=false`` the quarantine with
its reasons.  It returns (id columns, reasons, valid) read back from what it
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table


def _split_write(checked: DataFrame, out: str) -> DataFrame:
    checked.write.partitionBy("valid").mode("errorifexists").parquet(out)
    back = checked.sparkSession.read.schema(checked.schema).parquet(out)
    return back.withColumn("valid", F.col("valid").cast("boolean"))


def clean_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows that passed, in their original layout (the reasons column dropped)."""
    return spark.read.parquet(f"{out}/valid=true").drop("reasons")


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/valid=false")


def validate_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "validated-customers")
    checked = quality.check_customers(read_table(spark, tables_dir, "customers"),
                                      read_table(spark, tables_dir, "genders"))
    return _split_write(checked, out).select("customer_id", "reasons", "valid")


def validate_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "validated-products")
    checked = quality.check_products(read_table(spark, tables_dir, "products"),
                                     read_table(spark, tables_dir, "sizes"))
    return _split_write(checked, out).select(
        F.col("product.product_id").alias("product_id"), F.col("product.size_id").alias("size_id"),
        F.col("product.color").alias("color"), "reasons", "valid")


def validate_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "validated-orders")
    checked = quality.check_orders(read_table(spark, tables_dir, "shop_orders"),
                                   read_table(spark, tables_dir, "customers"),
                                   read_table(spark, tables_dir, "order_statuses"))
    return _split_write(checked, out).select("order_id", "reasons", "valid")


def customer_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_snapshot_drift(read_table(spark, tables_dir, "shop_orders"),
                                           read_table(spark, tables_dir, "customers"))


def price_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_snapshot_drift(read_table(spark, tables_dir, "shop_orders"),
                                        read_table(spark, tables_dir, "products"))


def orphan_order_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_order_customers(read_table(spark, tables_dir, "shop_orders"),
                                          read_table(spark, tables_dir, "customers"))


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unsold_products(read_table(spark, tables_dir, "products"),
                                   read_table(spark, tables_dir, "shop_orders"))
