"""Flat tables of the nested orders: orders, items, and the versions of their customers and products.

Equal snapshots are one version.  A version's key is a hash of all its fields,
so orders find it without a join.  Should different versions share a hash, all
but one of them get a negative key instead; only those few are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _hash(snapshot: Column) -> Column:
    """A number from 0 up to 63 bits."""
    return F.xxhash64(snapshot).bitwiseAND(F.lit((1 << 63) - 1))


def _write_versions(snapshots: DataFrame, key: str, path: str) -> DataFrame:
    """Write (key, snapshot) for each distinct value of the column ``snapshot``; returns the negative keys' rows."""
    same = Window.partitionBy("_hash").orderBy("snapshot")
    numbered = snapshots.distinct().withColumn("_hash", _hash(F.col("snapshot"))).withColumn("_n", F.row_number().over(same))
    number = F.when(F.col("_n") == 1, F.col("_hash")).otherwise(-1 - F.monotonically_increasing_id())
    numbered.select(number.alias(key), "snapshot").write.parquet(path)
    return snapshots.sparkSession.read.parquet(path).where(F.col(key) < 0)


def _keyed(rows: DataFrame, snapshot: str, special: DataFrame, key: str) -> DataFrame:
    """``rows`` with the snapshot column replaced by its version's key.

    Two of a billion versions share a 63-bit hash with a chance of one in
    twenty, so ``special`` is broadcast, and the wide rows stay where they are.
    """
    extra = special.select(F.col(key).alias("_special"), F.col("snapshot").alias("_snapshot"), _hash(F.col("snapshot")).alias("_shared"))
    own = _hash(F.col(snapshot))
    found = rows.join(F.broadcast(extra), (own == F.col("_shared")) & F.col(snapshot).eqNullSafe(F.col("_snapshot")), "left")
    return found.withColumn(key, F.coalesce("_special", own)).drop(snapshot, "_special", "_snapshot", "_shared")


def normalise_orders(orders: DataFrame, out_dir: str) -> None:
    """Write the tables ``orders``, ``items``, ``customer_versions`` and ``product_versions`` under ``out_dir``.

    Every stored row has an order key of its own, repeated rows included.
    Orders without items are in ``orders`` only.  :func:`nested_orders` joins
    the tables into the original rows again.
    """
    customers = _write_versions(orders.select(F.col("customer").alias("snapshot")), "customer_key", f"{out_dir}/customer_versions")
    products = _write_versions(orders.select(F.explode("order_items.product_specs").alias("snapshot")), "product_key",
                               f"{out_dir}/product_versions")
    keyed = _keyed(orders.withColumn("order_key", F.monotonically_increasing_id()), "customer", customers, "customer_key")
    items = keyed.select("order_key", "order_id", "payment_id", "customer_key", F.posexplode_outer("order_items").alias("pos", "item")).select(
        "order_key", "order_id", "payment_id", "customer_key", (F.col("pos") + 1).alias("item_no"),
        F.col("item.product_specs").alias("product"), "item.quantity", "item.order_status_id")
    # Orders and items come from one written table, because row numbers can differ from scan to scan.
    _keyed(items, "product", products, "product_key").write.parquet(f"{out_dir}/flat")
    flat = orders.sparkSession.read.parquet(f"{out_dir}/flat")
    (flat.where("item_no IS NULL OR item_no = 1").select("order_key", "order_id", "payment_id", "customer_key")
     .write.parquet(f"{out_dir}/orders"))
    (flat.where("item_no IS NOT NULL")
     .select("order_key", "order_id", "item_no", "customer_key", "product_key", "quantity", "order_status_id")
     .write.parquet(f"{out_dir}/items"))


def nested_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The nested orders, joined from the tables that :func:`normalise_orders` wrote."""
    read = lambda name: spark.read.parquet(f"{out_dir}/{name}")
    products = read("product_versions").withColumnRenamed("snapshot", "product_specs")
    item = F.struct("item_no", F.struct("product_specs", "quantity", "order_status_id").alias("item"))
    lists = (read("items").join(products, "product_key").groupBy("order_key")
             .agg(F.transform(F.array_sort(F.collect_list(item)), lambda i: i["item"]).alias("order_items")))
    customers = read("customer_versions").withColumnRenamed("snapshot", "customer")
    rows = read("orders").join(customers, "customer_key").join(lists, "order_key", "left")
    none = F.array().cast(lists.schema["order_items"].dataType)
    return rows.select("order_id", "customer", "payment_id", F.coalesce("order_items", none).alias("order_items"))
