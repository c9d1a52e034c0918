"""Reproducible synthetic customers, products and orders, generated on the cluster.

Every random choice is a hash of (seed, field name, row key), so a row's
values do not depend on partitioning, task retries or how many rows are
generated around it.  Ids come from a seeded permutation of 1..n, so they
never repeat.  Orders draw their customer uniformly from the customers
rows and their 1 to 6 items uniformly, with replacement, from the
orderable products; each item snapshots its product, buys 1 to stock + 1
units and gets a status id from 1 to 8.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import literals
from shoplens.operators.inventory import orderable_products, with_availability
from shoplens.session import checkpoint_root

# Vocabularies of the shop's generators (values as the shop uses them).
ADDRESSES = ["Ferozpur, Punjab", "Mohali, Punjab", "Solan, HP", "Lucknow, UP", "Kolkata, West Bengal"]
COLORS = ["Black", "White", "Red", "Blue", "Green", "Yellow", "Grey", "Olive"]
PRODUCT_NAMES = ["Shirt", "Jeans", "Skirt", "Hoodie", "Sweater", "Sweatshirt", "Jumpsuit", "Jacket",
                 "Overcoat", "Trousers"]
BRANDS = ["Roadster", "H&M", "Zara", "HRX", "Puma", "Addidas", "Red Tape", "Pepe", "Octave", "Numero Uno"]
MATERIALS = ["cotton", "linen", "polyester", "denim", "organza", "satin"]
SIZE_IDS = [-1, 1, 2, 3, 4, 5, 6, 7, 8]
GENDERS = [(1, "Male"), (2, "Female"), (3, "Others")]
SIZES = [(1, "XS"), (2, "S"), (3, "M"), (4, "L"), (5, "XL"), (6, "XXL")]
ORDER_STATUSES = [(1, "Confirmed"), (2, "Processed"), (3, "Shipped"), (4, "Delivered"),
                  (5, "Cancelled"), (6, "Returned"), (7, "Refunded")]

# Name syllables of our own; names are two or three syllables, capitalised.
SYLLABLES = ["an", "bo", "da", "el", "fi", "ga", "hu", "ir", "jo", "ka", "lu", "mi", "na", "or",
             "pe", "ra", "si", "ta", "ul", "vi", "ya", "ze"]

RANGES = {"contact_no": (6000000000, 9999999999), "age": (18, 80), "gender_id": (1, 3),
          "price": (899, 3999), "stock": (0, 50), "items": (1, 6), "status": (1, 8)}
MAX_ITEMS = 6


def _hash(seed: int, field: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), *keys)


def uniform(seed: int, field: str, low: int, high: int, *keys: Column) -> Column:
    """Seeded integer in [low, high], a pure function of the keys."""
    return (F.lit(low) + F.pmod(_hash(seed, field, *keys), F.lit(high - low + 1))).cast("bigint")


def uniform_upto(seed: int, field: str, low: int, high: Column, *keys: Column) -> Column:
    """Seeded integer in [low, high] for a column upper bound."""
    return (F.lit(low) + F.pmod(_hash(seed, field, *keys), high.cast("bigint") - F.lit(low) + 1)).cast("bigint")


def choice(seed: int, field: str, values: list, *keys: Column) -> Column:
    idx = F.pmod(_hash(seed, field, *keys), F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _multiplier(n: int, seed: int) -> int:
    a = (seed * 2654435761 + 40503) % n or 1
    while math.gcd(a, n) != 1:
        a = a % n + 1
    return a


def unique_ids(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """(position, id): ids 1..n, each once, in a seeded scrambled order."""
    return positions_to_ids(spark.range(n).withColumnRenamed("id", "position"), n, seed)


def positions_to_ids(positions: DataFrame, n: int, seed: int = 0, column: str = "position") -> DataFrame:
    """Map positions 0..n-1 to ids with ``(a * position + b) mod n + 1`` (a coprime to n)."""
    a, b = _multiplier(n, seed), seed % n
    pos = F.col(column).cast("decimal(38,0)")
    ids = F.pmod(pos * F.lit(a).cast("decimal(38,0)") + F.lit(b).cast("decimal(38,0)"),
                 F.lit(n).cast("decimal(38,0)")) + 1
    return positions.withColumn("id", ids.cast("bigint"))


def _name(seed: int, field: str, key: Column) -> Column:
    parts = [choice(seed, f"{field}{i}", SYLLABLES, key) for i in range(3)]
    three = F.pmod(_hash(seed, f"{field}len", key), F.lit(2)) == 1
    word = F.concat(parts[0], parts[1], F.when(three, parts[2]).otherwise(F.lit("")))
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 100))


def generate_customers(spark: SparkSession, n: int = 50, seed: int = 0) -> DataFrame:
    """``n`` customers with ids 1..n and independently drawn fields."""
    return customers_at(spark.range(n).withColumnRenamed("id", "position"), n, seed)


def customers_at(positions: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """The customers at positions 0..n-1 of a generated table (batch or stream)."""
    ids = positions_to_ids(positions, n, seed)
    key = F.col("id")
    first, last = _name(seed, "first", key), _name(seed, "last", key)
    lo_c, hi_c = RANGES["contact_no"]
    return ids.select(
        key.alias("customer_id"),
        F.struct(first.alias("first_name"), last.alias("last_name")).alias("name"),
        F.lower(F.concat(first, F.lit("."), last, uniform(seed, "mailno", 1, 9999, key).cast("string"),
                         F.lit("@example.com"))).alias("email"),
        uniform(seed, "contact_no", lo_c, hi_c, key).alias("contact_no"),
        choice(seed, "address", ADDRESSES, key).alias("address"),
        uniform(seed, "age", *RANGES["age"], key).cast("int").alias("age"),
        uniform(seed, "gender_id", *RANGES["gender_id"], key).cast("int").alias("gender_id"))


def generate_products(spark: SparkSession, n: int = 100, seed: int = 0) -> DataFrame:
    """``n`` product variants with ids 1..n, including sizes -1, 7 and 8 that have no label."""
    return products_at(spark.range(n).withColumnRenamed("id", "position"), n, seed)


def products_at(positions: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """The products at positions 0..n-1 of a generated table (batch or stream)."""
    ids = positions_to_ids(positions, n, seed)
    key = F.col("id")
    rows = ids.select(
        F.struct(key.alias("product_id"), choice(seed, "size_id", SIZE_IDS, key).cast("int").alias("size_id"),
                 choice(seed, "color", COLORS, key).alias("color")).alias("product"),
        choice(seed, "product_name", PRODUCT_NAMES, key).alias("product_name"),
        choice(seed, "brand", BRANDS, key).alias("brand"),
        choice(seed, "material", MATERIALS, key).alias("material"),
        uniform(seed, "price", *RANGES["price"], key).cast("double").alias("price"),
        uniform(seed, "stock", *RANGES["stock"], key).cast("int").alias("quantity"),
        F.lit(0).alias("availability_status"))
    return with_availability(rows)


def generate_dimension(spark: SparkSession, kind: str) -> DataFrame:
    """The fixed lookup rows: 3 genders, 6 sizes or 7 order statuses."""
    rows = {"gender": GENDERS, "size": SIZES, "order_status": ORDER_STATUSES}[kind]
    return spark.createDataFrame(rows, schemas.LOOKUPS[kind][3])


def dense_index(df: DataFrame, name: str = "idx") -> tuple[DataFrame, int]:
    """Number the rows 0..N-1 by a total order on their content; returns (rows, N).

    Rows are range-partitioned and sorted by (hash, content, input position);
    identical rows are interchangeable, and the input position only splits
    long runs of them across partitions.  The sorted rows are checkpointed,
    so both passes below see the same partitions; each partition's offset is
    the row count of the partitions before it (one number per partition).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    keyed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols])) \
        .withColumn("_in", F.monotonically_increasing_id())
    ordered = keyed.orderBy("_h", *cols, "_in") \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    counts = sorted((r[0], r[1]) for r in ordered.groupBy("_pid").count().collect())
    offsets, total = [], 0
    by_pid = dict(counts)
    for pid in range(max(by_pid) + 1 if by_pid else 0):
        offsets.append(total)
        total += by_pid.get(pid, 0)
    if not offsets:
        return ordered.select(*cols, F.lit(None).cast("bigint").alias(name)), 0
    offset = F.element_at(literals.long_array(offsets), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.select(*cols, (offset + local).alias(name)), total


FEW_ORDERS = 10_000
"""Up to so many orders are sent to the pools, rather than the pools shuffled to them."""


def _items_regrouped(order_ids: DataFrame, product_pool: DataFrame, n_products: int, seed: int,
                     few: bool = False) -> DataFrame:
    """(order_id, order_items): explode item slots, one pool join, regroup per order.

    Each order's list holds at most six items.
    """
    oid = F.col("order_id")
    slots = (order_ids.select("order_id")
             .withColumn("_k", uniform(seed, "items", *RANGES["items"], oid).cast("int"))
             .select("order_id", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("slot")))
    slots = slots.withColumn("_pidx", uniform(seed, "product", 0, n_products - 1, oid, F.col("slot")))
    pool = product_pool.select(F.col("idx").alias("_pidx"),
                               F.struct(*[F.col(f.name) for f in schemas.PRODUCT.fields]).alias("_spec"))
    joined = (F.broadcast(slots) if few else slots).join(pool, "_pidx")
    stock = F.col("_spec.quantity")
    item = F.struct(F.col("_spec").alias("product_specs"),
                    uniform_upto(seed, "units", 1, stock + 1, oid, F.col("slot")).cast("int").alias("quantity"),
                    uniform(seed, "status", *RANGES["status"], oid, F.col("slot")).cast("int")
                    .alias("order_status_id"))
    grouped = joined.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("slot", item.alias("item"))))
                                             .alias("_items"))
    return grouped.select("order_id", F.transform("_items", lambda x: x["item"]).alias("order_items"))


def generate_order_items(order_ids: DataFrame, products: DataFrame, seed: int = 0) -> DataFrame:
    """(order_id, order_items) for the given order ids, items drawn from the orderable products."""
    prod, n_p = dense_index(orderable_products(products).select(*[f.name for f in schemas.PRODUCT.fields]))
    if n_p == 0:
        raise ValueError("no orderable products (size 1 to 6 with stock) to draw items from")
    return _items_regrouped(order_ids, prod, n_p, seed)


def order_pools(customers: DataFrame, products: DataFrame) -> tuple[DataFrame, int, DataFrame, int]:
    """Indexed customer rows and indexed orderable products, with their sizes."""
    cust, n_c = dense_index(customers.select(*[f.name for f in schemas.CUSTOMER.fields]))
    prod, n_p = dense_index(orderable_products(products).select(*[f.name for f in schemas.PRODUCT.fields]))
    if n_c == 0:
        raise ValueError("no customers to draw orders from")
    if n_p == 0:
        raise ValueError("no orderable products (size 1 to 6 with stock) to draw items from")
    return cust, n_c, prod, n_p


def orders_at(positions: DataFrame, pools: tuple[DataFrame, int, DataFrame, int], n: int, seed: int = 0,
              few: bool = False) -> DataFrame:
    """The orders at some of the positions 0..n-1 of a generated table.

    With ``few``, for at most :data:`FEW_ORDERS` positions, the orders' numbers
    are broadcast to the pools, so neither pool is shuffled.
    """
    cust, n_c, prod, n_p = pools
    ids = positions_to_ids(positions, n, seed).select(F.col("id").alias("order_id"))
    items = _items_regrouped(ids, prod, n_p, seed, few)
    customer = cust.select(F.col("idx").alias("_cidx"), F.struct(
        *[F.col(f.name) for f in schemas.CUSTOMER.fields]).alias("customer"))
    drawn = lambda orders: orders.withColumn("_cidx", uniform(seed, "customer", 0, n_c - 1, F.col("order_id")))
    if few:  # only numbers are broadcast: the drawn records would fill the driver over many batches
        buyers = F.broadcast(drawn(ids)).join(customer, "_cidx").select("order_id", "customer")
        orders = items.join(buyers.hint("merge"), "order_id")
    else:
        orders = drawn(items).join(customer, "_cidx")
    return orders.select("order_id", "customer", F.col("order_id").alias("payment_id"), "order_items")


def generate_orders(customers: DataFrame, products: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """``n`` orders with ids 1..n, each drawn from the pools as described above."""
    positions = customers.sparkSession.range(n).withColumnRenamed("id", "position")
    return orders_at(positions, order_pools(customers, products), n, seed)
