"""Data quality: snapshot drift, orphans, unsold variants and row validation.

Orders embed snapshots of their customer and products, so they can drift
from the current master data; these operators find where.  Matching is
exact: text compares as stored and null equals null.

The validators give every row the list of rules it fails, in a fixed order,
and a ``valid`` flag, by which the jobs separate clean rows from quarantined ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import labels
from shoplens.operators import lookups
from shoplens.operators.wide_joins import split_rows

CUSTOMER_FIELDS = ("customer_id", "name", "email", "contact_no", "address", "age", "gender_id")
AGE_RANGE = (18, 80)
CONTACT_RANGE = (6000000000, 9999999999)
PRICE_RANGE = (899, 3999)
STOCK_RANGE = (0, 50)
ORDERABLE_SIZES = (1, 6)


def _variant_key(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}.product_id").alias("product_id"),
            F.col(f"{prefix}.size_id").alias("size_id"),
            F.col(f"{prefix}.color").alias("color")]


def _same_variant(left: DataFrame, right: DataFrame) -> Column:
    """Variant equality with colours compared exactly and null matching null."""
    return ((left["product_id"] == right["product_id"])
            & (left["size_id"].eqNullSafe(right["size_id"]))
            & (left["color"].eqNullSafe(right["color"])))


def customer_snapshot_drift(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows whose customer snapshot equals none of the current rows of its id.

    Ids missing from customers are left to :func:`orphan_order_customers`.
    """
    snaps = orders.select("order_id", F.col("customer.customer_id").alias("customer_id"),
                          F.col("customer").alias("snap"))
    current = (customers.select(F.col("customer_id").alias("cid"),
                                F.struct(*[F.col(c) for c in CUSTOMER_FIELDS]).alias("cur"))
               .distinct())
    unmatched = snaps.join(current, (snaps["customer_id"] == current["cid"])
                           & snaps["snap"].eqNullSafe(current["cur"]), "left_anti")
    # Known ids come from the same distinct snapshots, so customers is scanned once.
    known = current.select(F.col("cid").alias("customer_id")).distinct()
    return unmatched.join(known, "customer_id", "left_semi").select("order_id", "customer_id")


def price_snapshot_drift(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items whose embedded price is none of the current prices of the same variant."""
    current = (products.groupBy(*_variant_key("product"))
               .agg(F.array_sort(F.collect_set("price")).alias("current_prices")))
    arrays = orders.select(
        "order_id",
        F.col("order_items.product_specs.product.product_id").alias("product_id"),
        F.col("order_items.product_specs.product.size_id").alias("size_id"),
        F.col("order_items.product_specs.product.color").alias("color"),
        F.col("order_items.product_specs.price").alias("snapshot_price"))
    items = arrays.select("order_id", F.inline(F.arrays_zip("product_id", "size_id", "color",
                                                            "snapshot_price")))
    cur = current.select(*[F.col(c).alias(f"_{c}") for c in ("product_id", "size_id", "color")],
                         "current_prices")
    cond = ((items["product_id"] == cur["_product_id"])
            & items["size_id"].eqNullSafe(cur["_size_id"])
            & items["color"].eqNullSafe(cur["_color"]))
    joined = items.join(cur, cond, "inner")
    return (joined.where(~F.array_contains("current_prices", F.col("snapshot_price")))
            .select("order_id", "product_id", "size_id", "color", "snapshot_price", "current_prices"))


def orphan_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Snapshot customer ids absent from customers, with their order-row counts.

    Orders are counted per id before the anti-join, so the join sees one row
    per ordering customer.
    """
    counts = (orders.groupBy(F.col("customer.customer_id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    known = customers.select("customer_id").distinct()
    return counts.join(known, "customer_id", "left_anti")


def unsold_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct catalogue variants that no order item embeds."""
    catalogue = products.select(*_variant_key("product")).distinct()
    sold = (orders.select(F.inline(F.arrays_zip(
        F.col("order_items.product_specs.product.product_id").alias("product_id"),
        F.col("order_items.product_specs.product.size_id").alias("size_id"),
        F.col("order_items.product_specs.product.color").alias("color"))))
        .distinct())
    return catalogue.join(sold, _same_variant(catalogue, sold), "left_anti")


def _reasons(*checks: tuple[str, Column]) -> Column:
    """ARRAY<STRING> of the names whose check is true, in the given order."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def _outside(col: Column, bounds: tuple[int, int]) -> Column:
    low, high = bounds
    return col.isNull() | ~col.between(low, high)


def _labelled(df: DataFrame, id_col: Column, dim: DataFrame, key: str, label: str) -> tuple[DataFrame, Column]:
    """(rows, flag column): whether ``id_col`` has a usable label in ``dim``.

    A small lookup becomes a literal id list; a large one is joined, once
    reduced to its distinct usable ids.
    """
    usable = lookups.usable_ids(dim, key, label)
    if usable is not None:
        return df, F.coalesce(F.array_contains(usable, id_col), F.lit(False))
    ids = (dim.where(F.col(key).isNotNull() & labels.usable(F.col(label)).isNotNull())
           .select(F.col(key).cast("int").alias("_usable_id")).distinct()
           .withColumn("_has_label", F.lit(True)))
    joined = df.withColumn("_ref_id", id_col).join(ids, F.col("_ref_id") == F.col("_usable_id"), "left")
    return joined.drop("_ref_id", "_usable_id"), F.coalesce(F.col("_has_label"), F.lit(False))


def check_customers(customers: DataFrame, genders: DataFrame) -> DataFrame:
    """Customers rows plus ``reasons`` and ``valid``."""
    rows, has_gender = _labelled(customers, F.col("gender_id"), genders, "gender_id", "gender")
    reasons = _reasons(
        ("null_name", F.col("name").isNull() | F.col("name.first_name").isNull()
         | F.col("name.last_name").isNull()),
        ("null_email", F.col("email").isNull()),
        ("age_out_of_range", _outside(F.col("age"), AGE_RANGE)),
        ("contact_out_of_range", _outside(F.col("contact_no"), CONTACT_RANGE)),
        ("unknown_gender", ~has_gender))
    return (rows.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
            .select(*customers.columns, "reasons", "valid"))


def check_products(products: DataFrame, sizes: DataFrame) -> DataFrame:
    """Products rows plus ``reasons`` and ``valid``."""
    rows, has_size = _labelled(products, F.col("product.size_id"), sizes, "size_id", "size")
    expected_flag = F.when(F.col("quantity") == 0, F.lit(0)).otherwise(F.lit(1))
    reasons = _reasons(
        ("unknown_size", ~has_size),
        ("null_color", F.col("product.color").isNull()),
        ("null_brand", F.col("brand").isNull()),
        ("null_material", F.col("material").isNull()),
        ("price_out_of_range", _outside(F.col("price"), PRICE_RANGE)),
        ("stock_out_of_range", _outside(F.col("quantity"), STOCK_RANGE)),
        ("flag_mismatch", ~F.col("availability_status").eqNullSafe(expected_flag)))
    return (rows.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
            .select(*products.columns, "reasons", "valid"))


def _status_ids(items: Column) -> Column:
    """The distinct status ids of an order's items, sorted."""
    return F.array_sort(F.array_distinct(F.transform(items, lambda i: i["order_status_id"])))


def _unlabelled_status_sets(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """The sets of status ids in use that hold an id without a usable label, one row each."""
    sets = orders.select(_status_ids(F.coalesce("order_items", F.array())).alias("_bad_set")).distinct()
    labelled = (statuses.where(labels.usable(F.col("order_status")).isNotNull())
                .select(F.col("order_status_id").cast("int").alias("_id")).distinct())
    return (sets.select("_bad_set", F.explode("_bad_set").alias("_id")).join(labelled, "_id", "left_anti")
            .select("_bad_set").distinct())


def check_orders(orders: DataFrame, customers: DataFrame, statuses: DataFrame) -> DataFrame:
    """Order rows plus ``reasons`` and ``valid``.

    Only the exceptions meet the wide rows: order ids that repeat and
    snapshot ids missing from customers.  Both are found on id columns alone
    and are few in sound data; rows that cannot be among them are set apart
    before the joins and stay where they are.  The item rules are folds over
    the item arrays and need no shuffle.
    """
    low, high = ORDERABLE_SIZES
    items = F.coalesce(F.col("order_items"), F.array())
    rows = orders
    usable = lookups.usable_ids(statuses, "order_status_id", "order_status")
    if usable is not None:
        unknown_status = F.exists(items, lambda i: ~F.coalesce(
            F.array_contains(usable, i["order_status_id"]), F.lit(False)))
    else:  # the lookup is too large for a literal list
        rows = (rows.withColumn("_set", _status_ids(items))
                .join(_unlabelled_status_sets(orders, statuses), F.col("_set") == F.col("_bad_set"), "left"))
        unknown_status = F.col("_bad_set").isNotNull()
    unorderable = F.exists(items, lambda i: F.coalesce(
        ~i["product_specs"]["product"]["size_id"].between(low, high)
        | (i["product_specs"]["quantity"] < 1), F.lit(True)))
    bad_units = F.exists(items, lambda i: F.coalesce(
        (i["quantity"] < 1) | (i["quantity"] > i["product_specs"]["quantity"] + 1), F.lit(True)))

    customer_id = F.col("customer.customer_id")
    repeated = (orders.groupBy(F.col("order_id").alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).select("_repeated"))
    unknown = (orders.select(customer_id.alias("_unknown")).distinct()
               .join(customers.select(F.col("customer_id").alias("_unknown")).distinct(), "_unknown", "left_anti"))
    again, once = split_rows(rows, "order_id", repeated, "_repeated")
    strangers, sound = split_rows(once, "customer.customer_id", unknown, "_unknown")
    flagged = (again.unionByName(strangers).join(repeated, F.col("order_id") == F.col("_repeated"), "left")
               .join(unknown, customer_id == F.col("_unknown"), "left")
               .unionByName(sound, allowMissingColumns=True))
    reasons = _reasons(
        ("no_items", F.size(items) == 0),
        ("duplicate_order_id", F.col("_repeated").isNotNull()),
        ("payment_mismatch", ~F.col("payment_id").eqNullSafe(F.col("order_id"))),
        ("unknown_customer", customer_id.isNull() | F.col("_unknown").isNotNull()),
        ("unknown_status", unknown_status),
        ("unorderable_item", unorderable),
        ("bad_units", bad_units))
    return (flagged.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
            .select(*orders.columns, "reasons", "valid"))


CUSTOMER_SNAPSHOT_DRIFT_SQL = """
SELECT o.order_id, o.customer.customer_id AS customer_id FROM shop_orders o
WHERE o.customer.customer_id IN (SELECT customer_id FROM customers)
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer.customer_id
     AND c.name.first_name IS NOT DISTINCT FROM o.customer.name.first_name
     AND c.name.last_name IS NOT DISTINCT FROM o.customer.name.last_name
     AND (c.name IS NULL) = (o.customer.name IS NULL)
     AND c.email IS NOT DISTINCT FROM o.customer.email
     AND c.contact_no IS NOT DISTINCT FROM o.customer.contact_no
     AND c.address IS NOT DISTINCT FROM o.customer.address
     AND c.age IS NOT DISTINCT FROM o.customer.age
     AND c.gender_id IS NOT DISTINCT FROM o.customer.gender_id)
"""

PRICE_SNAPSHOT_DRIFT_SQL = """
WITH cur AS (SELECT product.product_id AS pid, product.size_id AS sid, product.color AS col,
                    list_sort(list_distinct(list(price))) AS current_prices
             FROM products GROUP BY 1, 2, 3),
items AS (SELECT order_id, UNNEST(order_items) AS i FROM shop_orders)
SELECT items.order_id, i.product_specs.product.product_id AS product_id,
       i.product_specs.product.size_id AS size_id, i.product_specs.product.color AS color,
       i.product_specs.price AS snapshot_price, cur.current_prices
FROM items JOIN cur ON cur.pid = i.product_specs.product.product_id
  AND cur.sid IS NOT DISTINCT FROM i.product_specs.product.size_id
  AND cur.col IS NOT DISTINCT FROM i.product_specs.product.color
WHERE NOT list_contains(cur.current_prices, i.product_specs.price)
"""

ORPHAN_ORDER_CUSTOMERS_SQL = """
SELECT customer.customer_id AS customer_id, COUNT(*) AS order_count FROM shop_orders
WHERE customer.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY 1
"""

UNSOLD_PRODUCTS_SQL = """
SELECT DISTINCT product.product_id AS product_id, product.size_id AS size_id, product.color AS color
FROM products p
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT UNNEST(order_items) AS i FROM shop_orders) s
  WHERE s.i.product_specs.product.product_id = p.product.product_id
    AND s.i.product_specs.product.size_id IS NOT DISTINCT FROM p.product.size_id
    AND s.i.product_specs.product.color IS NOT DISTINCT FROM p.product.color)
"""

VALIDATE_CUSTOMERS_SQL = """
SELECT customer_id, reasons, len(reasons) = 0 AS valid FROM (
SELECT customer_id, list_filter([
    CASE WHEN name IS NULL OR name.first_name IS NULL OR name.last_name IS NULL THEN 'null_name' END,
    CASE WHEN email IS NULL THEN 'null_email' END,
    CASE WHEN age IS NULL OR age NOT BETWEEN 18 AND 80 THEN 'age_out_of_range' END,
    CASE WHEN contact_no IS NULL OR contact_no NOT BETWEEN 6000000000 AND 9999999999
         THEN 'contact_out_of_range' END,
    CASE WHEN gender_id IS NULL OR gender_id NOT IN
         (SELECT gender_id FROM genders WHERE gender <> '' AND gender_id IS NOT NULL)
         THEN 'unknown_gender' END], lambda x: x IS NOT NULL) AS reasons
FROM customers)
"""

VALIDATE_PRODUCTS_SQL = """
SELECT product_id, size_id, color, reasons, len(reasons) = 0 AS valid FROM (
SELECT product.product_id AS product_id, product.size_id AS size_id, product.color AS color,
  list_filter([
    CASE WHEN product.size_id IS NULL OR product.size_id NOT IN
         (SELECT size_id FROM sizes WHERE size <> '' AND size_id IS NOT NULL) THEN 'unknown_size' END,
    CASE WHEN product.color IS NULL THEN 'null_color' END,
    CASE WHEN brand IS NULL THEN 'null_brand' END,
    CASE WHEN material IS NULL THEN 'null_material' END,
    CASE WHEN price IS NULL OR price NOT BETWEEN 899 AND 3999 THEN 'price_out_of_range' END,
    CASE WHEN quantity IS NULL OR quantity NOT BETWEEN 0 AND 50 THEN 'stock_out_of_range' END,
    CASE WHEN availability_status IS DISTINCT FROM (CASE WHEN quantity = 0 THEN 0 ELSE 1 END)
         THEN 'flag_mismatch' END], lambda x: x IS NOT NULL) AS reasons
FROM products)
"""

VALIDATE_ORDERS_SQL = """
WITH st AS (SELECT list(DISTINCT order_status_id) AS ids FROM order_statuses
            WHERE order_status <> '' AND order_status_id IS NOT NULL),
dup AS (SELECT order_id FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1)
SELECT order_id, reasons, len(reasons) = 0 AS valid FROM (
SELECT o.order_id, list_filter([
    CASE WHEN len(o.order_items) = 0 THEN 'no_items' END,
    CASE WHEN o.order_id IN (SELECT order_id FROM dup) THEN 'duplicate_order_id' END,
    CASE WHEN o.payment_id IS DISTINCT FROM o.order_id THEN 'payment_mismatch' END,
    CASE WHEN o.customer.customer_id IS NULL OR o.customer.customer_id NOT IN
         (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
    CASE WHEN len(list_filter(o.order_items, lambda i: NOT COALESCE(list_contains(st.ids, i.order_status_id), false))) > 0
         THEN 'unknown_status' END,
    CASE WHEN len(list_filter(o.order_items, lambda i: COALESCE(i.product_specs.product.size_id NOT BETWEEN 1 AND 6
         OR i.product_specs.quantity < 1, true))) > 0 THEN 'unorderable_item' END,
    CASE WHEN len(list_filter(o.order_items, lambda i: COALESCE(i.quantity < 1
         OR i.quantity > i.product_specs.quantity + 1, true))) > 0 THEN 'bad_units' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM shop_orders o, st)
"""
