"""Lookup tables and the three decoders built on them.

A lookup table maps a small INT id to a label (gender, size, order status).
:func:`lookup_table` reduces it to one label per id so that a join can never
multiply rows; an id carrying two different labels makes the job fail
instead of picking one.

Decoding uses a literal map built from the reduced lookup when it is small
(checked by counting at most ``MAX_MAP_ENTRIES + 1`` rows), which keeps the
decode inside whole-stage code generation without any join or shuffle of the
large side.  Past that bound the decoders fall back to joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from shoplens.functions import labels, literals
from shoplens.session import checkpoint_root

MAX_MAP_ENTRIES = 10_000
"""Largest lookup decoded through a literal map; bigger ones are joined."""


def lookup_table(dim: DataFrame, key: str, label: str, order_by: str | None = None) -> DataFrame:
    """One row per non-null id with its label; conflicting labels raise at run time.

    Identical repeated rows collapse.  Null and empty labels are labels like
    any other, so an id stored once with ``''`` and once with null conflicts.
    With ``order_by`` only the rows with an id's greatest value in that column
    count, so that the last of several labels wins; null is less than any value.
    """
    found = [F.count_distinct(F.struct(F.col(label))).alias("_labels"), F.min(label).alias("_label")]
    rows = dim.where(F.col(key).isNotNull())
    if order_by is None:
        grouped = rows.groupBy(key).agg(*found)
    else:
        # Ordered by a struct, so that a null in the column is a lowest value and not skipped.
        last = F.max_by(F.struct("_labels", "_label"), F.struct(order_by)).alias("_last")
        grouped = rows.groupBy(key, order_by).agg(*found).groupBy(key).agg(last).select(key, "_last.*")
    conflict = F.raise_error(F.concat(F.lit(f"lookup id {key}="), F.col(key).cast("string"),
                                      F.lit(" has more than one label")))
    return grouped.select(
        F.col(key).cast("int").alias(key),
        F.when(F.col("_labels") > 1, conflict).otherwise(F.col("_label")).cast("string").alias(label))


def lookup_tables(genders: DataFrame, sizes: DataFrame, statuses: DataFrame) -> DataFrame:
    """All three reduced lookups stacked as (kind, id, label)."""
    parts = [("gender", genders, "gender_id", "gender"),
             ("size", sizes, "size_id", "size"),
             ("order_status", statuses, "order_status_id", "order_status")]
    out = None
    for kind, dim, key, label in parts:
        part = lookup_table(dim, key, label).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(label).alias("label"))
        out = part if out is None else out.unionByName(part)
    return out


def label_map(lookup: DataFrame, key: str, label: str,
              max_entries: int | None = None) -> Column | None:
    """The reduced lookup as a literal MAP<INT, STRING>, or None when it is too big.

    Only ``max_entries + 1`` rows (default :data:`MAX_MAP_ENTRIES`) are ever
    fetched, so the driver holds a bounded amount of data whatever the
    table's size.
    """
    max_entries = MAX_MAP_ENTRIES if max_entries is None else max_entries
    rows = lookup.select(key, label).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    return literals.int_string_map([r[0] for r in rows], [r[1] for r in rows])


def usable_ids(lookup: DataFrame, key: str, label: str,
               max_entries: int | None = None) -> Column | None:
    """Literal ARRAY<INT> of ids whose label is usable, or None when too many."""
    max_entries = MAX_MAP_ENTRIES if max_entries is None else max_entries
    rows = (lookup.where(labels.usable(F.col(label)).isNotNull())
            .select(key).limit(max_entries + 1).collect())
    if len(rows) > max_entries:
        return None
    return literals.int_array([r[0] for r in rows])


def customers_with_gender(customers: DataFrame, genders: DataFrame) -> DataFrame:
    """Every customers row plus ``gender``; every miss decodes to 'Unknown'."""
    lookup = lookup_table(genders, "gender_id", "gender")
    mapping = label_map(lookup, "gender_id", "gender")
    if mapping is not None:
        raw = F.try_element_at(mapping, F.col("gender_id"))
        return customers.withColumn("gender", labels.gender_label(raw))
    joined = customers.join(lookup.withColumnRenamed("gender", "_label"), "gender_id", "left")
    return joined.select(*customers.columns, labels.gender_label(F.col("_label")).alias("gender"))


def products_with_size(products: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every products row plus ``size``, decoded with the size miss rules."""
    lookup = lookup_table(sizes, "size_id", "size")
    mapping = label_map(lookup, "size_id", "size")
    size_id = F.col("product.size_id")
    if mapping is not None:
        raw = F.try_element_at(mapping, size_id)
        return products.withColumn("size", labels.size_label(size_id, raw))
    keyed = products.withColumn("_size_id", size_id)
    joined = keyed.join(lookup.withColumnRenamed("size_id", "_size_id")
                        .withColumnRenamed("size", "_label"), "_size_id", "left")
    return joined.select(*products.columns,
                         labels.size_label(F.col("_size_id"), F.col("_label")).alias("size"))


def decode_size_column(df: DataFrame, size_id_col: str, sizes: DataFrame,
                       out: str = "size") -> DataFrame:
    """Add ``out`` decoding the INT column ``size_id_col`` with the size miss rules."""
    lookup = lookup_table(sizes, "size_id", "size")
    mapping = label_map(lookup, "size_id", "size")
    if mapping is not None:
        raw = F.try_element_at(mapping, F.col(size_id_col))
        return df.withColumn(out, labels.size_label(F.col(size_id_col), raw))
    right = lookup.select(F.col("size_id").alias("_sid"), F.col("size").alias("_label"))
    joined = df.join(right, F.col(size_id_col) == F.col("_sid"), "left")
    return joined.select(*df.columns,
                         labels.size_label(F.col(size_id_col), F.col("_label")).alias(out))


def orders_with_statuses(orders: DataFrame, statuses: DataFrame, missing: str = "") -> DataFrame:
    """Every order row plus ``order_statuses``: each item's status label, in item order.

    A status id without a row, or with a null label, decodes to ``missing``.
    """
    lookup = lookup_table(statuses, "order_status_id", "order_status")
    mapping = label_map(lookup, "order_status_id", "order_status")
    status_ids = F.col("order_items.order_status_id")
    if mapping is not None:
        decoded = F.transform(status_ids, lambda sid: labels.status_label(
            F.try_element_at(mapping, sid), missing))
        return orders.withColumn("order_statuses", F.coalesce(decoded, F.array().cast("array<string>")))
    # Large lookup: explode with positions, join, and regroup by a row id that a
    # reliable checkpoint makes stable across task retries.
    checkpoint_root(orders.sparkSession)
    rows = orders.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    items = rows.select("_row", F.posexplode(F.col("order_items.order_status_id")).alias("_pos", "_sid"))
    right = lookup.select(F.col("order_status_id").alias("_sid"), F.col("order_status").alias("_label"))
    decoded_items = (items.join(right, "_sid", "left")
                     .groupBy("_row")
                     .agg(F.array_sort(F.collect_list(F.struct(
                         "_pos", labels.status_label(F.col("_label"), missing).alias("l")))).alias("_d")))
    return (rows.join(decoded_items, "_row", "left")
            .withColumn("order_statuses",
                        F.coalesce(F.transform("_d", lambda x: x["l"]), F.array().cast("array<string>")))
            .drop("_row", "_d"))


def usable_lookup_ids(genders: DataFrame, sizes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Distinct (kind, id) pairs having at least one row with a non-empty label.

    Works on the raw tables, so an id with two different usable labels still
    counts as labelled here without failing.
    """
    parts = [("gender", genders, "gender_id", "gender"),
             ("size", sizes, "size_id", "size"),
             ("order_status", statuses, "order_status_id", "order_status")]
    out = None
    for kind, dim, key, label in parts:
        part = (dim.where(F.col(key).isNotNull() & labels.usable(F.col(label)).isNotNull())
                .select(F.lit(kind).alias("kind"), F.col(key).cast("int").alias("id")))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def lookup_miss_counts(customers: DataFrame, products: DataFrame, orders: DataFrame,
                       genders: DataFrame, sizes: DataFrame, statuses: DataFrame) -> DataFrame:
    """(kind, id, references) for every referenced id that has no usable label.

    References are pre-aggregated per id before they meet the lookups, so
    the join sees one row per distinct id rather than one per reference.
    """
    refs = (customers.groupBy(F.col("gender_id").alias("id")).count()
            .select(F.lit("gender").alias("kind"), "id", "count")
            .unionByName(products.groupBy(F.col("product.size_id").alias("id")).count()
                         .select(F.lit("size").alias("kind"), "id", "count"))
            .unionByName(orders.select(F.explode(F.col("order_items.order_status_id")).alias("id"))
                         .groupBy("id").count()
                         .select(F.lit("order_status").alias("kind"), "id", "count")))
    usable = usable_lookup_ids(genders, sizes, statuses)
    misses = refs.join(usable, ["kind", "id"], "left_anti")
    return misses.select("kind", F.col("id").cast("int").alias("id"),
                         F.col("count").cast("bigint").alias("references"))


LOOKUP_TABLE_SQL = """
SELECT 'gender' AS kind, gender_id AS id, min(gender) AS label FROM genders
WHERE gender_id IS NOT NULL GROUP BY gender_id
UNION ALL
SELECT 'size', size_id, min(size) FROM sizes WHERE size_id IS NOT NULL GROUP BY size_id
UNION ALL
SELECT 'order_status', order_status_id, min(order_status) FROM order_statuses
WHERE order_status_id IS NOT NULL GROUP BY order_status_id
"""

DECODE_CUSTOMERS_SQL = """
SELECT c.*, COALESCE(NULLIF(g.gender, ''), 'Unknown') AS gender
FROM customers c LEFT JOIN (SELECT DISTINCT gender_id, gender FROM genders) g ON g.gender_id = c.gender_id
"""

DECODE_PRODUCTS_SQL = """
SELECT p.*, COALESCE(NULLIF(s.size, ''), CASE WHEN p.product.size_id = -1 THEN 'Unknown'
                                              ELSE 'Invalid size' END) AS size
FROM products p LEFT JOIN (SELECT DISTINCT size_id, size FROM sizes) s ON s.size_id = p.product.size_id
"""

LOOKUP_MISS_COUNTS_SQL = """
WITH refs AS (
  SELECT 'gender' AS kind, gender_id AS id FROM customers
  UNION ALL SELECT 'size', product.size_id FROM products
  UNION ALL SELECT 'order_status', UNNEST(order_items).order_status_id FROM shop_orders),
usable AS (
  SELECT 'gender' AS kind, gender_id AS id FROM genders WHERE gender <> ''
  UNION SELECT 'size', size_id FROM sizes WHERE size <> ''
  UNION SELECT 'order_status', order_status_id FROM order_statuses WHERE order_status <> '')
SELECT r.kind, CAST(r.id AS INTEGER) AS id, COUNT(*) AS "references"
FROM refs r WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.kind = r.kind AND u.id = r.id)
GROUP BY 1, 2
"""
