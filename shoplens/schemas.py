"""Fixed schemas of the shop's records.

Ids are BIGINT and lookup ids INT.  An order embeds a full customer snapshot
and, per item, a full product snapshot; ``quantity`` inside the product is
stock on hand, while the item's own ``quantity`` is units bought.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NAME = _struct(("first_name", StringType()), ("last_name", StringType()))
CUSTOMER = _struct(
    ("customer_id", LongType()), ("name", NAME), ("email", StringType()),
    ("contact_no", LongType()), ("address", StringType()), ("age", IntegerType()),
    ("gender_id", IntegerType()))
VARIANT = _struct(("product_id", LongType()), ("size_id", IntegerType()), ("color", StringType()))
PRODUCT = _struct(
    ("product", VARIANT), ("product_name", StringType()), ("brand", StringType()),
    ("material", StringType()), ("price", DoubleType()), ("quantity", IntegerType()),
    ("availability_status", IntegerType()))
ITEM = _struct(("product_specs", PRODUCT), ("quantity", IntegerType()),
               ("order_status_id", IntegerType()))
ORDER = _struct(("order_id", LongType()), ("customer", CUSTOMER), ("payment_id", LongType()),
                ("order_items", ArrayType(ITEM, True)))
GENDER = _struct(("gender_id", IntegerType()), ("gender", StringType()))
SIZE = _struct(("size_id", IntegerType()), ("size", StringType()))
ORDER_STATUS = _struct(("order_status_id", IntegerType()), ("order_status", StringType()))
FEED = _struct(("source_file", StringType()), ("line_no", LongType()),
               ("arrived_at", TimestampType()), ("value", StringType()))

LOOKUPS = {
    "gender": ("genders", "gender_id", "gender", GENDER),
    "size": ("sizes", "size_id", "size", SIZE),
    "order_status": ("order_statuses", "order_status_id", "order_status", ORDER_STATUS),
}
"""Lookup kind -> (table name, id column, label column, schema)."""

RECORD_SCHEMAS = {"customers": CUSTOMER, "products": PRODUCT, "shop_orders": ORDER}
