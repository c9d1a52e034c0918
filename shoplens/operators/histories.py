"""Jobs over landed records in time: customer versions, prices in force, stock given out in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import money
from shoplens.operators.timelines import ARRIVAL, latest_before, total_before

QUEUED_STATUSES = (1, 2)
"""Placed and packed: ordered, not yet shipped."""

_CUSTOMER = [f.name for f in schemas.CUSTOMER.fields]


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each customer record with the time from which and until which it was valid.

    ``changes`` holds valid landed records with their arrival.  A landed line
    starts a version if any field differs from the customer's line before it.
    Stored rows are versions of unknown start that end with the first landed
    one; a customer with several stored rows and no landed line has several
    current versions.
    """
    record = F.struct(*_CUSTOMER)
    lines = latest_before(changes, "customer_id", record, "_previous")
    starts = lines.where(~F.col("_previous").eqNullSafe(record)).drop("_previous")
    stored = customers.select(*_CUSTOMER).distinct().select(
        *_CUSTOMER, F.lit("").alias("source_file"), F.lit(0).cast("long").alias("line_no"), F.lit(None).cast("timestamp").alias("arrived_at"))
    # Several stored rows of a customer don't end each other: only landed lines have a time to take over.
    versions = latest_before(stored.unionByName(starts.select(*stored.columns)), "customer_id", F.col("arrived_at"),
                             "valid_to", backwards=True)
    return versions.select("customer_id", F.col("name.first_name").alias("first_name"), F.col("name.last_name").alias("last_name"),
                           "email", "contact_no", "address", "age", "gender_id", F.col("arrived_at").alias("valid_from"),
                           "valid_to", F.col("valid_to").isNull().alias("is_current"))


def _variant(product: str) -> Column:
    """A product variant as a key: equal when id, size and colour are, nulls included."""
    return F.struct(*[F.col(f"{product}.{f}").alias(f) for f in ("product_id", "size_id", "color")])


def price_at_order_time(orders: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
    """What each item of every landed order was charged, against the catalogue price when it arrived.

    ``orders`` and ``changes`` are valid landed orders and products with their
    arrival.  The price in force is that of the variant's last landed record,
    one of the same moment included, or else the lowest stored price.
    """
    items = (orders.select(*ARRIVAL, "order_id", F.posexplode("order_items").alias("pos", "item"))
             .select(*ARRIVAL, F.lit(1).alias("turn"), _variant("item.product_specs.product").alias("variant"),
                     F.struct("order_id", (F.col("pos") + 1).alias("item_no"), F.col("item.product_specs.price").alias("charged"),
                              F.col("item.quantity").alias("units")).alias("sold"), F.lit(None).cast("double").alias("price")))
    landed = changes.select(*ARRIVAL, F.lit(0).alias("turn"), _variant("product").alias("variant"), "price")
    # Stored prices have no time; a null time comes before every other.
    stored = (products.groupBy(_variant("product").alias("variant")).agg(F.min("price").alias("price"))
              .withColumns({"turn": F.lit(0), "arrived_at": F.lit(None).cast("timestamp")}))
    events = items.unionByName(landed.unionByName(stored, True), True)
    priced = latest_before(events, "variant", F.col("price"), "catalogue_price",
                           ("arrived_at", "turn", "source_file", "line_no", "sold.item_no")).where("turn = 1")
    over = (money.price("sold.charged") - money.price("catalogue_price")) * F.col("sold.units")
    return priced.select("source_file", "line_no", "sold.item_no", "sold.order_id", "variant.*", F.col("sold.charged").alias("charged_price"),
                         "catalogue_price", over.cast("double").alias("overcharge"))


def first_lines(orders: DataFrame) -> DataFrame:
    """The first arrival of each landed order id.

    Found on the arrival columns alone; the nested orders follow by a join.
    """
    first = (orders.groupBy(F.col("order_id").alias("_id")).agg(F.min(F.struct(*ARRIVAL)).alias("_first")))
    same = (F.col("order_id") == F.col("_id")) & (F.struct(*ARRIVAL) == F.col("_first"))
    return orders.join(first, same, "left_semi")


def allocate_stock(orders: DataFrame, products: DataFrame) -> DataFrame:
    """How many units of each unshipped item the stock covers, first come, first served.

    Of several landed lines of one order only the first counts.  Stored product
    rows that repeat count once, and stock below zero counts as none.
    """
    waiting = F.col("item.order_status_id").isin(*QUEUED_STATUSES) & (F.col("item.quantity") >= 1)
    queue = (first_lines(orders).select(*ARRIVAL, "order_id", F.posexplode("order_items").alias("pos", "item")).where(waiting)
             .select(*ARRIVAL, "order_id", (F.col("pos") + 1).alias("item_no"), _variant("item.product_specs.product").alias("variant"),
                     F.col("item.quantity").cast("long").alias("units")))
    stock = (products.distinct().groupBy(_variant("product").alias("_variant"))
             .agg(F.greatest(F.sum("quantity"), F.lit(0)).alias("_stock")))
    queued = total_before(queue, "variant", F.col("units"), "_before", (*ARRIVAL, "item_no"))
    left = F.greatest(F.coalesce("_stock", F.lit(0)) - F.col("_before"), F.lit(0))
    return (queued.join(stock, F.col("variant") == F.col("_variant"), "left").withColumn("allocated_units", F.least("units", left))
            .select("order_id", "item_no", "variant.*", "units", "allocated_units",
                    (F.col("units") - F.col("allocated_units")).alias("backordered_units")))
