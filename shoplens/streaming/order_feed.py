"""Restartable feeds of generated records, appended as comma-ended JSON lines.

A ``rate-micro-batch`` source numbers the records; each micro-batch turns
``rows_per_batch`` numbers into customers, products or orders exactly as the
generators in :mod:`shoplens.operators.generate` do.  Customers and products
are plain functions of their number and go through the text file sink.  Orders
join the customer and product pools once per batch and go to a sink that skips
batches it already holds.  Numbers from n on are dropped, so the folder ends
with exactly n lines however often the query is stopped and started again
from its checkpoint.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import generate
from shoplens.sources.json_lines import json_line
from shoplens.streaming import batch_sink


def _positions(spark: SparkSession, rows_per_batch: int) -> DataFrame:
    numbers = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch))
               .option("startTimestamp", 0).load())
    return numbers.select(F.col("value").alias("position"))


def start_feed(spark: SparkSession, kind: str, out_dir: str, checkpoint_dir: str, n: int,
               rows_per_batch: int = 1, seed: int = 0, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) a feed of 'customers' or 'products'; with ``available_now``, one batch a start."""
    makers = {"customers": generate.customers_at, "products": generate.products_at}
    if kind not in makers:
        raise ValueError(f"unknown record kind {kind!r}")
    records = makers[kind](_positions(spark, rows_per_batch).where(F.col("position") < n), n, seed)
    writer = (records.select(json_line(records).alias("value")).writeStream.format("text")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def feed_lines_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed order lines: order_id and the line text."""
    return batch_sink.read_text(spark, out_dir).select(
        F.get_json_object("value", "$.order_id").cast("bigint").alias("order_id"), F.col("value").alias("line"))


def run_order_feed(spark: SparkSession, customers: DataFrame, products: DataFrame, out_dir: str,
                   checkpoint_dir: str, n: int, rows_per_batch: int = 1, seed: int = 0,
                   max_batches: int | None = None) -> DataFrame:
    """Run (or resume) the order feed until all n lines are in the folder; returns them.

    ``max_batches`` stops it earlier, after about so many batches; the next run goes
    on from there.  A feed that ends by itself before its last line raises.
    """
    pools = generate.order_pools(customers, products)
    finished = threading.Event()
    batches = 0

    def append(positions: DataFrame, batch_id: int) -> None:
        nonlocal batches
        orders = generate.orders_at(positions.where(F.col("position") < n), pools, n, seed,
                                    few=rows_per_batch <= generate.FEW_ORDERS)
        batch_sink.append_text(orders.select(json_line(orders).alias("value")), batch_id, out_dir)
        batches += 1
        if batches == max_batches or not positions.where(F.col("position") >= n - 1).isEmpty():
            finished.set()

    query = (_positions(spark, rows_per_batch).writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint_dir).start())
    while not finished.wait(0.1):
        if not query.isActive:
            raise query.exception() or RuntimeError(f"the order feed ended before {n} lines were in {out_dir}")
    query.stop()
    return feed_lines_written(spark, out_dir)
