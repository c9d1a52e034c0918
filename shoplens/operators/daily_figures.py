"""Key figures of the shop at the end of each day while landed orders replace stored ones.

The merged table is never built day by day.  A landed order takes the place of
what its order id held before, so every day is a set of changes: orders and
spend that customers gain and lose.  Added up per customer, the changes tell
when customers appear, return or become premium, and added up per day they
give all figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money
from shoplens.operators.timelines import ARRIVAL
from shoplens.session import checkpoint_root

PREMIUM_SPEND = 500000


def _utc_day(arrived: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(arrived) / 86400).cast("int")


def _order_changes(orders: DataFrame, landed: DataFrame) -> DataFrame:
    """(day, customer_id, orders, spend): what customers gain and lose; stored orders come on a null day."""
    facts = [F.col("customer.customer_id").alias("customer_id"), money.order_value().alias("spend")]
    stored = orders.select("order_id", *facts)
    # The day's last line of an order id stands for it from that day on.
    last = (landed.select("order_id", _utc_day(F.col("arrived_at")).alias("day"), F.struct(*ARRIVAL).alias("at"), F.struct(*facts).alias("now"))
            .groupBy("order_id", "day").agg(F.max_by("now", "at").alias("now")))
    days = last.withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("day")))
    count = lambda n: F.lit(n).cast("long").alias("orders")
    gained = days.select("day", "now.customer_id", count(1), "now.spend")
    lost = days.where(F.col("before").isNotNull()).select("day", "before.customer_id", count(-1), (-F.col("before.spend")).alias("spend"))
    first = last.groupBy("order_id").agg(F.min("day").alias("day"))
    replaced = stored.join(first, "order_id").select("day", "customer_id", count(-1), (-F.col("spend")).alias("spend"))
    kept = stored.select(F.lit(None).cast("int").alias("day"), "customer_id", count(1), "spend")
    return kept.unionByName(gained).unionByName(lost).unionByName(replaced)


def key_figures_by_day(orders: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per UTC day from the first to the last landed order, days without one included.

    ``landed`` holds valid landed orders with their arrival.  Each row has the
    figures of the orders as merged by the end of its day.
    """
    checkpoint_root(orders.sparkSession)
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    changes = (_order_changes(orders, landed).groupBy("customer_id", "day").agg(F.sum("orders").alias("orders"), F.sum("spend").alias("spend"))
               .withColumns({"held": F.sum("orders").over(by_customer), "spent": F.sum("spend").over(by_customer)}))
    states = {"total_customers": F.col("held") > 0, "repeat_customers": F.col("held") > 1,
              "premium_customers": (F.col("held") > 0) & (F.col("spent") >= PREMIUM_SPEND)}
    turned = {name: is_so.cast("long") - F.coalesce(F.lag(is_so.cast("long")).over(by_customer), F.lit(0)) for name, is_so in states.items()}
    figures = ["orders", "spend", *states]
    daily = changes.withColumns(turned).groupBy("day").agg(*[F.sum(c).alias(c) for c in figures]).checkpoint()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    every = daily.sparkSession.range(1).select(F.explode(F.sequence(*[F.lit(d).cast("int") for d in (first, last)])).alias("day"))
    # One row per day: few enough for a single ordered window.
    so_far = Window.orderBy("day")
    totals = daily.join(every, "day", "full").select("day", *[F.sum(c).over(so_far).alias(c) for c in figures]).where("day IS NOT NULL")
    rate = F.when(F.col("total_customers") > 0, F.col("repeat_customers") * 100.0 / F.col("total_customers"))
    return totals.select(F.date_from_unix_date("day").alias("day"), "orders", "total_customers", "repeat_customers",
                         rate.cast("double").alias("retention_rate"), "premium_customers", F.col("spend").cast("double").alias("total_sales"))
