"""What the landed feed says over time: weekly order value, returning customers, newest product names.

Only valid order lines count (the same rules as order ingestion); re-appended
lines count again, as they do in the running totals.  Weeks start on Monday
00:00 UTC, so a week's figures do not move with the reader's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money
from shoplens.operators.timelines import ARRIVAL
from shoplens.session import checkpoint_root
from shoplens.sources import feed


def week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``, whatever the session time zone.

    ``date_trunc`` works on the session's wall clock, so the instant is first
    shown as its UTC wall clock, truncated, and turned back into an instant.
    """
    zone = F.current_timezone()
    return F.from_utc_timestamp(F.date_trunc("week", F.to_utc_timestamp(ts, zone)), zone)


def order_value_by_week(lines: DataFrame) -> DataFrame:
    """Per arrival week: valid order lines, distinct order ids, distinct customers and order value."""
    parsed = feed.parse_lines(lines, "orders").where("valid")
    orders = parsed.select(week_start(F.col("arrived_at")).alias("week_start"),
                           *feed.record_columns("orders"))
    facts = orders.select("week_start", "order_id", F.col("customer.customer_id").alias("customer_id"),
                          money.order_value().alias("value"))
    agg = facts.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money.sum_amount("value").alias("order_value"))
    return agg.select("week_start", "order_lines", F.col("orders").cast("bigint"),
                      F.col("customers").cast("bigint"), "order_value")


def latest_product_names(lines: DataFrame) -> DataFrame:
    """One row per product id: the name in its last valid line, even if that name is null or empty."""
    parsed = feed.parse_lines(lines, "products").where("valid")
    names = parsed.select(F.col("record.product.product_id").alias("product_id"),
                          F.struct("record.product_name").alias("named"), F.struct(*ARRIVAL).alias("arrival"))
    last = names.groupBy("product_id").agg(F.max_by("named", "arrival").alias("last"))
    return last.select("product_id", F.col("last.product_name").alias("product_name"))


def weekly_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers who order again in later weeks, by the week of their first order.

    Lines with the same order id are one order, dated by the first of them.
    A customer's distinct weeks fit one row, so each customer is shuffled
    once, after repeated weeks are gone.
    """
    parsed = feed.parse_lines(lines, "orders").where("valid")
    first = (parsed.groupBy(F.col("record.order_id").alias("order_id"))
             .agg(F.min(F.struct(*ARRIVAL, F.col("record.customer.customer_id").alias("customer_id"))).alias("first")))
    utc_week = F.to_date(F.date_trunc("week", F.to_utc_timestamp("first.arrived_at", F.current_timezone())))
    weeks = (first.groupBy(F.col("first.customer_id").alias("customer_id"))
             .agg(F.collect_set(utc_week).alias("weeks")))
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Everyone is active in their own first week, so that week's count is the cohort's size.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", size.alias("customers"), "active_customers",
                         (F.col("active_customers") * 100.0 / size).cast("double").alias("retention_rate"))


UNUSUAL = 3
"""An hour is unusual beyond this many times its usual spread."""
NORMAL_SPREAD = 1.4826
"""Turns a median absolute difference into a standard deviation, for normally spread values."""


def feed_anomalies(lines: DataFrame) -> DataFrame:
    """Hours in which far more or fewer lines of a kind landed than usual at that UTC hour of the day.

    One row per kind and hour of the feed's whole span, silent hours included.
    The usual number and its spread are medians, which a few odd days don't move.
    """
    checkpoint_root(lines.sparkSession)
    seen = (lines.groupBy(feed.feed_kind(F.col("source_file")).alias("kind"), F.floor(F.unix_seconds("arrived_at") / 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines")).checkpoint())
    first, last = seen.agg(F.min("hour"), F.max("hour")).first()
    hours = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))
    every = seen.select("kind").distinct().select("kind", F.explode(hours).alias("hour"))
    counted = every.join(seen, ["kind", "hour"], "left").withColumn("lines", F.coalesce("lines", F.lit(0).cast("long")))
    same_hour = Window.partitionBy("kind", F.pmod("hour", F.lit(24)))
    usual = counted.withColumn("expected", F.median("lines").over(same_hour)).withColumn("_off", F.abs(F.col("lines") - F.col("expected")))
    spread = usual.withColumn("spread", F.greatest(NORMAL_SPREAD * F.median("_off").over(same_hour), F.lit(1.0)))
    return spread.select("kind", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "lines", "expected", "spread",
                         (F.col("_off") > UNUSUAL * F.col("spread")).alias("anomaly"))
