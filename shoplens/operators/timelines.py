"""What came before a row in its key's history, for keys of any size.

Rows are ordered by arrival.  A window runs inside each hour of a key, and
what earlier hours end with is carried into it, so that a key with a third of
all rows is still spread over many tasks.  ``key`` is never null; a struct of
several columns can hold nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

ARRIVAL = ("arrived_at", "source_file", "line_no")
"""The order in which lines arrived."""


def _hourly(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` plus their hour and the given columns, computed once for the two passes over them."""
    checkpoint_root(rows.sparkSession)
    return rows.withColumns({"_hour": F.date_trunc("hour", "arrived_at"), **columns}).checkpoint()


def _join_hours(rows: DataFrame, hours: DataFrame, key: str) -> DataFrame:
    return rows.join(hours, (F.col(key) == F.col("_key")) & F.col("_hour").eqNullSafe(F.col("_in")))


def latest_before(rows: DataFrame, key: str, value: Column, name: str, order: tuple[str, ...] = ARRIVAL,
                  backwards: bool = False) -> DataFrame:
    """``rows`` plus ``name``: the last non-null ``value`` among the key's earlier rows, null if there is none.

    ``backwards`` takes the nearest later row instead.  ``order`` begins with
    ``arrived_at``, whose null counts as the earliest time.
    """
    placed = _hourly(rows, _value=value)
    turn = (lambda c: F.desc(c)) if backwards else (lambda c: F.asc(c))
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(*map(turn, by)).rowsBetween(Window.unboundedPreceding, -1)
    pick = F.min_by if backwards else F.max_by
    # Rows without a value have no place in the order, so an hour ends with its last value.
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    hours = placed.groupBy(F.col(key).alias("_key"), F.col("_hour").alias("_in")).agg(pick("_value", place).alias("_end"))
    carried = hours.select("_key", "_in", F.last("_end", True).over(earlier(["_key"], ["_in"])).alias("_carried"))
    inside = placed.withColumn("_inside", F.last("_value", True).over(earlier([key, "_hour"], order)))
    return _join_hours(inside, carried, key).select(*rows.columns, F.coalesce("_inside", "_carried").alias(name))


def total_before(rows: DataFrame, key: str, value: Column, name: str, order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """``rows`` plus ``name``: the sum of the whole number ``value`` over the key's earlier rows, from 0."""
    placed = _hourly(rows, _value=value.cast("long"))
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    hours = placed.groupBy(F.col(key).alias("_key"), F.col("_hour").alias("_in")).agg(F.sum("_value").alias("_sum"))
    carried = hours.select("_key", "_in", F.sum("_sum").over(earlier(["_key"], ["_in"])).alias("_carried"))
    inside = placed.withColumn("_inside", F.sum("_value").over(earlier([key, "_hour"], order)))
    zero = F.lit(0).cast("long")
    return _join_hours(inside, carried, key).select(
        *rows.columns, (F.coalesce("_inside", zero) + F.coalesce("_carried", zero)).alias(name))
