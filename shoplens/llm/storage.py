"""Intermediate tables and blocked running totals shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.wide_joins import split_rows
from shoplens.session import new_work_dir

BLOCK_ROWS = 5_000
"""Rows that one window group holds at most, on average, in a running total."""


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The files cut the lineage and survive lost executors, and the reread
    table has exact statistics for adaptive execution.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, group: str, key: str, value: Column, name: str,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``value`` over earlier rows of the same group.

    Rows of a group are ordered by a hash of ``key`` (unique, not null), so
    the result is the same on every run.  Each group is cut into hash blocks:
    a window runs inside a block, and the totals of earlier blocks are added
    to it, so a group that holds a third of all rows is still spread out.
    ``group`` must not be null.
    """
    blocks = max(1, -(-rows.count() // block_rows))
    placed = (rows.withColumn("_value", value.cast("long"))
              .withColumn("_order", F.xxhash64(key, F.lit(17)))
              .withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")))
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(F.col(group).alias("_group"), "_block").agg(F.sum("_value").alias("_sum"))
              .select("_group", F.col("_block").alias("_in"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, "_block").orderBy("_order", key)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = placed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = summed.join(starts, (F.col(group) == F.col("_group")) & (F.col("_block") == F.col("_in")))
    return joined.select(*rows.columns, (F.col("_inside") + F.col("_start")).alias(name))


def possible_rows(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among the wanted ones."""
    return split_rows(rows, key, wanted, wanted_key)[0]
