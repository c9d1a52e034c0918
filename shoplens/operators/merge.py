"""Merging landed records into stored tables: the latest arrival per key wins.

The latest (arrived_at, source_file, line_no) per key is a ``max`` aggregate
over those small columns, with map-side partial aggregation, so a key that
recurs in a third of all lines is reduced before the shuffle instead of
being gathered in one task; the winning records are then picked by a
semi-join on key and arrival.  Stored rows whose key has a winner are
removed with an anti-join, for which only rows that may have one are
shuffled, and winners are added with ``from_feed = true``.
Merging the same feed twice gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.wide_joins import split_rows

ARRIVAL_ORDER = ("arrived_at", "source_file", "line_no")


def latest_per_key(records: DataFrame, keys: list[Column], record_cols: list[str]) -> DataFrame:
    """One row per key: the record of the latest arrival (``record_cols`` kept).

    The latest arrival per key is found on the small (key, arrival) columns
    with a hash aggregate, then the full records are picked by an equi-join on
    key and arrival; the wide records are never sorted or carried through an
    aggregate.  Lines equal in (source_file, line_no) are copies, so at most
    one record survives per key.
    """
    named = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    key_names = [f"_k{i}" for i in range(len(keys))]
    keyed = records.select(*named, *[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in record_cols])
    latest = (keyed.groupBy(*key_names)
              .agg(F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("_a"))
              .select(*[F.col(k).alias(f"_latest{k}") for k in key_names],
                      *[F.col(f"_a.{c}").alias(f"_latest_{c}") for c in ARRIVAL_ORDER]))
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"_latest{k}")) for k in key_names]
                  + [F.col(c) == F.col(f"_latest_{c}") for c in ARRIVAL_ORDER])
    picked = keyed.join(latest, cond, "left_semi")
    return picked.dropDuplicates(key_names).select(*record_cols)


def upsert(stored: DataFrame, winners: DataFrame, key_exprs, record_cols: list[str]) -> DataFrame:
    """Stored rows without a winner (flag kept) plus the winners (``from_feed`` true).

    ``key_exprs(df)`` returns the key columns of a frame with the record layout.
    """
    # As text, keys of equal value look alike whatever their integer type, and nulls are a value too.
    as_text = lambda df: F.concat_ws("|", *[k.cast("string") for k in key_exprs(df)])
    keyed_winners = winners.select(*[k.alias(f"_k{i}") for i, k in enumerate(key_exprs(winners))], as_text(winners).alias("_text"))
    replaceable, untouched = split_rows(stored.withColumn("_key", as_text(stored)), "_key", keyed_winners, "_text")
    stored_keys = key_exprs(replaceable)
    cond = reduce(lambda a, b: a & b,
                  [sk.eqNullSafe(keyed_winners[f"_k{i}"]) for i, sk in enumerate(stored_keys)])
    flag = F.coalesce(F.col("from_feed"), F.lit(False)) if "from_feed" in stored.columns else F.lit(False)
    kept = replaceable.join(keyed_winners, cond, "left_anti").unionByName(untouched).select(*record_cols, flag.alias("from_feed"))
    return kept.unionByName(winners.select(*record_cols, F.lit(True).alias("from_feed")))


def customer_key(df: DataFrame) -> list[Column]:
    return [df["customer_id"]]


def order_key(df: DataFrame) -> list[Column]:
    return [df["order_id"]]


def product_key(df: DataFrame) -> list[Column]:
    return [df["product"]["product_id"], df["product"]["size_id"], df["product"]["color"]]
