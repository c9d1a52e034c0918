"""Joins of wide rows with a few keys, without shuffling every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 17


def split_rows(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be among the wanted ones, and those where it is not.

    Only the first part has to be shuffled for a join, which matters for wide
    rows.  The wanted keys set bits in a table of ``FILTER_WORDS`` 64-bit
    words, at most 2 MB however many keys there are, which is safe to
    broadcast; more keys only put more rows into the first part.  Null keys
    are in the second.
    """
    word = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_WORDS)).cast("int")
    bit = lambda c: F.expr(f"shiftleft(1L, cast(pmod(xxhash64({c}, 5), 64) as int))")
    bits = wanted.groupBy(word(wanted_key).alias("_word")).agg(F.bit_or(bit(wanted_key)).alias("_bits"))
    marked = rows.join(F.broadcast(bits), word(key) == F.col("_word"), "left")
    possible = F.col(key).isNotNull() & F.coalesce(F.col("_bits").bitwiseAND(bit(key)) != 0, F.lit(False))
    return marked.where(possible).select(*rows.columns), marked.where(~possible).select(*rows.columns)
