"""Shards of nearly equal bytes that keep equal texts together.

Documents with equal texts form one atomic group.  Groups stand in the order
of their text's hash, and the shards are a contiguous partition of that order
whose largest shard is as small as possible.  The smallest feasible capacity
is found by binary search: a capacity is feasible if filling shards greedily,
group by group, needs no more shards than asked for.

No task and no driver sees every group.  Spark sums the group sizes in hash
ranges; the driver searches over those sums and asks for a finer split of
only the few ranges in which a cut can still fall, until every such range is
one group.  At most ``RANGES`` sums are fetched at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import running_total, stored

RANGE_BITS = 14
RANGES = 1 << RANGE_BITS


def _reach(position: int, capacity: int, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray, split: bool) -> int:
    """How far a shard of ``capacity`` bytes starting at ``position`` gets; ``split`` cuts ranges of several groups anywhere."""
    limit = position + capacity
    i = int(np.searchsorted(ends, limit, "right"))
    if i == len(ends):
        return int(ends[-1])
    if split and not whole[i]:
        return limit
    return max(position, int(starts[i]))


def _fill(capacity: int, shards: int, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray, split: bool) -> list[int]:
    """Greedy cut positions of ``shards`` shards; the last equals the total if the capacity is feasible."""
    cuts, position = [], 0
    for _ in range(shards):
        position = _reach(position, capacity, starts, ends, whole, split)
        cuts.append(position)
    return cuts


def smallest_capacity(sizes: np.ndarray, whole: np.ndarray, shards: int, split: bool) -> int:
    """The smallest capacity with which greedy filling fits all ``sizes`` into ``shards`` shards."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    total = int(ends[-1])
    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        if _fill(middle, shards, starts, ends, whole, split)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return low


def _range_sums(keyed: DataFrame, bits: int, parents: list[int] | None, parent_bits: int) -> np.ndarray:
    """(first key, last key, bytes) of each non-empty hash range, in order, optionally inside given ranges only."""
    if parents is not None:
        keyed = keyed.where(F.shiftright("text_key", 64 - parent_bits).isin(parents))
    sums = (keyed.groupBy(F.shiftright("text_key", 64 - bits).alias("range"))
            .agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"), F.sum("size").alias("bytes")))
    return np.array(sorted((r["first"], r["last"], r["bytes"]) for r in sums.collect()), np.int64).reshape(-1, 3)


def balanced_cuts(keyed: DataFrame, shards: int) -> list[int]:
    """The first ``text_key`` of every shard but the first, for the smallest feasible capacity.

    ``keyed`` has ``text_key`` (long) and ``size`` (long, positive); rows with
    equal keys stay together.
    """
    bits = RANGE_BITS
    ranges = _range_sums(keyed, bits, None, 0)
    while len(ranges):
        sizes, whole = ranges[:, 2], ranges[:, 0] == ranges[:, 1]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        high = smallest_capacity(sizes, whole, shards, False)
        low = smallest_capacity(sizes, whole, shards, True)
        first = _fill(low, shards, starts, ends, whole, False)
        last = _fill(high, shards, starts, ends, whole, True)
        open_ranges = np.zeros(len(ranges), bool)
        for a, b in zip(first, last):
            open_ranges |= (ends > a) & (starts < b + 1) & ~whole
        if not open_ranges.any() or bits == 64:
            cuts = _fill(high, shards, starts, ends, whole, False)
            return [int(ranges[np.searchsorted(starts, c), 0]) for c in cuts[:-1] if c < ends[-1]]
        parents = sorted({int(k) >> (64 - bits) for k in ranges[open_ranges, 0]})
        finer = min(64, bits + max(1, RANGE_BITS - len(parents).bit_length()))
        inner = _range_sums(keyed, finer, parents, bits)
        ranges = np.concatenate([ranges[~open_ranges], inner])
        ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
        bits = finer
    return []


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): documents dealt to ``shards`` shards of nearly equal bytes.

    ``size`` is the text's UTF-8 bytes plus one, so empty documents count;
    a null text counts as an empty one.  Equal texts share a shard.  ``slot``
    numbers the documents of a shard from 0 without gaps.  Needs ``doc_id``
    (unique, not null) and ``text``; an empty table gives an empty result, and
    with fewer groups than shards the last shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = stored(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text.cast("binary")).alias("text_crc32"),
                                    F.xxhash64(text).alias("text_key")), "shard-keys")
    shard = F.lit(0)
    for key in balanced_cuts(keyed, shards):
        shard = shard + (F.col("text_key") >= F.lit(key)).cast("int")
    dealt = keyed.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return running_total(dealt, "shard", "doc_id", F.lit(1), "slot")
