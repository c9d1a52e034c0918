"""Link near-duplicate embeddings through a pivot-permutation index.

Reference points (pivots) are drawn from the vectors, well apart from each
other, so that the members of a crowded group have their nearest pivots in
common.  Each vector is described by its nearest pivots in order, and listed
under each of them.  Vectors that share enough pivots are candidates and are
compared exactly.  A pair counts only under the first pivot that it shares, so
no link is counted twice.  Identical vectors are folded into one with a count,
and long lists are cut into blocks that meet pairwise, so a crowded region is
spread over many tasks.  Pivots of crowded regions come first; in later lists
the blocks of a group that already met do not meet again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import Groups
from shoplens.llm.storage import stored
from shoplens.operators.graphs import connected_components

MOST_PIVOTS = 2_048
"""The largest number of pivots, which every task holds."""

ROWS_PER_PIVOT = 64
NEAREST = 10
SHARED = 2
"""A pair is compared if it shares this many of its nearest pivots."""

APART = 0.7
"""Pivots are less similar to each other than this share of the similarity that links vectors."""

BLOCK_ROWS = 2_000


def unit_rows(vectors: pa.Array, dimension: int) -> np.ndarray:
    """The vectors of a list array as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), dimension)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that can be compared, as doubles.

    Left out are null, empty and zero vectors, and those with a null or
    non-finite component.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)))


def spread_pivots(drawn: np.ndarray, similar: float) -> np.ndarray:
    """Unit rows of ``drawn`` less similar to each other than ``similar``, those nearest to most rows first."""
    near = drawn @ drawn.T
    kept, free = [], np.ones(len(drawn), bool)
    for row in range(len(drawn)):
        if free[row]:
            kept.append(row)
            free &= near[row] < similar
    crowd = np.bincount(near[:, kept].argmax(axis=1), minlength=len(kept))
    return drawn[kept][np.argsort(-crowd, kind="stable")]


def _pivot_lists(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """``vectors`` plus ``pivots``: the numbers of the nearest pivots, nearest first."""
    dimension = pivots.shape[1]

    def order(batches):
        for batch in batches:
            for a in range(0, len(batch), 4_096):
                part = batch.slice(a, 4_096)
                near = unit_rows(part.column(2), dimension) @ pivots.T
                found = np.argsort(-near, axis=1, kind="stable")[:, :nearest].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(found), pa.list_(pa.int32()))],
                                                 names=["vec_id", "copies", "embedding", "pivots"])

    return vectors.mapInArrow(order, "vec_id long, copies long, embedding array<double>, pivots array<int>")


def _block_entries(listed: DataFrame) -> DataFrame:
    """Every vector under each of its pivots, once for each pair of blocks (i, j) in which it is compared.

    In a list of more than one block, the vectors whose first pivot is the
    most common earlier one have met under that pivot: they get blocks of
    their own (``met``), which are compared with the other blocks only.
    """
    first = F.array_min("pivots").alias("first")
    counts = listed.select(F.explode("pivots").alias("_pivot"), first).groupBy("_pivot", "first").agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.when(F.col("first") < F.col("_pivot"), F.struct("n", "first")))
    blocks = lambda rows: F.ceil(rows / BLOCK_ROWS).cast("int")
    sizes = (counts.groupBy("_pivot").agg(F.sum("n").alias("rows"), most.alias("most"))
             .withColumn("most", F.when(F.col("rows") > BLOCK_ROWS, F.col("most")))
             .withColumn("met_rows", F.coalesce("most.n", F.lit(0)))
             .select("_pivot", F.col("most.first").alias("met_first"), blocks(F.col("met_rows")).alias("met_blocks"),
                     blocks(F.col("rows") - F.col("met_rows")).alias("blocks")))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.greatest(count, F.lit(1))).cast("int")
    met = F.coalesce(F.col("first") == F.col("met_first"), F.lit(False))
    return (listed.withColumn("first", first).withColumn("pivot", F.explode("pivots"))
            .join(F.broadcast(sizes), F.col("pivot") == F.col("_pivot"))
            .withColumn("own", F.when(met, F.col("blocks") + block(F.col("met_blocks"))).otherwise(block(F.col("blocks"))))
            .withColumn("others", F.when(met, F.col("blocks")).otherwise(F.col("blocks") + F.col("met_blocks")))
            .where(F.col("others") > 0)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("others", F.lit(1)) - 1)))
            .select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
                    "vec_id", "copies", "embedding", "pivots"))


def linked_pairs(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, pivot: int,
                 cosine: float, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs that are near enough, share enough pivots, and share none before ``pivot``."""
    a, b = np.nonzero(x @ y.T >= cosine)
    least, other = px.min(axis=1)[a], py.min(axis=1)[b]
    new = (least != other) | (least == pivot)
    a, b = a[new], b[new]
    keep = np.zeros(len(a), bool)
    for start in range(0, len(a), 50_000):
        one, two = px[a[start:start + 50_000]], py[b[start:start + 50_000]]
        same = one[:, :, None] == two[:, None, :]
        first = np.where(same.any(axis=2), one, np.iinfo(np.int32).max).min(axis=1)
        keep[start:start + 50_000] = (same.sum(axis=(1, 2)) >= shared) & (first == pivot)
    return a[keep], b[keep]


def near_duplicates(embeddings: DataFrame, cosine: float = 0.9, nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """(vec_id, n_links, component_id) for every vector.

    ``n_links`` counts the other vectors with a cosine similarity of at least
    ``cosine`` that the index retrieves; ``component_id`` is the smallest
    vec_id that links reach.  Vectors that ``usable_vectors`` leaves out have
    no links.  Vectors of different lengths are never linked: each length, of
    which a table has few, gets an index of its own.  Needs ``vec_id``
    (unique, not null) and ``embedding`` (array of numbers); other columns are
    ignored.
    """
    keyed = stored(usable_vectors(embeddings).withColumn("length", F.size("embedding")).withColumn("low", F.xxhash64("embedding"))
                   .withColumn("high", F.xxhash64("embedding", F.lit(3))), "vectors")
    kinds = stored(keyed.groupBy("low", "high").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vector-kinds")
    distinct = keyed.join(kinds.select("vec_id", "copies"), "vec_id").select("vec_id", "copies", "embedding", "length")
    sizes = distinct.groupBy("length").count().orderBy("length").collect()
    if not sizes:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = reduce(DataFrame.unionByName, [
        _links_of_one_length(distinct.where(F.col("length") == r["length"]).drop("length"), r["count"], cosine, nearest, shared)
        for r in sizes])
    links = found.groupBy(F.col("vec_id").alias("_linked")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("vec_id").alias("a"), F.col("head").alias("b")))
    described = (kinds.join(links, F.col("vec_id") == F.col("_linked"), "left").join(joined, F.col("vec_id") == F.col("id"), "left")
                 .select("low", "high", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id")))
    members = keyed.select(F.col("vec_id").alias("_vec"), "low", "high").join(described, ["low", "high"])
    return embeddings.select("vec_id").join(members, F.col("vec_id") == F.col("_vec"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _links_of_one_length(distinct: DataFrame, count: int, cosine: float, nearest: int, shared: int) -> DataFrame:
    """(vec_id, links, head) for each block in which one of ``count`` different vectors has links."""
    number = min(MOST_PIVOTS, max(shared, count // ROWS_PER_PIVOT))
    drawn = distinct.orderBy(F.xxhash64("vec_id", F.lit(11)), "vec_id").limit(number).select("embedding").toArrow()
    vectors = drawn.column(0).combine_chunks()
    dimension = len(vectors[0])
    pivots = spread_pivots(unit_rows(vectors, dimension), cosine * APART)
    listed = stored(_pivot_lists(distinct, pivots, nearest), "pivot-lists")
    entries = _block_entries(listed)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, own = (table.column(c).to_numpy() for c in ("vec_id", "copies", "own"))
        pivot, i, j = (table.column(c)[0].as_py() for c in ("pivot", "i", "j"))
        rows = unit_rows(table.column("embedding").chunk(0), dimension)
        places = table.column("pivots").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        links, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
        for start in range(0, len(left), 500):
            some = left[start:start + 500]
            a, b = linked_pairs(rows[some], rows[right], places[some], places[right], pivot, cosine, min(shared, places.shape[1]))
            a, b = some[a], right[b]
            a, b = (a[a < b], b[a < b]) if i == j else (a, b)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            for one in np.unique(a).tolist():
                groups.join(one, b[a == one])
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked], "head": ids[groups.label[linked]]})

    return stored(entries.groupBy("pivot", "i", "j").applyInArrow(compare, "vec_id long, links long, head long"), "vector-links")
