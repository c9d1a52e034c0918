"""A Merkle tree over the documents of a dataset, with a proof for every document.

Leaves are ordered by document id within each language; every eight
consecutive digests become the digest of their joined text, until one is left
per language.  The languages' digests, in order, form a tree of the same kind
on top.  The root stands for the whole dataset: a document and its proof give
the root again exactly if the document is unchanged.

A leaf's rank, written in base eight, is its path through the tree.  Blocks of
``8 ** BLOCK_LEVELS`` leaves are nested into one row by grouping away one
digit after another; the blocks' digests are the leaves of the next, far
smaller layer.  On the way back every block's row unfolds into its leaves with
their proofs.  No row holds more than a block, however large a language is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

FANOUT = 8
BLOCK_LEVELS = 3
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests in a proof, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` plus ``_rank``, their place from 0 in their group, and ``_levels``, the height of its tree.

    Ranks are counted inside range partitions and then moved on by what earlier
    partitions hold, so a group is never in one task.
    """
    kept = stored(rows.withColumn("_tie", F.monotonically_increasing_id()), "leaves")
    order = [*order, "_tie"]
    dealt = stored(kept.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ordered-leaves")
    earlier = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    levels = sum((F.col("_size") > FANOUT ** level).cast("int") for level in range(21))
    parts = (dealt.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .withColumn("_size", F.sum("_n").over(Window.partitionBy("_g")))
             .select("_g", "_p", "_before", levels.alias("_levels")))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (dealt.withColumn("_inside", inside).join(parts, (F.col(group) == F.col("_g")) & (F.col("_part") == F.col("_p")))
            .select(*rows.columns, (F.col("_before") + F.col("_inside")).alias("_rank"), "_levels"))


def _nest(nodes: DataFrame, layer: int) -> DataFrame:
    """One row per block of ``nodes (_group, _levels, _rank, _digest, _row)``: its digest and nested nodes."""
    digits = [F.expr(f"int(shiftright(_rank, {3 * level}) & {FANOUT - 1})").alias(f"_digit{level}") for level in range(BLOCK_LEVELS)]
    rows = nodes.select("_group", "_levels", F.expr(f"shiftright(_rank, {3 * BLOCK_LEVELS})").alias("_block"), *digits,
                        F.col("_digest").alias("digest"), F.col("_row").alias("inner")).repartition("_group", "_block")
    for level in range(BLOCK_LEVELS):
        left = [f"_digit{above}" for above in range(level + 1, BLOCK_LEVELS)]
        run = F.sort_array(F.collect_list(F.struct(F.col(f"_digit{level}").alias("digit"), "digest", "inner")))
        joined = F.when(F.col("_levels") > layer * BLOCK_LEVELS + level, F.sha2(F.array_join("inner.digest", ""), 256))
        rows = (rows.groupBy("_group", "_levels", "_block", *left).agg(run.alias("inner"))
                .withColumn("digest", F.coalesce(joined, F.col("inner")[0]["digest"])))
    return rows.select("_group", "_levels", F.col("_block").alias("_rank"), F.col("digest").alias("_digest"),
                       F.col("inner").alias("_row"))


def _unfold(blocks: DataFrame, layer: int, carried: list[str]) -> DataFrame:
    """The nodes of blocks, with their place, row and proof; ``_above`` is the proof of the block."""
    def steps(run: Column, place: Column, level: int) -> Column:
        join = lambda start, size: F.array_join(F.slice(run["digest"], start, size), "")
        step = F.array(F.struct(join(F.lit(1), place).alias("before"), join(place + 2, F.lit(FANOUT)).alias("after")))
        return F.when(F.col("_levels") > layer * BLOCK_LEVELS + level, step).otherwise(F.array().cast(PROOF))

    def leaves(run: Column, level: int, place: Column, above: Column) -> Column:
        def one(node: Column, i: Column) -> Column:
            here, proof = place * FANOUT + node["digit"], F.concat(steps(run, i, level), above)
            if level:
                return leaves(node["inner"], level - 1, here, proof)
            return F.struct(here.alias("_rank"), node["inner"].alias("_row"), proof.alias("_above"))
        nodes = F.transform(run, one)
        return F.flatten(nodes) if level else nodes

    return blocks.select("_group", *carried, F.inline(leaves(F.col("_row"), BLOCK_LEVELS - 1, F.col("_rank"), F.col("_above"))))


def _tops(nodes: DataFrame, most_levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every layer, and the digest of each group's tree."""
    layers = []
    for layer in range(max(1, -(-most_levels // BLOCK_LEVELS))):
        nodes = stored(_nest(nodes, layer), f"tree-layer-{layer}")
        layers.append(nodes)
        nodes = nodes.withColumn("_row", F.lit(None).cast("boolean"))
    return layers, nodes.select("_group", F.col("_digest").alias("_top"))


def _proofs(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its whole proof; ``above`` holds what follows it per group (``_above``) and columns to carry."""
    carried = [c for c in above.columns if c not in ("_group", "_above")]
    nodes = above.withColumn("_rank", F.lit(0).cast("long"))
    for layer in reversed(range(len(layers))):
        blocks = layers[layer].join(nodes.select("_group", "_rank", "_above", *carried), ["_group", "_rank"])
        nodes = _unfold(blocks, layer, carried)
    return nodes


def _most_levels(nodes: DataFrame) -> int:
    return nodes.agg(F.max("_levels")).first()[0] or 0


def prove(leaves: DataFrame, group: str = "lang", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` plus ``subroot`` (their group's digest), ``root`` (the dataset's) and ``proof``.

    ``proof`` lists, from the leaf to the root, the joined digests before and
    after the document's own (see :func:`fold`).  A null group comes first and
    is a group like any other.  Null keys come first in their group, and rows
    with equal keys follow each other in the order of their digests.  Without
    rows the result is empty.  Existing columns of the new names are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    # A mark before the name keeps null apart from the empty name, and first.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(named.alias("_group"), F.col(key).alias("_key"), F.col(leaf).alias("_digest"), F.struct(*kept).alias("_row"))
    ranked = stored(_ranked(rows, "_group", ["_key", "_digest"]), "ranked-leaves")
    layers, tops = _tops(ranked, _most_levels(ranked))

    groups = tops.select(F.lit("").alias("_group"), F.col("_group").alias("_key"), F.col("_top").alias("_digest"),
                         F.struct(F.col("_group").alias("name"), F.col("_top").alias("subroot")).alias("_row"))
    group_nodes = stored(_ranked(groups, "_group", ["_key"]), "ranked-groups")
    group_layers, root = _tops(group_nodes, _most_levels(group_nodes))
    above = _proofs(group_layers, root.select("_group", F.array().cast(PROOF).alias("_above"), F.col("_top").alias("root")))
    found = _proofs(layers, above.select(F.col("_row.name").alias("_group"), "_above", "_row.subroot", "root"))
    return found.select(*[F.col(f"_row.{c}").alias(c) for c in kept], "subroot", "root", F.col("_above").alias("proof"))
