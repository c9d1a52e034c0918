"""Merkle proofs against a plain-Python tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the leaf to the root, left to right."""
    owners, siblings, nodes = [[i] for i in range(len(digests))], [[] for _ in digests], digests
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for i in range(len(nodes)):
            run = range(i // 8 * 8, min(len(nodes), i // 8 * 8 + 8))
            for leaf in owners[i]:
                siblings[leaf] += [nodes[j] for j in run if j != i]
        owners = [sum(owners[i:i + 8], []) for i in runs]
        nodes = [h(*nodes[i:i + 8]) for i in runs]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    """doc_id -> (leaf, subroot, root, digest of all siblings) for rows (doc_id, lang, text)."""
    mark = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append((row[0], h(*map(mark, row))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf for _, leaf in groups[lang]]) for lang in order]
    root, above = tree([subroot for subroot, _ in trees])
    return {doc_id: (leaf, subroot, root, h(*below, *over)) for lang, (subroot, sides), over in zip(order, trees, above)
            for (doc_id, leaf), below in zip(groups[lang], sides)}


# A layer holds 512 leaves, so these sizes need one layer, more than one, or only a part of one.
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 700, "": 9, None: 65, "é": 1, "z": 64},
                                   {f"l{i}": 1 for i in range(11)} | {"en": 4100}])
def test_proofs_match_a_plain_tree(spark, sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [(i * 7919 % 100_003 - 50, lang, None if i % 5 == 0 else f"Text {i} é") for i, lang in enumerate(langs)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    leaves = documents.select("*", manifest.leaf_digest(*map(F.col, documents.columns)).alias("leaf"))
    proved = manifest.prove(leaves).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof")))
    found = proved.withColumn("sides", manifest.proof_digest(F.col("proof"))).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.sides) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.root for r in found)


def test_a_changed_leaf_misses_the_root(spark):
    leaves = spark.range(20).select("id", F.lit("x").alias("kind"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = manifest.prove(leaves, "kind", "id").withColumn("folded", manifest.fold(F.sha2("leaf", 256), F.col("proof")))
    assert proved.where("folded = root").count() == 0 and proved.count() == 20


def test_repeated_rows_clashing_columns_and_no_rows(spark):
    rows = [(None, None, "a", "old"), (1, None, "b", "old"), (1, None, "b", "old")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root string")
    found = manifest.prove(leaves).collect()
    assert {(r.doc_id, r.root) for r in found} == {(None, h("a", "b", "b")), (1, h("a", "b", "b"))} and len(found) == 3
    assert manifest.prove(leaves.limit(0)).count() == 0
