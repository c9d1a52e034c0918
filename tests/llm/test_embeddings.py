"""The embedding index against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np

from shoplens.llm.embeddings import near_duplicates


def test_links_match_brute_force_and_odd_vectors_stay_alone(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 24))
    near = np.repeat(base[:20], 5, axis=0) + draw.normal(scale=0.05, size=(100, 24))
    vectors = np.concatenate([base, near, base[:10], base[:10] * 3])
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicates(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert sum(got[i][0] for i in range(len(vectors))) >= 0.95 * (linked.sum() - len(vectors))
    assert all(got[i][0] <= linked[i].sum() - 1 for i in range(len(vectors)))
    assert got[410] == got[0] and got[0][1] == 0
    assert all(got[1000 + i] == (0, 1000 + i) for i in range(len(odd)))
    assert near_duplicates(table.limit(0)).count() == 0


def test_a_crowded_group_of_distinct_near_copies_keeps_its_links(spark):
    draw = np.random.default_rng(5)
    group = draw.normal(size=24) + draw.normal(scale=0.28, size=(5_000, 24))
    vectors = np.concatenate([group, draw.normal(size=(1_000, 24))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r["vec_id"]: r["n_links"] for r in near_duplicates(table).collect()}
    assert all(got[i] <= n for i, n in enumerate(expected.tolist()))
    assert sum(got.values()) >= 0.99 * expected.sum() > 1_000_000


def test_vectors_of_every_length_are_linked_among_themselves(spark):
    draw = np.random.default_rng(9)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(50)]
    rows += [(100 + i, [1.0, 2.0, 3.0 + i / 100]) for i in range(4)] + [(200, [5.0]), (201, [5.0]), (202, [-1.0])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.99).collect()}
    assert all(got[i] == (0, i) for i in [*range(50), 202])
    assert all(got[100 + i] == (3, 100) for i in range(4)) and got[200] == got[201] == (1, 200)
