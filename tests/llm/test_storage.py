"""Splitting wide rows before a join."""

from __future__ import annotations

from shoplens.operators.wide_joins import split_rows


def test_rows_that_cannot_match_are_set_apart(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(2_000)] + [(None, "no id"), (None, "no id")], "id long, text string")
    wanted = spark.createDataFrame([(7,), (7,), (1_500,), (9_999,), (None,)], "wanted long")
    possible, rest = split_rows(rows, "id", wanted, "wanted")
    found, others = ([tuple(r) for r in part.collect()] for part in (possible, rest))
    assert {7, 1_500} <= {i for i, _ in found} and len(found) < 10
    assert sorted(found + others, key=str) == sorted([tuple(r) for r in rows.collect()], key=str)
    assert others.count((None, "no id")) == 2
