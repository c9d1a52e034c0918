"""Streaming jobs over a landing folder: stopped and restarted, they equal the batch answer."""

from __future__ import annotations

import shutil
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from brute import classify
from conftest import tables
from shoplens.sources import feed
from shoplens.sources.tables import read_table


@pytest.fixture(scope="module")
def landed(spark, data_dir, tmp_path_factory):
    """The sf0.01 feed dealt by line into four folders, so that lines land out of their arrival order."""
    root = str(tmp_path_factory.mktemp("parts"))
    lines = read_table(spark, tables(data_dir, "sf0.01"), "feed_lines")
    for i in range(4):
        lines.where(F.pmod(F.xxhash64("source_file", "line_no"), F.lit(4)) == i).coalesce(1).write.parquet(f"{root}/part-{i}")
    return root, lines


def run(spark, start, parts, tmp_path):
    """Land two folders, run until they are read, land the others and start again from the checkpoint."""
    landing, out, checkpoint = tmp_path / "landing", str(tmp_path / "out"), tmp_path / "ck"
    committed = []
    for names in (("part-3", "part-1"), ("part-0", "part-2")):
        for name in names:
            shutil.copytree(f"{parts}/{name}", landing / name)
        query = start(spark, str(landing), out, str(checkpoint), max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
        committed.append(len([f for f in (checkpoint / "commits").iterdir() if f.name.isdigit()]))
    assert 0 < committed[0] < committed[1]
    return out


def test_batch_sink_skips_a_replayed_batch(spark, tmp_path):
    from shoplens.streaming import batch_sink
    root = str(tmp_path / "sink")
    rows = spark.createDataFrame([(1, 10)], "k long, v long")
    batch_sink.append_batch(rows, 0, root)
    batch_sink.append_batch(rows.withColumn("v", F.lit(99).cast("long")), 0, root)  # replay of batch 0
    batch_sink.append_batch(rows.withColumn("v", F.lit(20).cast("long")), 1, root)
    # A batch folder without _SUCCESS (a write that died) is ignored.
    (tmp_path / "sink" / "batch=2-deadbeef0000").mkdir()
    updates = batch_sink.read_batches(spark, root, rows.schema)
    assert sorted((r.k, r.v, r.batch_id) for r in updates.collect()) == [(1, 10, 0), (1, 20, 1)]
    latest = batch_sink.latest_per_key(updates, ["k"]).collect()
    assert [(r.k, r.v) for r in latest] == [(1, 20)]


@pytest.fixture(scope="module")
def in_order(spark, data_dir, tmp_path_factory):
    """The sf0.1 feed in four folders that land in the order of arrival, and its valid records by kind."""
    root = str(tmp_path_factory.mktemp("weeks"))
    lines = read_table(spark, tables(data_dir, "sf0.1"), "feed_lines")
    first, last = lines.selectExpr("min(unix_micros(arrived_at))", "max(unix_micros(arrived_at))").first()
    part = F.least(F.floor((F.unix_micros("arrived_at") - first) / (last - first) * 4), F.lit(3))
    for i, name in enumerate(("part-3", "part-1", "part-0", "part-2")):
        lines.where(part == i).coalesce(1).write.parquet(f"{root}/{name}")
    records = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: (r.arrived_at, r.source_file, r.line_no)):
        kind = r.source_file.split("/")[1]
        state, obj = classify(r.value or "", kind)
        if state == "valid":
            records[kind].append((r.arrived_at, r.source_file, r.line_no, obj))
    return root, records, max(r.arrived_at for r in lines.select("arrived_at").collect())
