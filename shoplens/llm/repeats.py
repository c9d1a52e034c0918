"""Remove long byte strings that occur more than once in a corpus.

This is a suffix-array search over the suffixes that can matter.  Every
window of ``length`` bytes contains one anchor: the place whose next ``LEAD``
bytes have the smallest hash.  Equal windows have equal anchors, so only
suffixes at anchors are sorted across the cluster.  Consecutive windows with
the same anchor form a stretch.

Stretches that occur verbatim several times are folded into one, with a
count.  Where an anchor's leading bytes also occur in other stretches, one
copy of each is range-partitioned by its leading bytes, with splitters that
Spark samples.  Equal leading bytes share a bucket, so no match crosses a
bucket's boundary.  A bucket sorts its windows by multikey quicksort over
tokens of ``TOKEN`` bytes: after each token only ties are sorted further, and
ties after the last token are repeated windows.

A passage that very many texts surround differently gives more stretches
around one anchor than a bucket should hold.  Their windows are hashed and
counted one by one instead, so they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import possible_rows, stored
from shoplens.llm.text_arrays import flat_bytes, frugal, mix, row_slices, running_hash, span_hash

LEAD = 64
TOKEN = 50
BUCKET_STRETCHES = 2_500
"""Stretches, of less than twice ``length`` bytes each, that one bucket sorts, about."""

STRETCH = "doc_id long, lead long, stretch long, first long, windows int"
PARTS = "lead long, stretch long, parts array<struct<start:int,end:int>>"
PART_LISTS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    shaped = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(shaped, axis=1).reshape(-1)
    behind = np.minimum.accumulate(shaped[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, windows, lead hash, stretch hash) for every anchor of the texts."""
    if len(data) < length:
        return (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    running = running_hash(data)
    places = np.arange(len(data) - LEAD + 1)
    leads = span_hash(running, places, places + LEAD)
    bits = np.uint64(len(data).bit_length())
    anchors = sliding_least((leads >> bits << bits) | places.astype(np.uint64), length - LEAD + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:len(anchors)] == owner[length - 1:]
    change = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
                             | (owner[1:len(anchors)] != owner[:len(anchors) - 1]), [True]])
    firsts, ends = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
    anchor = (anchors[firsts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return owner[firsts], firsts, ends - firsts + 1, leads[anchor], span_hash(running, firsts, ends + length)


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(windows of each text, start of every window), for texts one after another."""
    windows = np.diff(offsets) - length + 1
    return windows, np.repeat(offsets[:-1] - np.cumsum(windows) + windows, windows) + np.arange(int(windows.sum()))


def token_keys(running: np.ndarray, at: np.ndarray, group: np.ndarray, place: int, length: int) -> np.ndarray:
    """Keys of windows after the token at ``place``, from their keys before it."""
    return mix(group + np.uint64(place)) + span_hash(running, at + place, at + min(place + TOKEN, length))


def repeated_windows(texts: pa.Array, leads: np.ndarray, length: int) -> np.ndarray:
    """For every window of the texts, one after another, whether it occurs again after the same lead."""
    data, offsets = flat_bytes(texts)
    running = running_hash(data)
    windows, starts = window_starts(offsets, length)
    tied, group = np.arange(len(starts)), np.repeat(leads.view(np.uint64), windows)
    for place in range(0, length, TOKEN):
        key = token_keys(running, starts[tied], group, place, length)
        order = np.argsort(key)
        ordered = key[order]
        same = ordered[1:] == ordered[:-1]
        again = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(ordered) else same
        tied, group = tied[order[again]], ordered[again]
    found = np.zeros(len(starts), bool)
    found[tied] = True
    return found


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the runs of true values, ends exclusive."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _all_stretches(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b in row_slices(batch.column(1)):
                data, offsets = flat_bytes(batch.column(1).slice(a, b - a))
                owner, first, windows, lead, stretch = stretches(data, offsets, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[a + owner]), pa.array(lead.view(np.int64)), pa.array(stretch.view(np.int64)),
                    pa.array(first - offsets[owner]), pa.array(windows.astype(np.int32))],
                    names=["doc_id", "lead", "stretch", "first", "windows"])

    return documents.select("doc_id", "text").mapInArrow(find, STRETCH)


def _as_texts(values: pa.Array) -> pa.Array:
    """Binary values as strings, without a check that they are whole characters."""
    values = values.cast(pa.large_binary())
    return pa.LargeStringArray.from_buffers(len(values), values.buffers()[1], values.buffers()[2], offset=values.offset)


def _cut_stretches(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(lead, stretch, common, text) of the wanted stretches, cut out of their documents."""
    lists = wanted.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("lead", "stretch", "common", "first", "windows")).alias("cuts"))
    rows = possible_rows(documents.select("doc_id", "text"), "doc_id", wanted, "doc_id").join(lists, F.col("doc_id") == F.col("_doc"))
    return (rows.select(F.col("text").cast("binary").alias("text"), F.explode("cuts").alias("cut"))
            .select("cut.lead", "cut.stretch", "cut.common", F.substring(F.col("text"), (F.col("cut.first") + 1).cast("int"),
                                                          F.col("cut.windows") + (length - 1)).alias("text")))


def _compared(cut: DataFrame, buckets: int, length: int) -> DataFrame:
    """(lead, stretch, parts): the runs of repeated windows in each stretch, found bucket by bucket."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parted = [b for b in batches if len(b)]
        if not parted:
            return
        table = pa.Table.from_batches(parted)
        texts = _as_texts(table.column("text").combine_chunks())
        sizes = np.diff(flat_bytes(texts)[1]) - length + 1
        found = repeated_windows(texts, table.column("lead").to_numpy(), length)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        parts = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            start, end = runs(found[a:b])
            parts.append([{"start": s, "end": e} for s, e in zip(start.tolist(), end.tolist())])
        yield pa.RecordBatch.from_arrays([table.column("lead").combine_chunks(), table.column("stretch").combine_chunks(),
                                          pa.array(parts, PART_LISTS)], names=["lead", "stretch", "parts"])

    return (cut.select("lead", "stretch", "text").repartitionByRange(buckets, "lead")
            .mapInArrow(compare, PARTS).where(F.size("parts") > 0))


def _counted(cut: DataFrame, length: int) -> DataFrame:
    """The same as ``_compared``, by counting the hash of every window."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(batch.column(2)):
                part = batch.slice(a, b - a)
                data, offsets = flat_bytes(_as_texts(part.column(2)))
                windows, starts = window_starts(offsets, length)
                running, lead = running_hash(data), np.repeat(part.column(0).to_numpy(), windows)
                key = lead.view(np.uint64)
                for place in range(0, length, TOKEN):
                    key = token_keys(running, starts, key, place, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(lead), pa.array(np.repeat(part.column(1).to_numpy(), windows)),
                    pa.array((starts - np.repeat(offsets[:-1], windows)).astype(np.int32)), pa.array(key.view(np.int64))],
                    names=["lead", "stretch", "place", "key"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for places in batch.column(2).to_pylist():
                flags = np.zeros(max(places) + 1, bool)
                flags[places] = True
                start, end = runs(flags)
                parts.append([{"start": s, "end": e} for s, e in zip(start.tolist(), end.tolist())])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts, PART_LISTS)],
                                             names=["lead", "stretch", "parts"])

    windows = cut.select("lead", "stretch", "text").mapInArrow(frugal(hashed), "lead long, stretch long, place int, key long")
    again = stored(windows.groupBy(F.col("lead").alias("_lead"), F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).select("_lead", "_key"), "common-windows")
    return (possible_rows(windows, "key", again, "_key")
            .join(again, (F.col("lead") == F.col("_lead")) & (F.col("key") == F.col("_key")), "left_semi")
            .groupBy("lead", "stretch").agg(F.collect_list("place").alias("places")).mapInArrow(joined, PARTS))


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): each text without the bytes that repeated strings cover.

    A byte goes if it lies in a string of ``length`` bytes that starts
    anywhere else too, in the same document or another; overlaps count, and no
    copy is spared.  ``removed`` lists the maximal removed runs as (start,
    end) byte places, ``kept`` is what is left, as bytes.  Null counts as
    empty.  Needs ``doc_id`` (unique, not null) and ``text``; ``length`` is
    more than ``LEAD``.
    """
    found = stored(_all_stretches(documents, length), "stretches")
    kinds = stored(found.groupBy("lead", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first", "windows")).alias("one")), "stretch-kinds")
    shared = stored(kinds.groupBy(F.col("lead").alias("_lead")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "shared-leads")
    mixed = stored(kinds.join(shared, F.col("lead") == F.col("_lead"))
                   .select("lead", "stretch", "one.*", (F.col("n") > BUCKET_STRETCHES).alias("common")), "mixed-stretches")
    cut = stored(_cut_stretches(documents, mixed, length), "cut-stretches")
    sizes = {r["common"]: r["count"] for r in mixed.groupBy("common").count().collect()}
    parts = _compared(cut.where(~F.col("common")), max(1, -(-sizes.get(False, 0) // BUCKET_STRETCHES)), length)
    if sizes.get(True):
        parts = parts.unionByName(_counted(cut.where("common"), length))
    whole = kinds.where(F.col("copies") > 1).select("lead", "stretch", F.array(F.struct(
        F.lit(0).alias("start"), F.col("one.windows").alias("end"))).alias("parts"))
    repeated = whole.unionByName(parts).select(F.col("lead").alias("_lead"), F.col("stretch").alias("_stretch"), "parts")
    covered = (found.join(repeated, (F.col("lead") == F.col("_lead")) & (F.col("stretch") == F.col("_stretch")))
               .select(F.col("doc_id").alias("_doc"), F.explode(F.transform("parts", lambda p: F.struct(
                   (F.col("first") + p["start"]).alias("start"), (F.col("first") + p["end"] + (length - 1)).alias("end")))).alias("part"))
               .groupBy("_doc").agg(F.collect_list("part").alias("parts")))
    joined = documents.select("doc_id", "text").join(covered, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "parts")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for a, b in row_slices(batch.column(1)):
                part = batch.slice(a, b - a)
                data, offsets = flat_bytes(part.column(1))
                sizes, removed, kept = np.diff(offsets), [], []
                for start, end, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), part.column(2).to_pylist()):
                    if spans:
                        change = np.zeros(end - start + 1, np.int64)
                        np.add.at(change, [s["start"] for s in spans], 1)
                        np.add.at(change, [s["end"] for s in spans], -1)
                        gone = np.cumsum(change[:-1]) > 0
                        removed.append([{"start": s, "end": e} for s, e in zip(*map(np.ndarray.tolist, runs(gone)))])
                        kept.append(data[start:end][~gone].tobytes())
                    else:
                        removed.append([])
                        kept.append(data[start:end].tobytes())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array(removed, span),
                                                  pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return joined.mapInArrow(cut_out, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
