"""Join documents whose sets of word n-grams are similar.

Two sets that reach the threshold must share many n-grams, so they also share
some within short prefixes under any common order.  A longer prefix must hold
more of the shared ones.  The join uses this twice.

Across the cluster, prefixes in hash order show which documents can have a
partner at all: those with enough prefix n-grams that occur elsewhere.  Their
rarest ones connect them to neighbourhoods, outside which no partner exists.

Inside a neighbourhood, each document picks its own prefix length by the
estimated cost of reading its candidates and verifying them: where n-grams
are common it takes a longer prefix and asks for as many more matches.
Candidates are verified on whole sets.  Neighbourhoods too large for a task
are cut into blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import Groups
from shoplens.llm.storage import possible_rows, stored
from shoplens.llm.text_arrays import flat_bytes, lower_ascii, mix, row_slices, running_hash, span_hash, with_text_columns, word_spans
from shoplens.operators.graphs import connected_components

TASK_GRAMS = 1_500_000
"""N-grams that one verifying task holds, about."""

MATCH_SHARE = 20
"""A hash-order prefix is lengthened by one n-gram in so many, which must be matched as well."""

LENGTHS = np.array([1, 2, 4, 8, 16, 32])
"""Numbers of required matches that a document chooses from."""


def gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The ascending distinct n-gram hashes of each text, lower-cased in A-Z; a shorter text is one n-gram."""
    data, offsets = flat_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hash(running_hash(data), starts, ends)
    factors = np.array([pow(0x9E3779B97F4A7C15, 2 * i + 3, 1 << 64) for i in range(words)], np.uint64)
    count = max(0, len(hashes) - words + 1)
    grams = mix(sum((hashes[i:i + count] * factors[i] for i in range(words)), np.zeros(count, np.uint64)))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            yield np.unique(grams[a:b - words + 1])
        elif b > a:
            yield mix(np.sum(hashes[a:b] * factors[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def least_overlap(size, percent: int):
    """N-grams that a set of this size shares with any partner, at least."""
    return -(-size * percent // 100)


def required_matches(size, percent: int):
    """Prefix n-grams that a set of this size shares with any partner, however small, at least."""
    return 1 + least_overlap(size, percent) // MATCH_SHARE


def gram_prefixes(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, low, high, prefix): set size, a 128-bit key of the set, and its hash-order prefix."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        sets = list(gram_sets(texts, words))
        signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
        prefixes = [s[:len(s) - least_overlap(len(s), percent) + 1 + len(s) // MATCH_SHARE].view(np.int64) for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), signed([s.sum(dtype=np.uint64) for s in sets]),
                signed([mix(s).sum(dtype=np.uint64) for s in sets]), pa.array(prefixes, pa.list_(pa.int64()))]

    return with_text_columns(documents, "n_shingles long, low long, high long, prefix array<long>", compute, keep=["doc_id"])


def neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) of documents that may have a partner; partners are always in the same one."""
    matches = (1 + F.ceil(F.col("n_shingles") * percent / 100) / MATCH_SHARE).cast("int")
    needs = sets.select(F.col("doc_id").alias("_doc"), matches.alias("matches"))
    grams = sets.select("doc_id", F.explode("prefix").alias("gram"))
    common = grams.groupBy(F.col("gram").alias("_gram")).agg(F.count(F.lit(1)).alias("found")).where(F.col("found") > 1)
    shared = (grams.join(common, F.col("gram") == F.col("_gram")).groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("found", "gram"))).alias("shared"))
              .join(needs, F.col("doc_id") == F.col("_doc"))
              .where(F.size("shared") >= F.col("matches")))
    keys = stored(shared.select("doc_id", F.explode(F.expr("slice(shared, 1, size(shared) - matches + 1).gram")).alias("gram")),
                  "shared-grams")
    first = keys.groupBy(F.col("gram").alias("_gram")).agg(F.min("doc_id").alias("b"))
    return connected_components(keys.join(first, F.col("gram") == F.col("_gram")).select(F.col("doc_id").alias("a"), "b"))


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


def _index(grams: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each n-gram number, where its owners start and how many there are; the owners."""
    counts = np.bincount(grams, minlength=size)
    return np.cumsum(counts) - counts, counts, owners[np.argsort(grams, kind="stable")]


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set, equal for sets that links connect; a link is a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    groups = Groups(len(sets))
    if len(sets) < 2:
        return groups.label
    _, numbers, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(found, kind="stable")] = np.arange(len(found))
    found = np.sort(found)
    owners = np.repeat(np.arange(len(sets)), sizes)
    ranked = rank[numbers]
    ranked = ranked[np.lexsort((ranked, owners))]
    begins = np.cumsum(sizes) - sizes
    spare = sizes - least_overlap(sizes, percent)
    matches = np.ones(len(sets), np.int64)
    for i in range(len(sets)):
        own = ranked[begins[i]:begins[i] + sizes[i]]
        lengths = LENGTHS[LENGTHS <= max(1, required_matches(int(sizes[i]), percent))]
        read = np.cumsum(found[own])[np.minimum(spare[i] + lengths, sizes[i]) - 1]
        matches[i] = lengths[np.argmin(read + read / lengths * sizes[i])]
    prefix = np.minimum(spare + matches, sizes)
    prefixed = _gather(begins, prefix)
    near_starts, near_counts, near = _index(ranked[prefixed], owners[prefixed], len(found))
    all_starts, all_counts, everyone = _index(ranked, owners, len(found))
    for i in range(len(sets)):
        own = ranked[begins[i]:begins[i] + sizes[i]]
        head = own[:prefix[i]]
        head = head[near_counts[head] > 1]
        if len(head) == 0:
            continue
        hits = np.bincount(near[_gather(near_starts[head], near_counts[head])], minlength=len(sets))
        open_pairs = (hits >= np.minimum(matches, matches[i])) & (groups.label != groups.label[i])
        if not open_pairs.any():
            continue
        own = own[all_counts[own] > 1]
        common = np.bincount(everyone[_gather(all_starts[own], all_counts[own])], minlength=len(sets))
        linked = np.flatnonzero(open_pairs & (100 * common >= percent * (sizes + sizes[i] - common)))
        groups.join(i, linked)
    return groups.label


def _verified_links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of each neighbourhood."""
    sizes = members.groupBy(F.col("component").alias("_component")).agg(F.sum("n_shingles").alias("grams"))
    total = members.agg(F.sum("n_shingles")).head()[0] or 0
    shared_tasks = max(1, total // TASK_GRAMS)
    blocks = F.ceil(F.col("grams") / F.lit(TASK_GRAMS // 2)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (members.join(sizes, F.col("component") == F.col("_component")).withColumn("blocks", blocks)
              .withColumn("own", own)
              .select("id", F.when(F.col("grams") <= TASK_GRAMS // 2, F.array(F.struct(
                  F.pmod(F.xxhash64("component"), F.lit(shared_tasks)).alias("task"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))))
                  .otherwise(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
                      F.col("component").alias("task"), F.least(k, F.col("own")).alias("i"), F.greatest(k, F.col("own")).alias("j"))))
                  .alias("places")))
    texts = (possible_rows(documents.select("doc_id", "text"), "doc_id", members, "id").join(placed, F.col("doc_id") == F.col("id"))
             .select("doc_id", "text", F.explode("places").alias("place")).select("doc_id", "text", "place.*"))

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [s for chunk in table.column("text").chunks for a, b in row_slices(chunk)
                for s in gram_sets(chunk.slice(a, b - a), words)]
        label = similar_groups(sets, percent)
        moved = label != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[moved], pa.int64()), "b": pa.array(ids[label[moved]], pa.int64())})

    return texts.groupBy("task", "i", "j").applyInArrow(link, "a long, b long")


def join_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents are linked if 100 times the size of the intersection of their
    n-gram sets is at least ``percent`` times that of the union;
    ``component_id`` is the smallest doc_id that links reach.  A text with
    fewer than ``words`` words is one n-gram; one without words, or null, has
    none and is linked with nothing.  Needs ``doc_id`` (unique, not null) and
    ``text``.  Equal sets are compared once, so copies cost no more than a row.
    """
    sets = stored(gram_prefixes(documents, words, percent), "gram-prefixes")
    copies = (sets.where(F.col("n_shingles") > 0).groupBy("n_shingles", "low", "high")
              .agg(F.min("doc_id").alias("first")))
    near = neighbourhoods(sets, percent).join(copies.select("first", "n_shingles"), F.col("id") == F.col("first"))
    several = near.groupBy(F.col("component").alias("_component")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    members = stored(near.join(several, F.col("component") == F.col("_component"), "left_semi")
                     .select("id", "component", "n_shingles"), "neighbourhoods")
    joined = connected_components(_verified_links(documents, members, words, percent))
    keyed = sets.select("doc_id", "n_shingles", "low", "high")
    grouped = copies.join(joined, F.col("first") == F.col("id"), "left").select(
        F.col("n_shingles").alias("_n"), F.col("low").alias("_low"), F.col("high").alias("_high"),
        F.coalesce("component", "first").alias("component_id"))
    same = (F.col("n_shingles") == F.col("_n")) & (F.col("low") == F.col("_low")) & (F.col("high") == F.col("_high"))
    return keyed.join(grouped, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
