"""Token counts that follow edits without encoding whole documents again.

A document keeps a segment tree over its pre-tokens: each leaf covers a run
of up to ``LEAF`` pre-tokens, with its end in the text and its token count,
and every inner node holds the sum of its two children.  An edit re-encodes
the leaves it touches plus a little context, as far as the old and the new
pre-token boundaries meet again, and updates the sums above them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoplens.llm.bpe import Codec, codec, split_texts
from shoplens.llm.text_arrays import frugal, row_slices, with_text_columns

LEAF = 32
CONTEXT = 3
"""Code points after a boundary that can decide whether it is one."""

TREE = "leaf_ends array<int>, tree array<int>"


def build_tree(counts: list[int]) -> list[int]:
    """The sums of a complete binary tree over ``counts``: the root at 1, the leaves in the second half."""
    size = 1 << max(0, (len(counts) - 1).bit_length())
    tree = [0] * size + counts + [0] * (size - len(counts))
    for node in range(size - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def set_leaf(tree: list[int], leaf: int, count: int) -> None:
    """Set one leaf and the sums above it."""
    node = len(tree) // 2 + leaf
    change = count - tree[node]
    while change and node:
        tree[node] += change
        node //= 2


def pieces_of(texts: list[str], known: Codec) -> list[tuple[list[int], list[int]]]:
    """The end and the token count of every pre-token of each text."""
    joined, starts, firsts = split_texts(pa.array(texts, pa.string()))
    found = []
    for i, j in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        own = starts[i:j]
        found.append(([end - own[0] for end in own[1:]], [len(known[joined[a:b]]) // 4 for a, b in zip(own, own[1:])]))
    return found


def leaves_of(ends: list[int], counts: list[int], leaves: int | None = None) -> tuple[list[int], list[int]]:
    """Group pre-tokens into leaves of ``LEAF``, or evenly into a given number of them."""
    n = len(ends)
    number = leaves if leaves is not None else -(-n // LEAF)
    cuts = [n * (i + 1) // number for i in range(number)] if leaves is not None else [*range(LEAF, n, LEAF), n][:number]
    summed = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))]).tolist()
    places = [0, *ends]
    return [places[c] for c in cuts], [summed[b] - summed[a] for a, b in zip([0, *cuts[:-1]], cuts)]


def count_tokens(documents: DataFrame, vocabulary: bytes, keep: list[str] | None = None) -> DataFrame:
    """``documents`` plus ``leaf_ends`` (code points) and ``tree`` (token sums, the whole text's at index 1).

    Null and empty texts have no leaves and a sum of 0.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        leaves = [leaves_of(*p) for p in pieces_of([t or "" for t in texts.to_pylist()], codec(vocabulary))]
        return [pa.array([e for e, _ in leaves], pa.list_(pa.int32())),
                pa.array([build_tree(c) for _, c in leaves], pa.list_(pa.int32()))]

    return with_text_columns(documents, TREE, compute, keep=keep)


class EditedText:
    """A text with its tree while edits are applied to it."""

    def __init__(self, text: str, ends: list[int], tree: list[int], edits: list[dict]):
        self.ends, self.tree, self.encoded = ends, tree, 0
        parts, place, shift = [], 0, 0
        self.regions = []
        for edit in sorted((e for e in edits or [] if e), key=lambda e: (e["start"], e["end"])):
            start, end = max(place, min(edit["start"], len(text))), max(place, min(edit["end"], len(text)))
            end = max(start, end)
            new = edit["replacement"] or ""
            parts += [text[place:start], new]
            first = max(0, int(np.searchsorted(ends, start - CONTEXT, "left")))
            last = min(len(ends), int(np.searchsorted(ends, end, "left")) + 1)
            before, shift = shift, shift + len(new) - (end - start)
            if self.regions and first <= self.regions[-1][1]:
                self.regions[-1][1:] = [max(last, self.regions[-1][1]), self.regions[-1][2], shift]
            else:
                self.regions.append([min(first, len(ends)), last, before, shift])
            place = end
        self.text = "".join([*parts, text[place:]])

    def bounds(self, region: list[int]) -> tuple[int, int]:
        """Where the region's leaves stand in the new text."""
        first, last, before, after = region
        start = (self.ends[first - 1] if first else 0) + before
        return start, len(self.text) if last >= len(self.ends) else self.ends[last - 1] + after


def apply_edits_to(texts: list[EditedText], known: Codec) -> None:
    """Re-encode the regions that edits touch, all texts together, and update the trees."""
    waiting = [(t, r) for t in texts for r in t.regions]
    done: dict[int, list] = {}
    while waiting:
        spans = [t.bounds(r) for t, r in waiting]
        found = pieces_of([t.text[a:b + CONTEXT] for (t, _), (a, b) in zip(waiting, spans)], known)
        again = []
        for (t, r), (a, b), (ends, counts) in zip(waiting, spans, found):
            t.encoded += b - a
            if b < len(t.text) and b - a not in ends and b > a:
                r[1] += 1
                again.append((t, r))
                continue
            kept = ends.index(b - a) + 1 if b > a else 0
            done.setdefault(id(t), []).append((r, a, ends[:kept], counts[:kept]))
        waiting = again
    for t in texts:
        if t.regions:
            _replace_leaves(t, sorted(done[id(t)], key=lambda d: d[0][0]))


def _replace_leaves(t: EditedText, changes: list) -> None:
    """Put the re-encoded leaves in place; the tree keeps its shape while its leaves can hold them."""
    old = t.tree[len(t.tree) // 2:][:len(t.ends)]
    same = all(r[1] > r[0] and len(ends) <= 4 * LEAF * (min(r[1], len(old)) - r[0]) for r, _, ends, _ in changes)
    same = same and all(x[0][1] <= y[0][0] for x, y in zip(changes, changes[1:]))
    leaf_ends, leaf_counts, done, shift = [], [], 0, 0
    for (first, last, before, after), start, ends, counts in changes:
        last = min(last, len(old))
        first = max(first, done)
        leaf_ends += [e + shift for e in t.ends[done:first]]
        leaf_counts += old[done:first]
        reached = leaf_ends[-1] if leaf_ends else 0
        skipped = sum(1 for e in ends if start + e <= reached)
        new_ends, new_counts = leaves_of(ends[skipped:], counts[skipped:], last - first if same else None)
        leaf_ends += [start + e if e else reached for e in new_ends]
        leaf_counts += new_counts
        if same:
            for i, count in enumerate(new_counts):
                set_leaf(t.tree, first + i, count)
        done, shift = max(done, last), after
    leaf_ends += [e + shift for e in t.ends[done:]]
    leaf_counts += old[done:]
    t.ends = leaf_ends
    if not same:
        t.tree = build_tree(leaf_counts)


def apply_edits(counted: DataFrame, vocabulary: bytes) -> DataFrame:
    """``counted`` with ``text``, ``leaf_ends`` and ``tree`` after its ``edits``, plus ``encoded`` code points.

    ``edits`` is an array of (start, end, replacement) in code points of the
    old text; they are applied together.  Places past the end mean the end,
    an edit that overlaps an earlier one starts where that one ended, and null
    edits change nothing.  A null text is edited as an empty one.
    """
    names = [c for c in counted.columns if c not in ("text", "leaf_ends", "tree", "edits", "encoded")]
    source = counted.select(*names, "text", "leaf_ends", "tree", "edits")
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL("encoded int").fields])
    width = len(names)

    def run(batches):
        for batch in batches:
            for first, last in row_slices(batch.column(width)):
                part = batch.slice(first, last - first)
                rows = [EditedText(text or "", ends, tree, edits) for text, ends, tree, edits in zip(
                    *[part.column(width + i).to_pylist() for i in range(4)])]
                apply_edits_to(rows, codec(vocabulary))
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:width], pa.array([r.text for r in rows], pa.string()),
                    pa.array([r.ends for r in rows], pa.list_(pa.int32())),
                    pa.array([r.tree for r in rows], pa.list_(pa.int32())),
                    pa.array([r.encoded for r in rows], pa.int32())], names=schema.names)

    return source.mapInArrow(frugal(run), schema)
