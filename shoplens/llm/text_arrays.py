"""Texts of an Arrow batch as flat NumPy arrays: bytes, words and rolling hashes.

Operators that scan every byte of a corpus work on these arrays inside
``mapInArrow`` tasks, so the per-byte work is vectorised over many documents
at once.  A batch is handled in slices of whole documents holding about
``SLICE_BYTES`` of text, which bounds the memory of a task; a single longer
document forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
"""The work arrays of a slice take tens of bytes per byte of text, and each task holds one slice's."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts in them plus the end; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None or data.size == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def row_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, last row + 1) of slices that hold about ``limit`` bytes of text, or one longer text."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last
        first = last


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, with Arrow's spare memory given back when a task ends.

    Spark keeps Python workers for later tasks.  Without this each of them
    would hold on to the memory of its largest task while other stages run.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task


def with_text_columns(df: DataFrame, fields: str, compute: Callable[[pa.Array], list[pa.Array]],
                      text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` plus columns that ``compute`` derives from slices of its texts.

    ``fields`` is the DDL of the new columns; ``compute`` gets a string array
    (with nulls) and returns one array per new column.  ``keep`` names the
    columns to keep, by default all.  A kept column named like a new one is
    replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*kept, F.col(text).alias("_text_to_read"))
    schema = StructType([*source.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for first, last in row_slices(texts):
                columns = [batch.column(i).slice(first, last - first) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, *compute(texts.slice(first, last - first))], names=schema.names)

    return source.mapInArrow(frugal(run), schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
"""A fixed random-looking 64-bit value for each byte."""


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial hash; ``span_hash`` turns two of them into a substring's hash."""
    size = 1 << max(SLICE_BYTES.bit_length(), len(data).bit_length())
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(size, _BASE)[:len(data)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span [start, end), the same for equal strings wherever they stand."""
    size = 1 << max(SLICE_BYTES.bit_length(), (len(running) - 1).bit_length())
    return mix((running[ends] - running[starts]) * _powers(size, _INVERSE)[starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each document plus the total) of runs without ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    starts_here[joined] = True
    ends_here[joined - 1] = True
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets)
