"""Token ids of a corpus as compact binary files, and the way back.

Files follow each other in ascending document id, and so do the documents in
them.  A file is a run of blocks, each followed by a line feed.  A block
holds the documents of about ``BLOCK_TOKENS`` tokens:

* four 64-bit integers: documents, distinct ids, control bytes, data bytes;
* the document ids (64 bits each) and token counts (32 bits each);
* the distinct token ids, most frequent first (32 bits each);
* the control bytes: two bits per token say how many bytes its rank has;
* the data bytes: the ranks without leading zero bytes, lowest byte first.

A token is stored as its id's rank in the block, so the most frequent id takes
no data byte and the next 255 take one.  All integers are little-endian.
Every block can be read on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.bpe import split_texts
from shoplens.llm.storage import stored
from shoplens.llm.text_arrays import frugal, row_slices
from shoplens.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
FILE_TEXT_BYTES = 64 << 20
"""Text that one file holds, on average."""
BLOCK_TOKENS = 1 << 20
CACHED_PIECES = 300_000
"""Distinct pre-tokens that a worker remembers before it starts anew."""
END = 0
"""The id that ends every document."""
NO_ID = -1 << 63
"""Stands for a null document id."""

LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)
"""The data bytes of the four tokens that a control byte describes."""
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The definition of a byte-level BPE tokenizer, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable Latin-1 for itself, the others counted from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Pieces(dict):
    """Pre-token to the packed ids of its tokens, filled on first use."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(definition).model
        self._letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        tokens = self._model.tokenize(piece.encode().decode("latin-1").translate(self._letters))
        ids = self[piece] = np.array([t.id for t in tokens], np.uint32).tobytes()
        return ids


@lru_cache(maxsize=1)
def _pieces(definition: str) -> Pieces:
    """One cache per worker."""
    return Pieces(definition)


def encode(texts: pa.Array, known: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, ``END`` after each of them, and how many each text has."""
    joined, starts, firsts = split_texts(texts)
    end = np.uint32(END).tobytes()
    packed = [b"".join([known[joined[a:b]] for a, b in zip(starts[i:j - 1], starts[i + 1:j])]) + end
              for i, j in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
    return np.frombuffer(b"".join(packed), np.uint32), np.fromiter(map(len, packed), np.uint32, len(packed)) // 4


def pack_block(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of the file format."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    ranks = rank[ids]
    lengths = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    lengths[:len(ids)] = (ranks > 0).astype(np.uint8) + (ranks > 0xFF) + (ranks > 0xFFFF)
    control = (lengths.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:len(ids), None]]
    head = np.array([len(doc_ids), len(by_rank), len(control), len(data)], "<i8")
    return b"".join(part.tobytes() for part in (head, doc_ids.astype("<i8"), sizes.astype("<u4"),
                                                by_rank.astype("<u4"), control, data))


def unpack_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, token counts, token ids) of every block of a file."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(content, kind, int(count), at)
        at += part.nbytes
        return part

    while at < len(content):
        documents, distinct, controls, size = take("<i8", 4)
        doc_ids, sizes, by_rank = take("<i8", documents), take("<u4", documents), take("<u4", distinct)
        lengths = LENGTHS[take("u1", controls)].reshape(-1)[:int(sizes.sum(dtype=np.int64))]
        data = np.concatenate([take("u1", size), np.zeros(3, np.uint8)]).astype(np.uint32)
        at += 1  # the line feed
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        ranks = (data[starts] | data[starts + 1] << 8 | data[starts + 2] << 16) & MASKS[lengths]
        yield doc_ids, sizes, by_rank[ranks]


def write_token_files(documents: DataFrame, tokenizer: str, path: str | None = None) -> str:
    """Encode every whole ``text`` and write the ids to the new folder ``path``; returns the folder.

    ``tokenizer`` is the definition of a byte-level BPE tokenizer; strings of
    its special tokens count as ordinary text.  Null and empty texts have the
    end id alone, repeated rows are written as often as they occur, and a null
    ``doc_id`` comes first.  Other columns are ignored.  Each file is written
    by one task from one range of document ids, so a lost executor costs the
    files in its hands.
    """
    folder = path or new_work_dir(documents.sparkSession, "token-files")
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(size // FILE_TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _pieces(tokenizer)
        waiting, tokens = [], 0
        block = lambda: pa.RecordBatch.from_arrays(
            [pa.array([pack_block(*map(np.concatenate, zip(*waiting)))], pa.binary())], names=["block"])
        for batch in batches:
            doc_ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for first, last in row_slices(batch.column(1)):
                ids, sizes = encode(batch.column(1).slice(first, last - first), known)
                waiting.append((doc_ids[first:last], sizes, ids))
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    waiting, tokens = [], 0
        if waiting:
            yield block()

    # The text writer puts out a string's bytes as they are, on any file system that Spark can reach.
    blocks = ordered.mapInArrow(frugal(run), "block binary")
    blocks.select(F.col("block").cast("string")).write.option("lineSep", "\n").text(folder)
    return folder


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids, file, place) of every document in a folder of token files.

    ``ids`` holds the token ids as packed 32-bit integers, and ``place`` is the
    number of ids that stand before them in their file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                before = 0
                for doc_ids, sizes, ids in unpack_blocks(content.as_buffer()):
                    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                    packed = pa.Array.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == NO_ID), packed, pa.repeat(file, len(sizes)),
                         pa.array(ends[:-1] + before)], names=["doc_id", "ids", "file", "place"])
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(frugal(run), "doc_id long, ids binary, file string, place long")


def token_positions(documents: DataFrame) -> DataFrame:
    """``documents`` of :func:`read_token_files`, the token ids reduced to ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of ids in all files before the document's own.
    """
    read = stored(documents.select("doc_id", "file", "place", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                   F.crc32("ids").alias("ids_crc32")), "token-positions")
    # One row per file: few enough for a single ordered window.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (read.groupBy(F.col("file").alias("_file")).agg(F.sum("n_tokens").alias("_tokens"))
             .select("_file", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before")))
    return read.join(files, F.col("file") == F.col("_file")).select(
        "doc_id", (F.col("_before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
