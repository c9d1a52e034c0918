"""Byte-level BPE encoding and decoding of whole documents.

Texts are cut into pre-tokens by ``pretokens``; each distinct pre-token is
merged pair by pair once per worker and then served from a cache.  The byte
offset of every token is kept, which lets decoding place the bytes of all
tokens at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoplens.llm.pretokens import pretoken_starts
from shoplens.llm.text_arrays import frugal, with_text_columns

VOCABULARY = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 200_000
"""Distinct pre-tokens that a worker remembers before it starts anew."""


def vocabulary_file(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The content of a rank file, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Rank by token bytes, from a rank file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Codec(dict):
    """Pre-token to the packed 32-bit ids of its tokens, filled on first use."""

    def __init__(self, vocabulary: bytes):
        self._vocabulary = vocabulary
        ranks = read_ranks(vocabulary)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    @cached_property
    def _merge(self) -> Callable[[str], list[int]]:
        """The pair merging, which workers that only decode never load."""
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(self._vocabulary),
                                 special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = np.array(self._merge(piece), np.int32).tobytes()
        return ids


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec, and so one cache, per worker and vocabulary."""
    return Codec(vocabulary)


def split_texts(texts: pa.Array) -> tuple[str, list[int], np.ndarray]:
    """The joined texts, the pre-token starts in them, and the first start of each text plus the end.

    The last start of every text is the mark that ends it.
    """
    rows = [t or "" for t in texts.to_pylist()]
    joined = "\0".join([*rows, ""])
    ends = np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)) + 1) - 1
    starts = pretoken_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
    firsts = np.concatenate([[0], np.searchsorted(starts, ends) + 1])
    return joined, starts.tolist(), firsts


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Lists of the given sizes over consecutive values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def encode_texts(texts: pa.Array, known: Codec) -> list[pa.Array]:
    """Token ids and their byte offsets, as one list per text."""
    joined, starts, firsts = split_texts(texts)
    packed = [b"".join([known[joined[a:b]] for a, b in zip(starts[i:j - 1], starts[i + 1:j])])
              for i, j in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    ids = np.frombuffer(b"".join(packed), np.int32)
    places = np.concatenate([[0], np.cumsum(known.lengths[ids])])
    before = np.cumsum(sizes) - sizes
    offsets = places[:-1] - np.repeat(places[before], sizes)
    return [list_array(ids, sizes), list_array(offsets.astype(np.int32), sizes)]


def encode_documents(documents: DataFrame, vocabulary: bytes, keep: list[str] | None = None) -> DataFrame:
    """``documents`` plus ``tokens`` (ids) and ``offsets`` (byte offset of each token in the text).

    Encodes every whole ``text`` without special tokens; null and empty texts
    have no tokens.  Existing columns of the new names are replaced.
    """
    return with_text_columns(documents, "tokens array<int>, offsets array<int>",
                             lambda texts: encode_texts(texts, codec(vocabulary)), keep=keep)


def decode_lists(tokens: pa.Array, offsets: pa.Array, known: Codec) -> pa.Array:
    """The bytes of each token list, placed by the offsets."""
    ids, places = tokens.flatten().to_numpy(), offsets.flatten().to_numpy().astype(np.int64)
    sizes = np.diff(tokens.offsets.to_numpy())
    lengths = known.lengths[ids]
    summed = np.concatenate([[0], np.cumsum(lengths)])
    rows = np.concatenate([[0], np.cumsum(sizes)])
    targets = places + np.repeat(summed[rows[:-1]], sizes)
    steps = np.arange(int(summed[-1])) - np.repeat(summed[:-1], lengths)
    out = np.empty(int(summed[-1]), np.uint8)
    out[np.repeat(targets, lengths) + steps] = known.bytes[np.repeat(known.starts[ids], lengths) + steps]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
        None, pa.py_buffer(summed[rows].astype(np.int64)), pa.py_buffer(out)]).cast(pa.binary())


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` plus ``decoded`` (binary): the bytes that ``tokens`` and ``offsets`` stand for.

    Lists are not null, as ``encode_documents`` returns them; a decoded text
    is its UTF-8 bytes.
    """
    kept = [c for c in encoded.columns if c.lower() != "decoded"]
    source = encoded.select(*kept)
    schema = StructType([*source.schema.fields, *StructType.fromDDL("decoded binary").fields])
    token_at, offset_at = kept.index("tokens"), kept.index("offsets")

    def run(batches):
        for batch in batches:
            known = codec(vocabulary)
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                decoded = decode_lists(part.column(token_at), part.column(offset_at), known)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=schema.names)

    return source.mapInArrow(frugal(run), schema)


def round_trip_documents(documents: DataFrame, vocabulary: bytes, keep: list[str] | None = None) -> DataFrame:
    """``documents`` plus ``tokens``, ``offsets`` and the ``decoded`` bytes that these stand for.

    Gives what ``encode_documents`` and then ``decode_documents`` give, in one
    pass: each task needs one Python worker instead of two, and the tokens are
    not sent from one to the other.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        known = codec(vocabulary)
        tokens, offsets = encode_texts(texts, known)
        return [tokens, offsets, decode_lists(tokens, offsets, known)]

    return with_text_columns(documents, "tokens array<int>, offsets array<int>, decoded binary", compute, keep=keep)
