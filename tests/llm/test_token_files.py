"""Token files against the tokenizers library, document by document."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from conftest import tables
from shoplens.llm import queries, token_files
from shoplens.sources.tables import read_table

ODD_TEXTS = [None, "", " ", "a", "a", "\t  foo's \n\n 'll  ''s", "<|endoftext|> <|endoftext|>", "é́ x​y　 b  ",
             "\x1c\x1c! x\x1c\0", "word " * 30_000, "x" * 50_000]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_str(token_files.tokenizer_file())
    loaded.encode_special_tokens = True
    return loaded


def expected(tokenizer, rows):
    """(doc_id, start, n_tokens, crc32) from plain library calls."""
    start, out = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_matches_the_tokenizers_library(spark, data_dir, tokenizer):
    folder = tables(data_dir, "sf0.001")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    assert sorted(map(tuple, queries.token_files(spark, folder).collect())) == expected(tokenizer, rows)


def test_odd_texts_in_several_files_and_blocks(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 60_000)
    rows = [(3 * i - 7, text) for i, text in enumerate(ODD_TEXTS)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    folder = token_files.write_token_files(documents, token_files.tokenizer_file())
    read = token_files.read_token_files(spark, folder)
    assert read.select("file").distinct().count() > 1
    assert sorted(map(tuple, token_files.token_positions(read).collect())) == expected(tokenizer, rows)
    texts = {r.doc_id: tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist(), skip_special_tokens=False)
             for r in read.collect()}
    assert texts == {i: t or "" for i, t in rows}


def test_null_and_repeated_ids_and_no_documents(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    folder = token_files.write_token_files(documents, token_files.tokenizer_file())
    found = token_files.token_positions(token_files.read_token_files(spark, folder)).collect()
    assert sorted(((r.start, r.doc_id, r.n_tokens) for r in found), key=repr) == [(0, None, 3), (3, 1, 1), (4, 1, 1)]
    folder = token_files.write_token_files(documents.limit(0), token_files.tokenizer_file())
    assert token_files.token_positions(token_files.read_token_files(spark, folder)).collect() == []


def test_blocks_hold_every_rank_width():
    ids = np.concatenate([np.arange(70_000), np.zeros(9, int), np.full(5, 3)]).astype(np.uint32)
    sizes = np.array([len(ids) - 2, 0, 2])
    (doc_ids, back_sizes, back), = token_files.unpack_blocks(token_files.pack_block(np.array([5, 6, 9]), sizes, ids) + b"\n")
    assert doc_ids.tolist() == [5, 6, 9] and back_sizes.tolist() == sizes.tolist() and (back == ids).all()
