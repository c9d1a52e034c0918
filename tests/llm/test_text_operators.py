"""Text operators against plain Python on small made-up documents, odd rows included."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shoplens.llm import bpe, repeats, token_counts
from shoplens.llm.fingerprints import containment, distinct_shingles, fingerprint_documents, merge_sketches, resemblance
from shoplens.llm.jaccard_join import join_similar
from shoplens.llm.languages import identify_languages, learn_languages
from shoplens.llm.repeats import remove_repeats
from shoplens.llm.secrets import Automaton, find_secrets, format_of, learn_formats, mask_secrets
from shoplens.llm.sharding import shard_documents
from pyspark.sql import functions as F

LAYOUT = "doc_id long, text string, lang string, source string, tokens string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_rows(seed: int = 3, count: int = 60) -> list[tuple]:
    """Invented texts with copies, near copies, nulls, empty, blank and long texts."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeéñ'") for _ in range(draw.randint(1, 8))) for _ in range(400)]
    texts = [None, "", " \n\t ", "word", "Word", "two words"]
    passage = " ".join(draw.choice(vocabulary) for _ in range(110))
    while len(texts) < count:
        words = [draw.choice(vocabulary) for _ in range(draw.choice([3, 40, 200]))]
        texts.append(" ".join(words))
        texts.append(" ".join(words))
        for i in range(0, len(words), 60):
            words[i] = "changed"
        texts.append(" ".join(words))
        texts.append(" ".join(words[:20]) + " " + passage + " " + " ".join(words[20:]))
    texts.append("line after line\n" * 900)
    return [(i * 3, t, None if i % 7 == 0 else "ab"[i % 2], None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, LAYOUT).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], LAYOUT)


def test_repeated_strings_match_brute_force(documents, rows, nothing):
    length, seen = 400, {}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for text in texts.values():
        for p in range(len(text) - length + 1):
            seen[text[p:p + length]] = seen.get(text[p:p + length], 0) + 1
    got = {r["doc_id"]: r for r in remove_repeats(documents, length).collect()}
    assert len(got) == len(rows)
    for i, text in texts.items():
        gone = set()
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone.update(range(p, p + length))
        assert bytes(got[i]["kept"]) == bytes(b for p, b in enumerate(text) if p not in gone)
        assert sum(r["end"] - r["start"] for r in got[i]["removed"]) == len(gone)
    assert remove_repeats(nothing).count() == 0


def test_a_passage_in_very_many_texts_is_spread_over_buckets(spark, monkeypatch):
    draw = random.Random(8)
    invented = lambda size: "".join(draw.choice("abcdefgh ") for _ in range(size))
    passage = invented(150)
    texts = [invented(120) + passage + invented(120) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compare = repeats.repeated_windows

    def small_buckets_only(texts, leads, length):
        assert len(texts) <= 100, "one bucket holds too many stretches"
        return compare(texts, leads, length)

    monkeypatch.setattr(repeats, "BUCKET_STRETCHES", 20)
    monkeypatch.setattr(repeats, "repeated_windows", small_buckets_only)
    got = {r["doc_id"]: r["removed"] for r in remove_repeats(table, 100).collect()}
    seen = Counter(text[p:p + 100] for text in texts for p in range(len(text) - 99))
    for i, text in enumerate(texts):
        again = [p for p in range(len(text) - 99) if seen[text[p:p + 100]] > 1]
        assert again == list(range(again[0], again[-1] + 1))
        assert [(r["start"], r["end"]) for r in got[i]] == [(again[0], again[-1] + 100)]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_match_brute_force(documents, rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar(documents, words, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_of_an_empty_table(nothing):
    assert join_similar(nothing).count() == 0


def test_tokens_match_the_reference_encoder_and_decode(documents, rows, nothing):
    tiktoken = pytest.importorskip("tiktoken")
    content = bpe.vocabulary_file()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    encoder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {i: t or "" for i, t, *_ in rows}
    for r in bpe.decode_documents(bpe.encode_documents(documents, content), content).collect():
        assert r["tokens"] == encoder.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]) == texts[r["doc_id"]].encode()
    assert bpe.encode_documents(nothing, content).count() == 0
    apart = bpe.decode_documents(bpe.encode_documents(documents, content), content)
    together = bpe.round_trip_documents(documents, content)
    columns = ["doc_id", "tokens", "offsets", "decoded"]
    assert sorted(together.select(*columns).collect()) == sorted(apart.select(*columns).collect())
    assert bpe.round_trip_documents(nothing, content).count() == 0


def test_pre_tokens_match_the_pattern():
    regex = pytest.importorskip("regex")
    draw = random.Random(1)
    for _ in range(200):
        texts = ["".join(draw.choice(" \n\t''sstmdrevl1a!. é\xa0\x1c") for _ in range(draw.randint(0, 14))) for _ in range(20)]
        joined, starts, firsts = bpe.split_texts(pa.array(texts))
        for text, i, j in zip(texts, firsts, firsts[1:]):
            own = starts[i:j]
            assert [joined[a:b] for a, b in zip(own, own[1:])] == regex.findall(PATTERN, text)


@pytest.mark.parametrize("leaf", [1, 3, 32])
def test_token_counts_follow_edits(monkeypatch, leaf):
    monkeypatch.setattr(token_counts, "LEAF", leaf)
    known, draw = bpe.codec(bpe.vocabulary_file()), random.Random(leaf)
    text_of = lambda n: "".join(draw.choice(" \n\t''sstmdrevl1a!. é") for _ in range(n))
    for _ in range(150):
        edited = []
        for _ in range(5):
            text = text_of(draw.randint(0, 150))
            ends, counts = token_counts.leaves_of(*token_counts.pieces_of([text], known)[0])
            edits = [{"start": a, "end": a + draw.randint(0, 9), "replacement": text_of(draw.choice([0, 2, 200]))}
                     for a in (draw.randint(0, 160) for _ in range(draw.randint(0, 3)))]
            edited.append(token_counts.EditedText(text, ends, token_counts.build_tree(counts), edits))
        token_counts.apply_edits_to(edited, known)
        for row in edited:
            assert row.tree[1] == sum(token_counts.pieces_of([row.text], known)[0][1])


def test_edits_of_documents(documents, nothing):
    content = bpe.vocabulary_file()
    edit = F.array(F.struct(F.lit(2).alias("start"), F.lit(5).alias("end"), F.lit("new text").alias("replacement")))
    edited = token_counts.apply_edits(token_counts.count_tokens(documents, content).withColumn("edits", edit), content)
    again = token_counts.count_tokens(edited.select("doc_id", "text"), content)
    total = lambda df: {r["doc_id"]: r["n"] for r in df.select("doc_id", F.get("tree", F.lit(1)).alias("n")).collect()}
    assert total(edited) == total(again)
    assert token_counts.count_tokens(nothing, content).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, nothing):
    draw = random.Random(2)
    make = lambda signs: " ".join("".join(draw.choice(signs) for _ in range(5)) for _ in range(30))
    signs = {"aa": "abcdefg", "bb": "efghijk", "cc": "éñüßöab"}
    rows = [(i, make(signs[k]), k) for i, k in enumerate(sorted(signs) * 60)]
    known = learn_languages(spark.createDataFrame([(i, t, k if i < 120 else None) for i, t, k in rows], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([*rows[120:], (900, None, ""), (901, "12 34 !", "")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(test, known).collect()}
    assert sum(found[i]["lang_pred"] == k for i, _, k in rows[120:]) >= 57
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert learn_languages(nothing) is None
    assert identify_languages(test, None).where("lang_pred <> 'und'").count() == 0


def test_secrets_by_pattern_and_learned_format(spark):
    # All credentials below are made up for this test.
    draw = random.Random(4)
    code = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f'use token = "{code(40)}" here') for i in range(40)]
    loose = code(30)
    rows += [(100, f"key é {loose} end"), (101, None), (102, ""), (103, "secret: short, passwd=abcdefgh1"),
             (104, "AKIA" + "Z9" * 8), (105, "a plain sentence with 9807915762804490"), (106, "secret = token: abcdefgh12"),
             (107, f"{code(40)}-{code(4)}"), (108, "b" + "c" * 30),
             *[(i, f"token: {code(30)}-{code(6)}") for i in range(200, 240)]]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    automaton = learn_formats(documents)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in find_secrets(documents, automaton).collect()}
    assert [k for k, *_ in found[0]] == ["assign", "hex"]
    assert found[100] == [("format", 6, 36)]
    assert found[101] == found[102] == found[105] == found[106] == found[108] == []
    assert found[107] == [("hex", 0, 40), ("format", 0, 45)]
    assert found[103] == [("assign", 15, 31)] and found[104] == [("access", 0, 20)]
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(documents, automaton).collect()}
    assert masked[100] == "key é [SECRET] end" and masked[101] is None and masked[107] == "[SECRET]" and masked[105] == rows[45][1]


def test_automaton_merges_states_and_scores_formats():
    draw = random.Random(5)
    strings = [format_of("".join(draw.choice("0123456789abcdef") for _ in range(24))) for _ in range(300)]
    automaton = Automaton(strings)
    assert automaton.states < 50
    assert automaton.accepts("00ff12ab45cd9e0a11b2") and not automaton.accepts("Xx-Yy-Zz-12-Xx-Yy-Zz")


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least possible size of the largest of ``shards`` runs of consecutive sizes, by trying all cuts."""
    best = {0: 0}
    for _ in range(shards):
        best = {end: min(max(best[start], sum(sizes[start:end])) for start in best if start <= end) for end in range(len(sizes) + 1)}
    return best[len(sizes)]


def test_shards_are_balanced_and_keep_equal_texts(documents, rows, nothing):
    got = shard_documents(documents, 4).collect()
    assert len(got) == len(rows)
    texts, places = {i: t or "" for i, t, *_ in rows}, {}
    for r in got:
        places.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        assert r["size"] == len(texts[r["doc_id"]].encode()) + 1
    assert all(len(p) == 1 for p in places.values())
    for shard in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    loads, groups = [0] * 4, {}
    keys = {r["doc_id"]: r["key"] for r in documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key")).collect()}
    for r in got:
        loads[r["shard"]] += r["size"]
        groups[keys[r["doc_id"]]] = groups.get(keys[r["doc_id"]], 0) + r["size"]
    assert max(loads) == smallest_capacity([groups[k] for k in sorted(groups)], 4)
    assert shard_documents(nothing).count() == 0


def test_fingerprints_estimate_likeness_and_merge(documents, rows):
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [(t or "").split()] for i in range(max(1, len(w) - 4)) if w}
    marked = fingerprint_documents(documents).select("doc_id", "sketch")
    pairs = marked.alias("x").join(marked.alias("y"), F.col("y.doc_id") == F.col("x.doc_id") + 3).select(
        F.col("x.doc_id").alias("i"), resemblance(F.col("x.sketch"), F.col("y.sketch")).alias("like"),
        containment(F.col("x.sketch"), F.col("y.sketch")).alias("within"), distinct_shingles(F.col("x.sketch")).alias("n"),
        (merge_sketches(F.col("x.sketch"), F.col("x.sketch")) == F.col("x.sketch")).alias("same"))
    sets = {i: shingles(t) for i, t, *_ in rows}
    for r in pairs.collect():
        a, b = sets[r["i"]], sets[r["i"] + 3]
        assert r["same"] and r["n"] == pytest.approx(len(a), rel=0.4)
        assert r["like"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.2)
        assert r["within"] == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.35)
