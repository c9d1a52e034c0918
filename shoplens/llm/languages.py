"""Language identification with n-gram filters that answer for all languages at once.

Every language has a set of typical four-byte n-grams.  The sets live in one
Bloom filter whose slots are bit masks with a bit per language, so one lookup
(the AND of a few slots) tells every language that has an n-gram.  A
document's language is the one whose bit is set for the largest share of its
n-grams, after taking off the hits that false positives explain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text_arrays import flat_bytes, frugal, mix, with_text_columns

SAMPLE_PER_LANGUAGE = 4_000
"""About how many labelled documents of each language are learned from."""

LEAST_RATE = 1e-4
"""A typical n-gram makes up at least this share of its language, so each has at most 10,000."""

RIVAL_SHARE = 0.5
"""A typical n-gram is at least this frequent compared with the language that uses it most."""

HASHES = 2
SLOTS_PER_GRAM = 16
UNDETERMINED = "und"


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of the lower-cased texts, padded with blanks, and where each text's begin, plus the end.

    ASCII signs other than letters count as blanks; n-grams of blanks alone are left out.
    """
    blank, none = pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(blank, pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), blank, none)
    data, offsets = flat_bytes(padded)
    if len(data) == 0:
        return np.zeros(0, np.uint32), offsets
    letters = (data >= 128) | ((data >= 97) & (data <= 122))
    clean = np.concatenate([np.where(letters, data, 32), np.full(3, 32)]).astype(np.uint32)
    packed = clean[:-3] | clean[1:-2] << 8 | clean[2:-1] << 16 | clean[3:] << 24
    inside = packed != 0x20202020
    for back in (1, 2, 3):
        inside[offsets[1:] - back] = False
    return packed[inside], np.concatenate([[0], np.cumsum(inside)])[offsets]


@dataclass(frozen=True)
class LanguageFilter:
    """Languages by code point, a Bloom filter of language masks in planes of 64, and false-positive rates."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rates: np.ndarray
    fallback: str

    def places(self, found: np.ndarray) -> list[np.ndarray]:
        mixed = mix(found.astype(np.uint64) + np.uint64(1))
        last = np.uint64(self.slots.shape[1] - 1)
        return [(mixed >> np.uint64(24 * i)) & last for i in range(HASHES)]

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of its n-grams that this language explains."""
        found, firsts = grams(texts)
        places, total = self.places(found), np.maximum(np.diff(firsts), 1)
        shares = np.zeros((len(self.languages), len(texts)))
        for plane in range(len(self.slots)):
            masks = np.bitwise_and.reduce([self.slots[plane][p] for p in places])
            for bit in range(min(64, len(self.languages) - 64 * plane)):
                hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
                shares[64 * plane + bit] = (hits[firsts[1:]] - hits[firsts[:-1]]) / total
        false = self.false_rates[:, None]
        shares = np.maximum(0.0, (shares - false) / (1.0 - false))
        best = shares.argmax(axis=0)
        score = shares[best, np.arange(len(texts))]
        return [self.languages[b] if s > 0 else self.fallback for b, s in zip(best, score)], score


def build_filter(typical: dict[str, np.ndarray], fallback: str) -> LanguageFilter:
    """The filter that holds the typical n-grams of each language."""
    languages = tuple(sorted(typical))
    most = max(len(g) for g in typical.values())
    size = 1 << max(10, (SLOTS_PER_GRAM * most - 1).bit_length())
    slots = np.zeros((-(-len(languages) // 64), size), np.uint64)
    made = LanguageFilter(languages, slots, np.zeros(len(languages)), fallback)
    for i, language in enumerate(languages):
        for place in made.places(typical[language]):
            slots[i // 64][place] |= np.uint64(1 << (i % 64))
        filled = (slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)
        made.false_rates[i] = filled.mean() ** HASHES
    return made


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageFilter | None:
    """Learn from ``labelled`` (doc_id, text, lang) a filter for every language in it; None without labels.

    Of each language about ``sample`` documents are used, chosen by a hash of
    ``doc_id``; rows without text or language are ignored.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    names = sorted(sizes)
    shares = F.create_map(*[x for i, name in enumerate(names) for x in (
        F.lit(name), F.struct(F.lit(i).alias("number"), F.lit(min(1.0, sample / sizes[name])).alias("share")))])
    chosen = (usable.withColumn("_language", shares[F.col("lang")])
              .where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < F.col("_language.share") * 1_000_000)
              .select(F.col("_language.number").alias("number"), "text"))

    def count(batches):
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for number in np.unique(numbers):
                found, _ = grams(batch.column(1).filter(pa.array(numbers == number)))
                kinds, counts = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kinds), number, np.int32)),
                                                  pa.array(kinds.astype(np.int64)), pa.array(counts)],
                                                 names=["number", "gram", "n"])

    counted = chosen.mapInArrow(frugal(count), "number int, gram long, n long").groupBy("number", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("number").agg(F.sum("n").alias("_all")).withColumnRenamed("number", "_number")
    rates = (counted.join(totals, F.col("number") == F.col("_number"))
             .select("number", "gram", (F.col("n") / F.col("_all")).alias("rate"))
             .where(F.col("rate") >= LEAST_RATE))
    most = rates.groupBy(F.col("gram").alias("_gram")).agg(F.max("rate").alias("_most"))
    typical = (rates.join(most, F.col("gram") == F.col("_gram"))
               .where(F.col("rate") >= RIVAL_SHARE * F.col("_most")).select("number", "gram").toPandas())
    sets = {name: typical["gram"][typical["number"] == i].to_numpy(np.int64) for i, name in enumerate(names)}
    return build_filter(sets, max(names, key=lambda n: sizes[n]))


def identify_languages(documents: DataFrame, known: LanguageFilter | None, keep: list[str] | None = None) -> DataFrame:
    """``documents`` plus ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.  A text none of whose n-grams is known
    gets the most frequent language, with score 0.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if known is None:
            lettered[:] = False
            names, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        else:
            names, score = known.identify(texts)
        return [pa.array([n if ok else UNDETERMINED for n, ok in zip(names, lettered)], pa.string()),
                pa.array(np.where(lettered, score, 0.0))]

    return with_text_columns(documents, "lang_pred string, score double", compute, keep=keep)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % 4 == 2
