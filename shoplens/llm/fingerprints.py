"""Bottom-k fingerprints of documents.

A document's shingles are its runs of five words (all words as one, if it has
fewer).  Its fingerprint is the ``k`` smallest distinct 48-bit shingle hashes,
in ascending order.  Fingerprints of parts merge into that of the whole, and
two of them estimate the resemblance and containment of their documents; one
alone estimates how many distinct shingles a document has.  Everything is
built from Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 48


def words(text: Column | str) -> Column:
    """Words between ASCII white space; none for a null or empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def sketch_of_words(word_list: Column, k: int = SKETCH_SIZE, n: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest shingle hashes of an array of words, ascending."""
    mask = F.lit((1 << HASH_BITS) - 1)
    starts = F.sequence(F.lit(0), F.greatest(F.size(word_list) - n, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get(word_list, i + j) for j in range(n)]).bitwiseAND(mask))
    return F.when(F.size(word_list) == 0, F.array().cast("array<bigint>")).otherwise(
        F.slice(F.array_distinct(F.sort_array(shingles)), 1, k))


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles in all shingles of two documents (two empty ones: 1)."""
    both = merge_sketches(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    spread = (k - 1) * F.lit(float(1 << HASH_BITS)) / F.element_at(sketch, k)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(spread)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first document's shingles that the second also has (an empty first: 1)."""
    union = distinct_shingles(merge_sketches(a, b, k), k)
    share = F.try_divide(resemblance(a, b, k) * union, distinct_shingles(a, k))
    return F.coalesce(F.least(F.lit(1.0), share), F.lit(1.0))


def as_text(sketch: Column) -> Column:
    """The fingerprint as fixed-width hexadecimal digits, comparable as a string."""
    width = HASH_BITS // 4
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), width, "0"))), "")


def fingerprint_documents(documents: DataFrame, text: str = "text", k: int = SKETCH_SIZE) -> DataFrame:
    """``documents`` plus ``sketch`` (array of longs) for the whole text of each row; null counts as empty."""
    return (documents.withColumn("_words", words(text))
            .withColumn("sketch", sketch_of_words(F.col("_words"), k)).drop("_words"))
