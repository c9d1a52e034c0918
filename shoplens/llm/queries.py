"""The training-data jobs over the stored ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.literals import long_array
from shoplens.llm.bpe import round_trip_documents, vocabulary_file
from shoplens.llm.embeddings import near_duplicates
from shoplens.llm.jaccard_join import join_similar
from shoplens.llm.languages import held_out, identify_languages, learn_languages
from shoplens.llm.repeats import remove_repeats
from shoplens.llm.secrets import find_secrets, learn_formats
from shoplens.llm.sharding import shard_documents
from shoplens.llm.storage import stored
from shoplens.llm.token_files import read_token_files, token_positions, tokenizer_file, write_token_files
from shoplens.llm.whitening import fit_whitening, usable, whiten
from shoplens.sources.tables import read_table


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, equal texts together."""
    dealt = shard_documents(read_table(spark, tables_dir, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary: bytes | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    documents = read_table(spark, tables_dir, "documents")
    return round_trip_documents(documents, vocabulary or vocabulary_file(), keep=["doc_id"]).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    known = learn_languages(documents.where(~held_out("doc_id")))
    return identify_languages(documents, known, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, learn_formats(documents))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document among those that share 85% of their four-word shingles."""
    return join_similar(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"), 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine similarity of 0.9 or more; the first of a group is kept."""
    grouped = near_duplicates(read_table(spark, tables_dir, "embeddings"), 0.9)
    return grouped.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's token ids stand in the binary files written from all of them, with a checksum."""
    folder = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file())
    return token_positions(read_token_files(spark, folder))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight directions of largest variance, and how far it lies from the mean.

    Entries are rounded down to steps of 1/1024 and moved by 100,000 into whole
    numbers.  Embeddings of different lengths have directions of their own.
    ``deviation`` is null where it does not fit 64 bits.
    """
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")).cast("long") + 100_000)
    vectors = stored(read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
                     .select("vec_id", steps.alias("embedding")), "whole-number-vectors")
    parts = [_whitened(vectors.where(F.size("embedding") == row.size)) for row in
             vectors.select(F.size("embedding").alias("size")).distinct().collect()]
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
    return reduce(DataFrame.unionByName, parts, empty)


def _whitened(vectors: DataFrame) -> DataFrame:
    """The rows of :func:`whitened_vectors` for vectors of one length."""
    fitted = fit_whitening(vectors)
    sums = [r.total for r in vectors.select(F.posexplode("embedding")).groupBy("pos").agg(F.sum("col").alias("total"))
            .orderBy("pos").collect()]
    away = F.zip_with("embedding", long_array(sums), lambda x, total: F.try_subtract(F.try_multiply(F.lit(fitted.count), x), total))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = whiten(vectors.withColumn("deviation", deviation), fitted).select("vec_id", "deviation", F.posexplode("whitened"))
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
                       F.col("col").alias("whitened"), F.get(shares, F.col("pos")).alias("explained"),
                       F.lit(fitted.identity_error).alias("identity_error"))
