"""The corpus operations over whole tables.

Each function takes a session and a folder of Parquet tables and returns the
operation's result for every row, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.llm.byte_dedup import remove_repeated_strings
from motormart.llm.decontamination import find_contaminated
from motormart.llm.filter_audit import audit_filters
from motormart.llm.hash_tree import digest_of, joined_digests, table_tree
from motormart.llm.language_id import language_of, train_language_model
from motormart.llm.license_scan import find_licenses
from motormart.llm.line_quality import Model, quality_score, train_quality_model
from motormart.llm.near_duplicates import near_duplicate_groups
from motormart.llm.phrase_dedup import remove_repeated_passages
from motormart.llm.source_mixing import mix_sources
from motormart.llm.token_files import read_token_files, write_token_files
from motormart.llm.vector_search import best_inner_products
from motormart.sources.workspace import new_folder

TOKENIZER = "word_bpe_49k.json"
#: Word pieces of many languages.
PIECES = "byte_bpe_multi_50k.tiktoken"
#: Documents from this score on count as good.
GOOD_SCORE = 0.3


def held_out() -> Column:
    """True for the fifth of the documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every 50th vector with all others, on components scaled to whole numbers."""
    scaled = (
        table(spark, folder, "embeddings")
        .where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    )
    return best_inner_products(scaled, scaled.where("vec_id % 50 = 0"), k=5)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, those removed as repeats of 20 words or more, and a digest of the rest."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes, those removed as repeats of 100 bytes or more, and a digest of the rest."""
    return remove_repeated_strings(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1, 5, 2, 1 and so on."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to seekable files and read them back."""
    to = new_folder(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), to, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, to)


def quality_model(documents: DataFrame, labels: DataFrame) -> Model:
    """The quality model of the labels that aren't held out."""
    return train_quality_model(documents, labels.where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model that learns from four fifths of the labels."""
    documents = table(spark, folder, "documents")
    score = quality_score(quality_model(documents, table(spark, folder, "labels")))
    return documents.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items that it holds passages of."""
    return find_contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a license notice, with the licenses."""
    return find_licenses(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as its text tells it, by a model that learns from four fifths of the documents."""
    documents = table(spark, folder, "documents")
    predict = language_of(train_language_model(documents.where(~F.coalesce(held_out(), F.lit(False))), os.path.join(os.environ["TOKENIZER_DIR"], PIECES)))
    return documents.select("doc_id", held_out().alias("held_out"), predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from the documents of each language, in every order of the filters."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and proof in the tree over all documents, and whether a copy with some lengths altered still holds.

    In about one document of seven the copy counts a character too many.
    """
    documents = table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf, version = (digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")) for n in (F.col("n_chars"), n_chars))
    return table_tree(documents, leaf, version).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(joined_digests(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"),
    )
