"""From raw documents to token files, in stages that each take what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.llm import queries
from motormart.llm.decontamination import find_contaminated
from motormart.llm.line_quality import quality_score
from motormart.llm.near_duplicates import near_duplicate_groups
from motormart.llm.source_mixing import mix_sources
from motormart.llm.token_files import read_token_files, write_token_files
from motormart.sources.workspace import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    score = quality_score(queries.quality_model(docs, queries.table(spark, sf_dir, "labels")))
    return docs.where(score(F.col("text")) >= queries.GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates one row, that with the smallest doc_id.

    Rows get a key of their own, as a doc_id may be missing or repeated. They are
    written with it, so that it stays the same for each use.
    """
    folder, row = new_folder(spark, "rows"), "_row" + "_" * max(map(len, docs.columns))
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("group_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    Only the text counts, so texts are judged by a hash of their own: a doc_id may be missing or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_contaminated(texts, queries.table(spark, sf_dir, "benchmark")).where("contaminated")
    return docs.alias("d").join(found.alias("f"), F.xxhash64("d.text") == F.col("f.doc_id"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and where each document stands in them; rows without doc_id aren't written."""
    folder = new_folder(spark, "tokens")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    return read_token_files(spark, folder)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
