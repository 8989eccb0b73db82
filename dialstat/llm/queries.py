"""The corpus operators over a folder of tables, each with its usual settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialstat.llm.contamination import find_contained_items
from dialstat.llm.languages import predict_languages, train_language_model
from dialstat.llm.lines import remove_repeated_lines
from dialstat.llm.near_duplicates import group_near_duplicates
from dialstat.llm.packing import pack_documents
from dialstat.llm.pivot_clusters import cluster_embeddings
from dialstat.llm.quality import quality_report
from dialstat.llm.repeated_text import remove_repeated_text
from dialstat.llm.repeated_windows import remove_repeated_windows
from dialstat.llm.surrogates import replace_personal_data
from dialstat.llm.whitening import whiten_embeddings

#: Keeps repeated runs comparable. Not a secret: pass your own key when the result leaves the house.
COMPARISON_KEY = "comparison run"


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_contained_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return quality_report(documents(spark, tables_dir))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated passages."""
    return remove_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(documents(spark, tables_dir), default_tokenizer())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, by three-word shingles at 0.85."""
    return group_near_duplicates(documents(spark, tables_dir), width=3, similarity=0.85)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates in place of personal data."""
    return replace_personal_data(documents(spark, tables_dir).select("doc_id", "text"), COMPARISON_KEY)


def documents_without_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    left = remove_repeated_text(documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, tables_dir)
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster, with how tight that and all clusters are, and a digest of its centroid."""
    vectors, centroids = cluster_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    total = F.lit(centroids.agg(F.sum("inertia")).head()[0]).cast("long")
    digest = F.sha2(F.array_join(F.transform("centroid", lambda c: c.cast("string")), ","), 256)
    # One row for each of the 40 clusters.
    each = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256"))
    return vectors.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")


def documents_without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages that earlier ones have, and a digest of the rest."""
    left = remove_repeated_windows(documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 directions in which they differ most."""
    return whiten_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
