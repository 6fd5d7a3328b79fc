"""The operators applied to whole tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.llm import (centroids, contamination, neighbours, packing, passages, personal, repetition, resampling, secrets, simhash, suffixes,
                           token_files, urls)
from facetline.session import scratch_path


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether the rules keep it."""
    return repetition.repetition_report(read(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that benchmark items cover, and whether they contaminate it."""
    return contamination.contamination_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.secret_report(read(spark, tables_dir, "documents"))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read(spark, tables_dir, "documents"), path)
    return token_files.read_tokens(spark, path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in packed training sequences."""
    return packing.pack_documents(read(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that lie in a string of 100 bytes the corpus has had before."""
    return suffixes.repeated_bytes(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document in passages of 50 words that an earlier document has."""
    return passages.repeated_passages(read(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the first document of its group of near-duplicates."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by patterns and by the random field."""
    return personal.personal_report(read(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return urls.judge_pages(read(spark, tables_dir, "pages"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding vector, with its distance and the sums of distances."""
    return centroids.cluster_vectors(read(spark, tables_dir, "embeddings"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document towards the benchmark's texts, and the rank of those drawn."""
    return resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return neighbours.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
