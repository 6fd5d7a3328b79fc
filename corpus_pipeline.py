"""From raw documents to packed training sequences, one operator after another.

Each stage takes all documents that its predecessor kept and is written to Parquet before the next
reads it, so a lost executor costs tasks, not stages.

A null or empty text has no words and goes with the first stage; an empty table stays empty.  Texts may
have any length.  Repeated rows are copies of each other, of which one stays.  Documents without an id are kept
like others.  Columns may have any names; the last stage alone returns columns of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetline.llm import contamination, packing, personal, repetition, simhash
from facetline.session import passing_tables, remove_scratch, scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return repetition.keep_varied(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_first(docs, in_files=bool(docs.inputFiles()))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    redacted = personal.redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return redacted


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack their pieces into training sequences, with token ids."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns what the last one makes.

    A stage's scratch tables, and the documents it read from its predecessor, go once its own result is written.
    """
    docs, read = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        written = scratch_path(spark, name.replace(" ", "-"))
        with passing_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(written)
        if read:
            remove_scratch(spark, read)
        docs, read = spark.read.parquet(written), written
    return docs
