"""From raw documents to training tokens, in stages that each write their result.

Low-quality documents go first, so that no later stage works on them; then near
copies, then documents that hold benchmark items.  Personal data is masked in
what is left, and the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import bpe, contamination, near_duplicates, pii, quality
from postlens.session import new_work_dir, shared_dir
from postlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Five-word shingles: texts on one subject share many pairs of words without being copies.
    """
    shared_dir(spark)
    return near_duplicates.keep_one(docs, width=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with copies of benchmark items."""
    return contamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token ids, and the text that they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each reads what the one before wrote."""
    docs, work = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
