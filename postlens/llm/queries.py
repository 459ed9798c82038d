"""The operators over the tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder.

Each query takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import bpe, contamination, filter_audit, langid, licenses, near_duplicates, pii, quality, resampling, secrets, token_counts, url_filter
from postlens.session import shared_dir
from postlens.sources.tables import read_table


def byte_pair_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and their way back to text, as digests."""
    return bpe.token_digests(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allowed and blocked urls, by rules and by trust between hosts."""
    shared_dir(spark)
    return url_filter.judge_urls(read_table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item."""
    return contamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and quality verdict of every document."""
    return quality.quality_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, by two-word shingles."""
    shared_dir(spark)
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), width=2)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents name."""
    return licenses.license_notices(read_table(spark, root, "documents"))


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document under a unigram model."""
    return token_counts.document_token_counts(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return langid.held_out_languages(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.secrets(read_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return filter_audit.audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by likeness to the benchmark, and the tenth that is drawn."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
