"""Stop-word lists.

A list is a comma-separated file; entries are trimmed of ASCII whitespace
and empty entries dropped.  The job always adds a few words of its own:
the tracked keyword and leftovers of HTML entities and reposts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import trim_ascii

DEFAULT_FILE = "stop-words.csv"
# Words added to every list: the tracked keyword, "gt" and "amp" from HTML
# entities, and "rt" from reposts.
EXTRA_WORDS = ("target", "gt", "rt", "amp")
# Stop lists are settings, not data; they are collected to the driver and
# inlined as a hashed IN list.  This bound keeps that collect safe.
MAX_STOPWORDS = 100_000


def load_stopwords(
    stopword_lines: DataFrame,
    file_name: str = DEFAULT_FILE,
    extra: Iterable[str] = EXTRA_WORDS,
) -> DataFrame:
    """One row per distinct word of ``file_name`` plus ``extra``; case kept."""
    spark = stopword_lines.sparkSession
    words = (
        stopword_lines.where(F.col("file_name") == file_name)
        .select(F.explode(F.split("line", ",")).alias("word"))
        .select(trim_ascii(F.col("word")).alias("word"))
        .where(F.col("word") != "")
    )
    extra_df = spark.createDataFrame([(w,) for w in extra], "word string")
    return words.unionByName(extra_df).distinct()


def read_stopword_files(spark: SparkSession, path: str) -> DataFrame:
    """Stop-word files from storage as ``(file_name, line)`` rows."""
    return spark.read.text(path).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("line"),
    )


def stopword_list(words: DataFrame, limit: int = MAX_STOPWORDS) -> list[str]:
    """Collect a stop-word DataFrame after checking its size bound."""
    rows = words.select("word").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"stop-word list exceeds {limit} words; it is meant to be a small setting")
    return sorted({r["word"] for r in rows})


def default_stopwords(stopword_lines: DataFrame) -> list[str]:
    return stopword_list(load_stopwords(stopword_lines))
