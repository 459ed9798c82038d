"""Full-text search of posts: a stored word index and answers ranked by BM25.

The index is three tables in one folder: ``documents`` (each distinct text with
its length and posts), ``entries`` (how often a document holds a word) and
``words`` (in how many documents each word occurs).  Entries are sorted by word,
and a word of many documents is spread over several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import track_words
from postlens.operators.tracking import active_rules

TOP = 10
#: BM25: how soon repeats of a word stop counting, and how much long texts lose.
K1, B = 1.2, 0.75


def write_index(posts: DataFrame, path: str) -> None:
    """Index the distinct texts of ``posts`` (id_str, text) at ``path``; texts without a word are left out."""
    texts = posts.where("text is not null").groupBy("text").agg(F.countDistinct("id_str").alias("posts"))
    documents = texts.select(F.unhex(F.sha2("text", 256)).alias("doc"), "text", "posts", F.size(track_words("text")).alias("length")).where("length > 0")
    documents.write.mode("overwrite").parquet(f"{path}/documents")
    documents = posts.sparkSession.read.parquet(f"{path}/documents")
    held = documents.select("doc", "length", F.explode(track_words("text")).alias("word"))
    # Spread by word and document first, the entries are counted where they are stored.
    entries = held.repartitionByRange("word", "doc").groupBy("word", "doc", "length").agg(F.count(F.lit(1)).alias("times"))
    entries.sortWithinPartitions("word", "doc").write.mode("overwrite").parquet(f"{path}/entries")
    words = posts.sparkSession.read.parquet(f"{path}/entries").groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    words.write.mode("overwrite").parquet(f"{path}/words")


def search(spark: SparkSession, path: str, track_rules: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` most relevant texts of the index at ``path`` for each active rule.

    A text is found by the rarest word of one of the rule's alternatives.  It answers
    the rule if it holds all words of an alternative, and scores for every word of
    the rule.  Equal scores are ordered by text.
    """
    documents, entries, words = (spark.read.parquet(f"{path}/{t}") for t in ("documents", "entries", "words"))
    total = documents.agg(F.count(F.lit(1)).alias("docs"), F.avg("length").alias("length")).first()

    alternatives = active_rules(track_rules, seen=words.withColumnRenamed("docs", "n"))
    found = entries.select("word", "doc").join(alternatives, "word").select("rule_id", "doc").distinct()
    # Every alternative has a row, which carries all alternatives of its rule.
    rules = alternatives.select("rule_id", "alternatives").distinct()
    terms = rules.select("rule_id", F.explode(F.array_distinct(F.flatten("alternatives"))).alias("word")).join(words, "word")
    held = found.join(terms, "rule_id").join(entries, ["word", "doc"])

    weight = F.ln(1 + (F.lit(total["docs"]) - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    share = (K1 + 1) * F.col("times") / (F.col("times") + K1 * (1 - B) + K1 * B * F.col("length") / F.lit(total["length"]))
    parts = held.select("rule_id", "doc", F.struct("word", (weight * share).alias("score")).alias("part"))
    # Parts are added in the order of their words, so that equal documents score the same to the last digit.
    whole = parts.groupBy("rule_id", "doc").agg(F.array_sort(F.collect_list("part")).alias("parts")).join(rules, "rule_id")
    answers = whole.where(F.exists("alternatives", lambda own: F.size(F.array_except(own, F.col("parts.word"))) == 0))
    scored = answers.select("rule_id", "doc", F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + p["score"]).alias("score"))

    order = Window.partitionBy("rule_id").orderBy(F.desc("score"), "text")
    ranked = scored.join(documents, "doc").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("rule_id", "rank", "text", "score", "posts")
