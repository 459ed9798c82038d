"""The batch jobs end to end, and queries over the landed archive and the
shared documents table.

The collocation job reads the closed archive files, ranks the 25 steadiest
pairs, stores them as ``review_stats`` and stores the tagged posts as
``review``; the dashboard reads both back for its highlights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.json import is_object, parse_post, post_columns
from postlens.functions.time import epoch_seconds, utc_date
from postlens.operators import collocations as col_ops
from postlens.operators import sketches, tagging
from postlens.session import results_dir, use_utc
from postlens.sources.archive import closed_lines, scan_posts_json as scan_op
from postlens.sources.stopwords import default_stopwords
from postlens.sources.store import TableStore
from postlens.sources.tables import read_spread, read_table

def archive_posts(spark: SparkSession, root: str) -> DataFrame:
    """Readable posts of the closed archive files (corrupt lines dropped)."""
    use_utc(spark)
    return scan_op(read_spread(spark, root, "archive_lines")).where(~F.col("corrupt"))


def scan_posts_json(spark: SparkSession, root: str) -> DataFrame:
    """Posts read from the closed archive files, one row per non-empty line."""
    use_utc(spark)
    return scan_op(read_spread(spark, root, "archive_lines"))


def rank_archive(spark: SparkSession, root: str, posts: DataFrame | None = None) -> list:
    """The ranked top 25 of the archive as collected rows (bounded by k)."""
    posts = posts if posts is not None else archive_posts(spark, root)
    stop = default_stopwords(read_table(spark, root, "stopword_lines"))
    top = col_ops.top_collocations(posts, stop)
    rows = top.collect()
    return sorted(rows, key=lambda r: r["rank"])


def review_stats_frame(spark: SparkSession, top_rows: list) -> DataFrame:
    """review_stats from the collected top rows, narrowed to the stored types."""
    data = [(r["phrases"], r["mean"], r["sd"], r["count"], r["cov"]) for r in top_rows]
    wide = spark.createDataFrame(data, "phrases string, mean double, sd double, count bigint, cov double")
    return col_ops.review_stats_table(wide)


def review_frame(posts: DataFrame, top_rows: list) -> DataFrame:
    """review: one ``(phrases, text)`` row per post matching a top phrase."""
    ranked = [(int(r["rank"]), r["phrases"]) for r in top_rows]
    return tagging.tag_posts(posts, ranked, keep=()).select("phrases", "text")


def run_collocation_job(spark: SparkSession, root: str, store) -> None:
    """Rank the archive's collocations and replace review_stats and review.

    ``review_ranks`` keeps the rank of each phrase: review_stats has rounded
    figures, from which the exact order cannot be told again.
    """
    posts = archive_posts(spark, root)
    top_rows = rank_archive(spark, root, posts)
    store.write(review_stats_frame(spark, top_rows), "review_stats")
    store.write(spark.createDataFrame([(r["phrases"], r["rank"]) for r in top_rows], "phrases string, rank int"), "review_ranks")
    store.write(review_frame(posts, top_rows), "review")


def _store(spark: SparkSession, results: str | None, job: str) -> TableStore:
    return TableStore(results or results_dir(spark, job))


def collocation_batch(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """The whole batch job; returns review_stats as stored.

    ``results`` is the folder of the result tables, which each run replaces.
    """
    store = _store(spark, results, "collocation_batch")
    run_collocation_job(spark, root, store)
    return store.read(spark, "review_stats")


def review_batch(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """The whole batch job; returns review as stored in the folder ``results``."""
    store = _store(spark, results, "review_batch")
    run_collocation_job(spark, root, store)
    return store.read(spark, "review")


def highlights_from_store(spark: SparkSession, store, n: int = 10) -> DataFrame:
    """The dashboard's highlights from the stored tables.

    text is the smallest review text carrying the phrase.  The tables joined
    are small: review_stats and review_ranks have k rows, and review is
    aggregated map-side into at most k groups.
    """
    ranked = store.read(spark, "review_stats").join(store.read(spark, "review_ranks"), "phrases")
    per_phrase = store.read(spark, "review").groupBy("phrases").agg(F.count(F.lit(1)).alias("n_posts"), F.min("text").alias("text"))
    joined = per_phrase.join(F.broadcast(ranked.select("rank", "phrases", "count")), "phrases")
    return joined.select("rank", "phrases", "count", "n_posts", "text").orderBy("rank").limit(n)


def highlights_report(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """The first ten highlights, read back from the results stored in the folder ``results``."""
    store = _store(spark, results, "highlights_report")
    run_collocation_job(spark, root, store)
    return highlights_from_store(spark, store)


def compact_archive(archive_lines: DataFrame, path: str) -> None:
    """Rewrite closed archive files as Parquet partitioned by UTC post date.

    Kept lines are JSON objects with a string id_str.  Rewriting replaces
    the whole table.  Null dates land in their own partition.
    """
    lines = closed_lines(archive_lines).select("file_name", parse_post(F.col("line")).alias("_p"))
    fields = post_columns(F.col("_p"))
    secs = epoch_seconds(fields["timestamp_ms"])
    posts = lines.where(is_object(F.col("_p"))).select(
        fields["id_str"],
        fields["text"],
        fields["lang"],
        fields["user_id_str"],
        F.timestamp_seconds(secs).alias("post_time"),
        utc_date(secs).alias("post_date"),
        F.col("file_name").alias("source_file"),
    )
    # Few, large files for each date; a busy date is split over several tasks.
    kept = posts.where(F.col("id_str").isNotNull()).hint("rebalance", "post_date")
    kept.write.mode("overwrite").partitionBy("post_date").parquet(path)


def archive_compaction(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Compact the closed archive into a date-partitioned table at ``path`` and read it back."""
    use_utc(spark)
    path = path or results_dir(spark, "archive_by_date")
    compact_archive(read_table(spark, root, "archive_lines"), path)
    return spark.read.parquet(path).select(
        "id_str", "text", "lang", "user_id_str", "post_time", "post_date", "source_file"
    )


def _documents(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_spread(spark, root, "documents").select("doc_id", "text")


def documents_top_collocations(spark: SparkSession, root: str, stopwords: list[str] | None = None) -> DataFrame:
    """The 25 steadiest collocations of the documents table read as posts."""
    docs = _documents(spark, root)
    stop = stopwords if stopwords is not None else default_stopwords(read_table(spark, root, "stopword_lines"))
    return col_ops.top_collocations(docs, stop)


def documents_tag_posts(spark: SparkSession, root: str, stopwords: list[str] | None = None) -> DataFrame:
    """Documents tagged with their own top 25 collocations."""
    top = documents_top_collocations(spark, root, stopwords)
    ranked = [(r, p) for r, p, _ in tagging.ranked_phrases(top)]
    docs = _documents(spark, root)
    return tagging.tag_posts(docs, ranked, keep=("doc_id",))


def _post_pairs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    posts = read_spread(spark, root, "posts").select("text")
    stop = default_stopwords(read_table(spark, root, "stopword_lines"))
    return col_ops.skip_pairs(col_ops.tokenize_posts(posts, stop, keep=()), keep=())


def approx_distinct_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pairs (within 2%) and exact pair rows."""
    return sketches.approx_distinct_pairs(_post_pairs(spark, root))


def approx_frequent_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs taking at least 0.1% of pair occurrences, in one bounded pass."""
    return sketches.frequent_pairs(_post_pairs(spark, root))


def approx_tokens_per_post_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 0.5/0.9/0.99/0.999 quantiles of tokens per post."""
    use_utc(spark)
    stop = default_stopwords(read_table(spark, root, "stopword_lines"))
    toks = col_ops.tokenize_posts(read_table(spark, root, "posts"), stop, keep=())
    return sketches.token_quantiles(toks.select(F.size("tokens").cast("long").alias("n")))


def sampled_top_collocations(spark: SparkSession, root: str, fraction: float = 0.25, seed: int = 17) -> DataFrame:
    """Top 25 collocations of a Bernoulli sample of the posts: a cheap preview."""
    use_utc(spark)
    posts = read_table(spark, root, "posts").select("text").sample(fraction=fraction, seed=seed)
    stop = default_stopwords(read_table(spark, root, "stopword_lines"))
    return col_ops.top_collocations(posts, stop)
