"""Streaming queries that read a table as a stream, run to the end of the
available input, and return what their sink holds.

The feed table is read as a file stream of Kafka-shaped records; in
production the same builders read ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.jobs import archive_posts, rank_archive
from postlens.operators.tracking import active_rules
from postlens.session import new_work_dir, use_utc
from postlens.sources.feed import FEED_SCHEMA, file_stream
from postlens.sources.stopwords import default_stopwords
from postlens.sources.tables import read_table, table_path
from postlens.streaming import answers, jobs, sinks, surges, trends

AVAILABLE_NOW = {"availableNow": True}


def table_stream(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The table ``name`` under ``root``, a file or a folder of files, as a file stream.

    The braces make the path a pattern, which a stream may read also when it
    names a single file.
    """
    if schema is None:
        schema = spark.read.parquet(table_path(root, name)).schema
    return file_stream(spark, f"{root.rstrip('/')}/{{{name}.parquet}}", schema)


def feed_stream(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, root, "feed_messages", FEED_SCHEMA)


def _run_to_parquet(df: DataFrame, name: str, mode: str = "append") -> DataFrame:
    spark = df.sparkSession
    work = new_work_dir(spark, name)
    q = sinks.start(df, "parquet", f"{work}/checkpoint", mode=mode, path=f"{work}/out", trigger=AVAILABLE_NOW)
    sinks.run_to_end(q)
    return spark.read.parquet(f"{work}/out")


def stream_source(spark: SparkSession, root: str) -> DataFrame:
    """Every feed record once, columns unchanged, from the earliest offset."""
    return _run_to_parquet(feed_stream(spark, root), "stream_source")


def feed_decode_stream(spark: SparkSession, root: str) -> DataFrame:
    """Decoded feed rows appended to a table, exactly once."""
    return _run_to_parquet(jobs.decoded_feed(feed_stream(spark, root)), "feed_decode")


def streaming_track_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Feed records whose decoded text mentions the tracked keyword."""
    return _run_to_parquet(jobs.tracked_feed(feed_stream(spark, root)), "feed_tracked")


def streaming_tag_posts(spark: SparkSession, root: str) -> DataFrame:
    """Feed records tagged with the archive's latest top 25 phrases."""
    ranked = [(int(r["rank"]), r["phrases"]) for r in rank_archive(spark, root, archive_posts(spark, root))]
    tagged = jobs.tagged_feed(feed_stream(spark, root), ranked)
    return _run_to_parquet(tagged.select("partition", "offset", "phrases", "rank", "text"), "feed_tagged")


def streaming_pair_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running pair statistics of the feed in complete mode; the final emission."""
    stop = default_stopwords(read_table(spark, root, "stopword_lines"))
    stats = jobs.running_pair_stats(feed_stream(spark, root), stop)
    work = new_work_dir(spark, "feed_pair_stats")
    q = sinks.start_batches(stats, sinks.overwrite_table(f"{work}/out"), f"{work}/checkpoint", mode="complete", trigger=AVAILABLE_NOW)
    sinks.run_to_end(q)
    return spark.read.parquet(f"{work}/out")


def archive_landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """The feed landed as text files, one JSON post per line, read back."""
    lines = jobs.landing_lines(feed_stream(spark, root))
    work = new_work_dir(spark, "landing")
    q = sinks.start(lines, "text", f"{work}/checkpoint", path=f"{work}/out", trigger=AVAILABLE_NOW)
    sinks.run_to_end(q)
    return spark.read.text(f"{work}/out", lineSep="\n").select(F.col("value").alias("line"))


def watermarked_counts(spark: SparkSession, root: str) -> DataFrame:
    """Minute counts emitted in append mode when the whole feed is one micro-batch."""
    counted = jobs.minute_counts(feed_stream(spark, root), shift=False)
    return _run_to_parquet(counted, "watermarked_counts").select("start", "end", "count")


def feed_ingest_stream(spark: SparkSession, root: str, topic: str = jobs.FEED_TOPIC) -> DataFrame:
    """Tracked posts published as JSON messages to partition 0 of ``topic``.

    Each topic is a folder of files here; with Kafka the same messages go to its sink.
    """
    use_utc(spark)
    posts = table_stream(spark, root, "posts")
    return _run_to_parquet(jobs.publish_posts(posts, topic=topic), topic).select("id_str", "partition", F.col("value").cast("string").alias("value"))


def trending_hashtags(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The ten hashtags carried by the most posts in each sliding hour of the feed.

    Counts and checkpoint lie at ``path``; a later run there goes on with new records.
    """
    work = path or new_work_dir(spark, "trending_hashtags")
    tagged = trends.tagged_windows(feed_stream(spark, root))
    sinks.run_to_end(sinks.start_batches(tagged, trends.add_counts(f"{work}/counts"), f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return trends.ranking(spark, f"{work}/counts")


def mention_surges(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """When each track rule was mentioned far more often than the day before, how long and how much.

    Counts and checkpoint lie at ``path``; a later run there goes on with new records.
    """
    work = path or new_work_dir(spark, "mention_surges")
    rules = active_rules(surges.with_every_post(read_table(spark, root, "track_rules")))
    found = surges.hourly_mentions(feed_stream(spark, root), rules)
    handler = trends.add_counts(f"{work}/counts", by=("rule_id", "hour"))
    sinks.run_to_end(sinks.start_batches(found, handler, f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return surges.surges(spark, f"{work}/counts")


def answer_times(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Each post of the feed with its first answer, and the posts that nobody answered within a day.

    Posts and checkpoint lie at ``path``; a later run there goes on with new records.
    """
    work = path or new_work_dir(spark, "answer_times")
    posts = answers.timed_posts(feed_stream(spark, root))
    sinks.run_to_end(sinks.start(posts, "parquet", f"{work}/checkpoint", path=f"{work}/posts", trigger=AVAILABLE_NOW))
    return answers.first_answers(spark.read.parquet(f"{work}/posts"))
