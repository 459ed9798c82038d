"""The streaming jobs.

Each builder takes a streaming DataFrame of feed records (the Kafka record
columns) and returns a streaming DataFrame; :mod:`postlens.streaming.sinks`
starts it.  Builders are stateless except the counts, which use Spark's
watermarked window aggregation: a record counts only while its window is
open (window end after the watermark), and append mode emits each window
once, when the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.json import utf8_text
from postlens.functions.plan import fence
from postlens.functions.time import event_time, local_time
from postlens.operators import collocations as col_ops
from postlens.operators import counts, tagging, tracking
from postlens.sources.feed import FEED_COLUMNS, FEED_SCHEMA, decode_posts, file_stream

WIDTH = "1 minute"
DELAY = "1 minute"
FEED_TOPIC = "postfeed"


def timed_records(records: DataFrame) -> DataFrame:
    """Decoded records with a usable event time."""
    return timed_posts(decode_posts(records))


def minute_counts(
    records: DataFrame,
    width: str = WIDTH,
    delay: str = DELAY,
    shift: bool = True,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Watermarked window counts ``([rule_id,] start, end, count)``.

    The watermark sits before any rule matching, so it advances on every
    timed record.  With ``rules`` a record counts once under each active
    rule it matches.  ``shift`` moves bounds to the fixed UTC-7 clock.
    """
    return _window_counts(timed_records(records), width, delay, shift, rules)


def timed_posts(posts: DataFrame) -> DataFrame:
    """Decoded posts (with ``timestamp_ms``) that have a usable event time."""
    timed = fence(posts.withColumn("event_time", event_time(F.col("timestamp_ms"))))
    return timed.where(F.col("event_time").isNotNull())


def count_messages_from_posts(posts: DataFrame, width: str = WIDTH, delay: str = DELAY) -> DataFrame:
    """The count job over already decoded posts, such as archive lines."""
    return counts.encode_counts(_window_counts(timed_posts(posts), width, delay, True, None))


def _window_counts(
    timed: DataFrame,
    width: str,
    delay: str,
    shift: bool,
    rules: DataFrame | None,
) -> DataFrame:
    timed = timed.withWatermark("event_time", delay)
    by: tuple[str, ...] = ()
    if rules is not None:
        timed = tracking.track_phrases(timed, rules, keep=("event_time",))
        by = ("rule_id",)
    agg = timed.groupBy(*by, F.window("event_time", width).alias("w")).agg(F.count(F.lit(1)).alias("count"))
    start, end = F.col("w.start"), F.col("w.end")
    if shift:
        start, end = local_time(start), local_time(end)
    return agg.select(*by, start.alias("start"), end.alias("end"), "count")


def count_messages(records: DataFrame, width: str = WIDTH, delay: str = DELAY) -> DataFrame:
    """The live job's messages: one JSON ``value`` per closed window."""
    return counts.encode_counts(minute_counts(records, width, delay, shift=True))


def decoded_feed(records: DataFrame) -> DataFrame:
    """Typed post rows of the feed, one per record."""
    return decode_posts(records)


def tracked_feed(records: DataFrame, keyword: str = tracking.DEFAULT_KEYWORD) -> DataFrame:
    """Records whose decoded text mentions ``keyword``."""
    decoded = decode_posts(records)
    return tracking.track_keyword(decoded, keyword).select("partition", "offset", "id_str", "text")


def tagged_feed(records: DataFrame, phrases: Sequence[tuple[int, str]]) -> DataFrame:
    """Records tagged with a fixed ranked phrase list."""
    decoded = decode_posts(records)
    return tagging.tag_posts(decoded, phrases, keep=("partition", "offset"))


def running_pair_stats(records: DataFrame, stopwords: Sequence[str]) -> DataFrame:
    """Pair statistics over all records so far (complete output mode)."""
    decoded = decode_posts(records).select("text")
    pairs = col_ops.skip_pairs(col_ops.tokenize_posts(decoded, stopwords, keep=()), keep=())
    return col_ops.with_stats(col_ops.pair_moments(pairs)).select(
        "phrases", "w1", "w2", "count", "mean", "sd", "cov"
    )


def landing_lines(records: DataFrame) -> DataFrame:
    """Raw post JSON lines for the archive (null values dropped)."""
    return records.where(F.col("value").isNotNull()).select(utf8_text(F.col("value")).alias("value"))


def publish_posts(posts: DataFrame, keyword: str = tracking.DEFAULT_KEYWORD, partition: int = 0, topic: str = FEED_TOPIC) -> DataFrame:
    """Tracked posts as unkeyed messages for ``topic``.

    ``value`` is the post serialised as JSON (null fields omitted); the
    ``topic`` and ``partition`` columns tell the Kafka sink where a message goes.
    """
    kept = tracking.track_keyword(posts, keyword)
    value = F.to_json(F.struct(*[F.col(c) for c in posts.columns]))
    return kept.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        F.col("id_str"),
    )


def keyed_messages(posts: DataFrame) -> DataFrame:
    """Posts as keyed messages: the author id as key, the post id as value,
    so every post of one author lands in the same topic partition."""
    return posts.select(F.col("user.id_str").cast("string").alias("key"), F.col("id_str").cast("string").alias("value"))


def judge_by_minute(out_path: str, progress_path: str, width: str = WIDTH, delay: str = DELAY) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that tells late records from those that came in time, for feeds read in bulk.

    A job that triggers once a minute drops a record whose window closed before the
    record's minute began.  A trigger that catches up holds many minutes at once, and
    Spark has one watermark for all of them.  Here each record is judged by the
    watermark of its own broker minute: the largest event time of earlier minutes
    minus the delay, or the epoch at first.  Triggers must hold whole minutes.

    Records with a usable time go to ``out_path``; :func:`in_time` and :func:`late_records`
    read them.  ``progress_path`` keeps the largest event time of each minute, where the
    next trigger goes on, also after a restart.
    """
    minutes_schema = "minute timestamp, latest timestamp"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_posts(batch, keep=FEED_COLUMNS)
        timed = timed_posts(decoded).select(*FEED_COLUMNS, "event_time", F.date_trunc("minute", "timestamp").alias("minute"))
        minutes = timed.groupBy("minute").agg(F.max("event_time").alias("latest"))
        if batch_id:
            # Without a minute of its own, what earlier triggers saw sorts first.
            seen = spark.read.schema(minutes_schema).parquet(f"{progress_path}/batch_id={batch_id - 1}")
            minutes = seen.agg(F.lit(None).cast("timestamp").alias("minute"), F.max("latest").alias("latest")).unionByName(minutes)
        minutes.write.mode("overwrite").parquet(f"{progress_path}/batch_id={batch_id}")
        earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
        watermark = F.coalesce(F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay}"), F.timestamp_seconds(F.lit(0)))
        marks = spark.read.schema(minutes_schema).parquet(f"{progress_path}/batch_id={batch_id}").select("minute", watermark.alias("watermark"))
        judged = timed.join(marks, "minute").withColumn("w", F.window("event_time", width))
        judged.select(
            *FEED_COLUMNS, "event_time", F.col("w.start").alias("window_start"), "watermark", (F.col("w.end") <= F.col("watermark")).alias("late")
        ).write.mode("overwrite").partitionBy("late").parquet(f"{out_path}/batch_id={batch_id}")

    return handle


def in_time(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`judge_by_minute` found in time, as a stream of feed records.

    Start it when the judging query has finished, so that it sees whole triggers.
    """
    return file_stream(spark, path, f"{FEED_SCHEMA}, batch_id int, late boolean").where(~F.col("late")).select(*FEED_COLUMNS)


def late_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`judge_by_minute` found late, with the watermark that rejected each."""
    columns = "partition int, offset bigint, event_time timestamp, window_start timestamp, watermark timestamp"
    judged = spark.read.schema(f"{columns}, batch_id int, late boolean").parquet(path)
    return judged.where("late").drop("batch_id", "late")
