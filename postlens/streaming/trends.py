"""Trending hashtags: those carried by the most posts in each sliding hour.

A post may reach the feed several times, so posts are counted by id.  The stream
remembers which ids carried which hashtag in which window, and each micro-batch
writes how many new ones it had.  The counts so far are the sum over the batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.json import parse_post, post_columns, string_field, utf8_text
from postlens.functions.plan import fence
from postlens.functions.time import event_time

WIDTH, SLIDE = "1 hour", "15 minutes"
TOP = 10
COUNTS_SCHEMA = "start timestamp, end timestamp, hashtag string, posts bigint"


def hashtags(entities: Column) -> Column:
    """The distinct lowercased hashtags of a post's entities (a variant); empty ones are left out."""
    texts = F.transform(F.try_variant_get(entities, "$.hashtags", "array<variant>"), lambda h: F.lower(string_field(F.try_variant_get(h, "$.text", "variant"))))
    return F.array_distinct(F.filter(texts, lambda t: t != ""))


def tagged_windows(records: DataFrame, delay: str | None = None) -> DataFrame:
    """Each hashtag once per window and post: start, end, hashtag, id_str.

    Records without an id or a usable time are left out.  Without ``delay`` a late
    record always counts, and the state keeps all posts.  With it, windows that
    start so much earlier than the latest one are closed and forgotten.
    """
    parsed = records.select(parse_post(utf8_text(F.col("value")), also=("entities",)).alias("_p"))
    fields = post_columns(F.col("_p"))
    posts = fence(parsed.select(fields["id_str"], event_time(fields["timestamp_ms"]).alias("time"), hashtags(F.col("_p")["entities"]).alias("tags")))
    tags = posts.where("id_str is not null and time is not null").select("id_str", "time", F.explode("tags").alias("hashtag"))
    placed = tags.select("id_str", "hashtag", F.window("time", WIDTH, SLIDE).alias("w")).select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "hashtag", "id_str")
    if delay is not None:
        placed = placed.withWatermark("start", delay)
    return placed.dropDuplicates(["start", "end", "hashtag", "id_str"])


def add_counts(path: str, by: Sequence[str] = ("start", "end", "hashtag")) -> Callable[[DataFrame, int], None]:
    """Handler that writes how many new posts a micro-batch has for each value of ``by``.

    A batch that runs again after a failure replaces what it wrote, so nothing
    counts twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*by).agg(F.count(F.lit(1)).alias("posts"))
        counts.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return handle


def ranking(spark: SparkSession, path: str, top: int = TOP) -> DataFrame:
    """The ``top`` hashtags of each window by posts, then by name, from all batches at ``path``."""
    batches = spark.read.schema(f"{COUNTS_SCHEMA}, batch_id int").parquet(path)
    counts = batches.groupBy("start", "end", "hashtag").agg(F.sum("posts").alias("posts"))
    order = Window.partitionBy("start").orderBy(F.desc("posts"), "hashtag")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("start", "end", "rank", "hashtag", "posts")
