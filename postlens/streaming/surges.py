"""Surges: hours in which a track rule is mentioned far more often than in the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.time import epoch_seconds
from postlens.operators.tracking import track_phrases
from postlens.sources.feed import decode_posts

HOUR, DAY = 3600, 24
LEAST_POSTS = 10
#: A surge has more than this many times the mean of the day before.
TIMES_MEAN = 3
#: A rule that every timed post matches, by a word added to its text; it tells which hours the feed covers.
EVERY_POST, EVERY_WORD = -(2**63), "'every'post'"
COUNTS_SCHEMA = "rule_id bigint, hour bigint, posts bigint"


def with_every_post(track_rules: DataFrame) -> DataFrame:
    """The rules and one more, which marks the hours that have any post."""
    own = track_rules.select(F.col("rule_id").cast("bigint").alias("rule_id"), "track", "active")
    return own.unionByName(own.sparkSession.createDataFrame([(EVERY_POST, EVERY_WORD, True)], own.schema))


def hourly_mentions(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Each post of the feed once per rule it matches and UTC hour: rule_id, hour, id_str.

    ``rules`` is the index of :func:`with_every_post`'s rows.  Records without an id or a
    usable time are left out.  The stream remembers what it has passed on, so a
    record sent again adds nothing, however late it is.
    """
    posts = decode_posts(records).withColumn("seconds", epoch_seconds(F.col("timestamp_ms"))).where("id_str is not null and seconds is not null")
    marked = posts.select("id_str", F.floor(F.col("seconds") / HOUR).alias("hour"), F.concat_ws(" ", "text", F.lit(EVERY_WORD)).alias("text"))
    found = track_phrases(marked, rules, keep=("id_str", "hour"))
    # Whether an hour has posts takes one row of state, not one for each post.
    found = found.withColumn("id_str", F.when(F.col("rule_id") != EVERY_POST, F.col("id_str")))
    return found.dropDuplicates(["rule_id", "hour", "id_str"])


def surges(spark: SparkSession, path: str) -> DataFrame:
    """One row per rule and unbroken run of surge hours, from the counts of all batches at ``path``.

    Hours without mentions count as 0 in the mean of the 24 hours before.  An hour is
    judged only if the feed has posts in the 24 hours before those.
    """
    batches = spark.read.schema(f"{COUNTS_SCHEMA}, batch_id int").parquet(path)
    counts = batches.groupBy("rule_id", "hour").agg(F.sum("posts").alias("posts"))
    covered = counts.where(F.col("rule_id") == EVERY_POST)
    judged = covered.select(F.explode(F.sequence(F.col("hour") + DAY + 1, F.col("hour") + 2 * DAY)).alias("hour")).distinct()
    day_before = Window.partitionBy("rule_id").orderBy("hour").rangeBetween(-DAY, -1)
    usual = counts.where(F.col("rule_id") != EVERY_POST).withColumn("before", F.coalesce(F.sum("posts").over(day_before), F.lit(0)))
    high = usual.where((F.col("posts") >= LEAST_POSTS) & (F.col("posts") * DAY > TIMES_MEAN * F.col("before"))).join(judged, "hour", "left_semi")
    runs = high.withColumn("run", F.col("hour") - F.row_number().over(Window.partitionBy("rule_id").orderBy("hour")))
    found = runs.groupBy("rule_id", "run").agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("posts").alias("posts"), F.max("posts").alias("peak_posts"))
    return found.select(
        "rule_id",
        F.timestamp_seconds(F.col("first") * HOUR).alias("start"),
        F.timestamp_seconds((F.col("last") + 1) * HOUR).alias("end"),
        "posts",
        "peak_posts",
    )
