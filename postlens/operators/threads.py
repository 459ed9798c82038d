"""Whole conversations, put together from replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import epoch_seconds
from postlens.operators.graphs import components


def reply_threads(posts: DataFrame) -> DataFrame:
    """One row per thread: ids that replies join, directly or through others, in either direction.

    ``thread_id`` is the smallest id.  ``posts`` of the ids have landed and
    ``missing`` have not; authors and times are those of the landed posts.  A post
    that answers itself alone is no thread.  Replies may form loops, and one id may
    have several targets.  Repeated rows change nothing.
    """
    landed = posts.select("id_str", F.col("user.id_str").alias("account"), epoch_seconds(F.col("timestamp_ms")).alias("seconds"))
    links = posts.where("id_str is not null and in_reply_to_status_id_str is not null")
    found = components(links.select(F.col("id_str").alias("a"), F.col("in_reply_to_status_id_str").alias("b")))
    # The smallest id of a thread stands for it and has no row of its own.
    members = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    rows = members.join(landed, members["node"] == landed["id_str"], "left")
    threads = rows.groupBy(F.col("component").alias("thread_id")).agg(
        F.countDistinct("node").alias("ids"),
        F.countDistinct("id_str").alias("posts"),
        F.countDistinct("account").alias("accounts"),
        F.min("seconds").alias("first"),
        F.max("seconds").alias("last"),
    )
    return threads.select(
        "thread_id",
        "posts",
        (F.col("ids") - F.col("posts")).alias("missing"),
        "accounts",
        F.timestamp_seconds("first").alias("first_time"),
        F.timestamp_seconds("last").alias("last_time"),
    )
