"""How long posts wait for their first answer.

The stream stores what a pairing needs of each post.  Answers may reach the feed
before the post they answer, or days late, so posts are paired in what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.json import parse_post, post_columns, string_field, utf8_text
from postlens.functions.plan import fence
from postlens.functions.time import epoch_seconds
from postlens.session import written_and_seen

#: Seconds in which an answer counts.
WAIT = 24 * 3600
#: Parts that the answers to one post are dealt to.
PARTS = 64


def timed_posts(records: DataFrame) -> DataFrame:
    """Id, account, time and answered id of each record; records without an id or a usable time are left out."""
    parsed = records.select("partition", "offset", parse_post(utf8_text(F.col("value")), also=("in_reply_to_status_id_str",)).alias("_p"))
    own = post_columns(F.col("_p"))
    posts = parsed.select(
        "partition",
        "offset",
        own["id_str"].alias("id_str"),
        own["user_id_str"].alias("account"),
        epoch_seconds(own["timestamp_ms"]).alias("seconds"),
        string_field(F.col("_p")["in_reply_to_status_id_str"]).alias("answered"),
    )
    return fence(posts).where("id_str is not null and seconds is not null")


def first_answers(posts: DataFrame) -> DataFrame:
    """Each post with its earliest answer by another account within a day.

    Of posts with the same id the first in the feed counts.  A post without an
    answer has nulls, and appears only once a day has passed since.
    """
    first = posts.groupBy("id_str").agg(F.min(F.struct("partition", "offset", "seconds", "account", "answered")).alias("p"))
    first, (latest,) = written_and_seen(first.select("id_str", "p.seconds", "p.account", "p.answered"), "answered", F.max("seconds"))

    answers = first.where("answered is not null and account is not null").select(
        F.col("answered"), F.col("id_str").alias("answer"), F.col("account").alias("by"), F.col("seconds").alias("at"), F.pmod(F.xxhash64("id_str"), F.lit(PARTS)).cast("int").alias("part")
    )
    # A post goes to each part that holds answers to it, so that many answers to one post are shared out.
    places = answers.groupBy("answered").agg(F.collect_set("part").alias("parts"))
    asked = first.where("account is not null").select("id_str", "account", "seconds").join(places, F.col("id_str") == F.col("answered"))
    asked = asked.select(F.col("id_str").alias("answered"), "account", "seconds", F.explode("parts").alias("part"))
    in_time = (F.col("by") != F.col("account")) & F.col("at").between(F.col("seconds"), F.col("seconds") + WAIT)
    best = asked.join(answers, ["answered", "part"]).where(in_time).groupBy(F.col("answered").alias("id_str")).agg(F.min(F.struct("at", "answer")).alias("best"))

    rows = first.select("id_str", "seconds").join(best, "id_str", "left").where(F.col("best").isNotNull() | (F.col("seconds") + WAIT < F.lit(latest)))
    return rows.select(
        "id_str",
        F.timestamp_seconds("seconds").alias("posted_at"),
        F.col("best.answer").alias("answer_id_str"),
        F.timestamp_seconds("best.at").alias("answered_at"),
        (F.col("best.at") - F.col("seconds")).alias("wait_seconds"),
    )
