"""Which accounts drive the conversation: influence by who replies and reposts.

An account passes 85 % of its influence on, in equal parts to all that it backs;
0.15 is everyone's own (PageRank with a constant for each account).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import written, written_and_seen

PASSED_ON, OWN = 0.85, 0.15
#: Largest share by which a value may be off.
PRECISION = 0.001
#: Rounds that one job works out.
ROUNDS = 8


def backing(posts: DataFrame) -> DataFrame:
    """Distinct pairs (source, target) of accounts where the first replies to or reposts the second."""
    author = F.col("user.id_str")
    replies = posts.select(author.alias("source"), F.col("in_reply_to_user_id_str").alias("target"))
    reposts = posts.select(author.alias("source"), F.col("retweeted_status.id_str").alias("id")).where("source is not null and id is not null").distinct()
    authors = posts.select(F.col("id_str").alias("id"), author.alias("target")).where("id is not null and target is not null").distinct()
    pairs = replies.unionByName(reposts.join(authors, "id").select("source", "target"))
    return pairs.where("source != target").distinct()


def account_influence(posts: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Per account (author or answered): how many accounts back it, and its influence.

    Every round passes on what the last one added, of which at least 15 % goes
    missing.  All that is still to come is therefore less than 0.85 / 0.15 of the
    last additions, and rounds end when that is within ``precision`` of the
    smallest value there can be.  Repeated rows change nothing.
    """
    pairs = written(backing(posts), "backing")
    accounts = posts.select(F.explode(F.array("user.id_str", "in_reply_to_user_id_str")).alias("source")).where("source is not null").distinct()
    out = pairs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    # A row to itself carries the account's sum from round to round.
    steps = pairs.join(out, "source").select("source", "target", (PASSED_ON / F.col("n")).alias("share"))
    steps = written(steps.unionByName(accounts.select("source", F.col("source").alias("target"), F.lit(None).cast("double").alias("share"))), "steps")

    state = accounts.select(F.col("source").alias("account"), F.lit(OWN).alias("influence"), F.lit(OWN).alias("added"))
    while True:
        for _ in range(ROUNDS):
            passed = state.join(steps, state["account"] == steps["source"])
            sums = passed.groupBy("target").agg(
                F.sum(F.when(F.col("share").isNull(), F.col("influence"))).alias("before"),
                F.coalesce(F.sum(F.col("share") * F.col("added")), F.lit(0.0)).alias("added"),
            )
            state = sums.select(F.col("target").alias("account"), (F.col("before") + F.col("added")).alias("influence"), "added")
        state, (added,) = written_and_seen(state, "influence", F.sum("added"))
        if (added or 0.0) * PASSED_ON / (1 - PASSED_ON) <= precision * OWN:
            break
    backers = pairs.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("backers"))
    return state.join(backers, "account", "left").select("account", F.coalesce("backers", F.lit(0)).alias("backers"), "influence")
