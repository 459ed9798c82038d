"""Phrases that explain a peak in the number of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.pairs import MAX_DISTANCE, skip_pair_array
from postlens.functions.time import utc_date

HOUR = 3600
TOP = 10


def peak_phrases(tokenized: DataFrame, k: int = TOP) -> DataFrame:
    """The k phrases of each UTC date that its busiest hour uses far more than all other posts.

    ``tokenized`` has the ``seconds`` (since the epoch) and ``tokens`` of each
    post; posts without a time are left out.  A phrase counts once per post.  Its
    score is the log-likelihood ratio (Dunning 1993) of its share of the hour's
    posts against its share of the others.
    """
    timed = tokenized.where(F.col("seconds").isNotNull()).withColumn("hour", F.floor(F.col("seconds") / HOUR))
    # One row per hour, so the windows over all hours stay small.
    hours = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    hours = hours.withColumn("day", utc_date(F.col("hour") * HOUR))
    hours = hours.withColumn("m", F.sum("n").over(Window.partitionBy(F.lit(0))) - F.col("n"))
    busiest = Window.partitionBy("day").orderBy(F.col("n").desc(), "hour")
    peaks = hours.withColumn("place", F.row_number().over(busiest)).where("place = 1").drop("place")

    pairs = skip_pair_array(F.col("tokens"), MAX_DISTANCE, False)
    phrases = F.array_distinct(F.transform(pairs, lambda p: F.concat_ws(" ", p["w1"], p["w2"])))
    used = timed.select("hour", F.explode(phrases).alias("phrases")).groupBy("hour", "phrases").agg(F.count(F.lit(1)).alias("a"))
    totals = used.groupBy("phrases").agg(F.sum("a").alias("total"))
    both = used.join(peaks, "hour").join(totals, "phrases").withColumn("b", F.col("total") - F.col("a"))

    a, b, n, m = (F.col(c) for c in "abnm")
    p = (a + b) / (n + m)
    score = 2 * (a * F.ln(a / (n * p)) + F.when(b > 0, b * F.ln(b / (m * p))).otherwise(0.0))
    scored = both.where(a * m > b * n).withColumn("score", score)
    order = Window.partitionBy("day").orderBy(F.col("score").desc(), "phrases")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "day",
        "rank",
        "phrases",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("peak_start"),
        n.alias("peak_posts"),
        a.alias("phrase_posts"),
        b.alias("other_posts"),
        "score",
    )
