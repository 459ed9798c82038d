"""Wordings that recur across posts: slogans, templates and copied sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import written

#: Tokens of the shortest wording.
SHORTEST = 3


def repeated_wordings(tokenized: DataFrame, least: int) -> DataFrame:
    """Runs of three or more tokens that at least ``least`` posts hold: wording, words, posts.

    A run is left out if a longer one with it inside has as many posts.
    ``tokenized`` has ``id_str`` and ``tokens``; rows without an id are left out, and
    repeated rows and repeats within a post count once.

    Posts with equal texts become one row with their number, so a text that was
    copied a million times is worked on once.  Then only the stretches in which
    every three neighbouring tokens are frequent are cut into runs.  Hashes stand for
    the threes there: two threes with one hash can only make a stretch longer, and
    the runs are counted by their tokens.  The work grows with the square of such a
    stretch, which suits posts, not books.
    """
    texts = tokenized.where((F.size("tokens") >= SHORTEST) & F.col("id_str").isNotNull())
    by_post = texts.groupBy("id_str").agg(F.array_sort(F.collect_set("tokens")).alias("texts"))
    alike = by_post.groupBy("texts").agg(F.count(F.lit(1)).alias("posts")).withColumn("row", F.monotonically_increasing_id())
    alike = written(alike, "wordings")

    # A three has the place of its first token; none starts at the last two tokens of a text, so no stretch leaves it.
    none = F.array_repeat(F.lit(None).cast("long"), SHORTEST - 1)
    threes = F.flatten(F.transform("texts", lambda text: F.concat(F.transform(_runs(text, F.lit(SHORTEST)), lambda three: F.xxhash64(three)), none)))
    counted = alike.select("posts", F.explode(F.array_distinct(threes)).alias("three")).where("three IS NOT NULL").groupBy("three")
    frequent = counted.agg(F.sum("posts").alias("n")).where(F.col("n") >= least).select("three")
    placed = alike.select("row", F.posexplode(threes).alias("at", "three")).join(frequent, "three", "left_semi")
    kept = placed.groupBy("row").agg(F.array_sort(F.collect_list("at")).alias("at"))
    firsts = F.filter("at", lambda at, i: (i == 0) | (F.get("at", i - 1) != at - 1))
    lasts = F.filter("at", lambda at, i: F.coalesce(F.get("at", i + 1) != at + 1, F.lit(True)))
    stretch = lambda first, last: F.slice("tokens", first + 1, last - first + SHORTEST)
    found = alike.select("row", "posts", F.flatten("texts").alias("tokens")).join(kept, "row").select("posts", F.zip_with(firsts, lasts, stretch).alias("stretches"))

    # Runs of different lengths differ, so each length of a row is worked on by itself.
    longest = F.array_max(F.transform("stretches", F.size))
    lengths = found.select("posts", "stretches", F.explode(F.sequence(F.lit(SHORTEST), longest)).alias("words"))
    long_enough = F.filter("stretches", lambda tokens: F.size(tokens) >= F.col("words"))
    runs = F.array_distinct(F.flatten(F.transform(long_enough, lambda tokens: _runs(tokens, F.col("words")))))
    counts = lengths.select("posts", F.explode(runs).alias("run")).groupBy("run").agg(F.sum("posts").alias("posts")).where(F.col("posts") >= least)
    counts = written(counts, "wordings")
    # If any longer run has as many posts, so has one that is longer by a single token.
    longer = counts.where(F.size("run") > SHORTEST)
    inside = F.explode(F.array(F.slice("run", F.lit(1), F.size("run") - 1), F.slice("run", F.lit(2), F.size("run") - 1))).alias("run")
    closed = counts.join(longer.select(inside, "posts"), ["run", "posts"], "left_anti")
    return closed.select(F.array_join("run", " ").alias("wording"), F.size("run").alias("words"), "posts")


def _runs(tokens: Column, length: Column) -> Column:
    """All runs of ``length`` neighbouring tokens, in order."""
    return F.transform(F.sequence(F.lit(1), F.size(tokens) - length + 1), lambda i: F.slice(tokens, i, length))
