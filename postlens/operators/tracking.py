"""Keyword tracking: which posts mention a tracked keyword or rule.

Words are the lowercased text split at every run of characters other than
a-z, 0-9 and the straight apostrophe, so ``#Target`` and ``Target's`` (curly
apostrophe) mention ``target`` while ``target's`` (straight) and ``targets``
do not.  A rule is a comma-separated list of alternatives; a post matches
when every word of at least one alternative is among its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import split_track_words, track_words
from postlens.session import written_and_seen

DEFAULT_KEYWORD = "target"
# Posts in which the words of rules are counted.
SAMPLE_POSTS = 20_000
# Words of an index that is sent to every executor (some 100 MB); a larger one is shuffled.
BROADCAST_WORDS = 4_000_000


def mentions(words: Column, keyword: str) -> Column:
    """True when every word of ``keyword`` is among ``words``."""
    pieces = split_track_words(keyword)
    if not pieces:
        return F.lit(False)
    cond = None
    for p in pieces:
        c = F.array_contains(words, p)
        cond = c if cond is None else cond & c
    return cond


def track_keyword(posts: DataFrame, keyword: str = DEFAULT_KEYWORD, text_col: str = "text") -> DataFrame:
    """Posts whose text mentions ``keyword`` as whole words; null text never does."""
    words = track_words(F.col(text_col))
    return posts.where(F.col(text_col).isNotNull() & mentions(words, keyword))


def active_rules(track_rules: DataFrame, posts: DataFrame | None = None, seen: DataFrame | None = None) -> DataFrame:
    """An index of the active rules: one row per alternative, found by its rarest word.

    How rare words are is counted in up to SAMPLE_POSTS of the ``posts``, or told by
    ``seen`` (word, n); without either the longest word counts as the rarest.  This
    decides how much is compared, not what matches.
    """
    words = lambda alternative: F.array_sort(F.array_distinct(track_words(alternative)))
    alternatives = F.filter(F.transform(F.split("track", ","), words), lambda own: F.size(own) > 0)
    rules = track_rules.where(F.col("active")).select(F.col("rule_id").cast("bigint").alias("rule_id"), F.array_distinct(alternatives).alias("alternatives"))
    entries = rules.select("rule_id", "alternatives", F.posexplode("alternatives").alias("place", "own"))
    each = entries.select("rule_id", "alternatives", "place", F.explode("own").alias("word"))
    if posts is not None:
        sample = posts.where("text is not null").select("text").limit(SAMPLE_POSTS)
        seen = sample.select(F.explode(F.array_distinct(track_words("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if seen is None:
        counted = each.withColumn("n", -F.length("word"))
    else:
        counted = each.join(seen, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    index = counted.groupBy("rule_id", "place", "alternatives").agg(F.min_by("word", F.struct("n", "word")).alias("word"))
    index, (size,) = written_and_seen(index, "track_rules", F.sum(F.size(F.flatten("alternatives"))))
    return F.broadcast(index) if (size or 0) <= BROADCAST_WORDS else index


def track_phrases(posts: DataFrame, rules: DataFrame, text_col: str = "text", keep: Sequence[str] = ("id_str",)) -> DataFrame:
    """One row ``(rule_id, *keep)`` per matching pair of post and rule.

    ``rules`` comes from :func:`active_rules`.  A post meets only the alternatives
    whose rarest word it has; their other words are then looked for.  Of several
    alternatives of a rule that match, the first gives the row.
    """
    split = posts.where(F.col(text_col).isNotNull()).select(F.struct(*keep).alias("_post"), F.array_distinct(track_words(F.col(text_col))).alias("_words"))
    met = split.select("_post", "_words", F.explode("_words").alias("_word")).join(rules, F.col("_word") == F.col("word"))
    has = lambda own: F.size(F.array_except(own, F.col("_words"))) == 0
    own, earlier = F.get("alternatives", F.col("place")), F.slice("alternatives", 1, F.col("place"))
    return met.where(has(own) & ~F.exists(earlier, has)).select("rule_id", "_post.*")
