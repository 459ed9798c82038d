"""Words that a track rule misses: other spellings and synonyms of its own words.

Words are alike if they stand among the same other words.  Each word is described
by how much more often than by chance its neighbours occur at each distance
(positive pointwise mutual information), and the cosine of two descriptions tells
how alike the words are used.  Only words of rules are compared with the others,
through the neighbours that they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import track_words
from postlens.operators.tracking import active_rules, track_phrases
from postlens.session import written, written_and_seen

TOP = 10
#: Neighbours up to so many words away count; words and neighbours seen less often say too little.
REACH, LEAST_USES = 2, 5
#: Frequent neighbours are evened out by this power, so that rare ones do not decide alone.
EVEN = 0.75
#: How alike two words must be used, and two that are also spelled alike.
LEAST_ALIKE, LEAST_SPELLED = 0.3, 0.05
#: One letter may differ for each so many; shorter words have too many real words beside them.
LETTERS_A_CHANGE = 5


def neighbours(posts: DataFrame) -> DataFrame:
    """How often a word has another at some distance: ``word``, ``context`` and ``n``; copies of a text count once."""
    words = posts.where("text is not null").select("text").distinct().select(track_words("text").alias("words"))
    steps = [d for d in range(-REACH, REACH + 1) if d]

    def around(word: Column, i: Column) -> Column:
        return F.array(*(F.struct(word.alias("word"), F.concat(F.lit(f"{d:+} "), F.get("words", i + d)).alias("context")) for d in steps))

    each = words.select(F.inline(F.flatten(F.transform("words", around)))).where("context is not null")
    return each.groupBy("word", "context").agg(F.count(F.lit(1)).alias("n"))


def descriptions(posts: DataFrame) -> DataFrame:
    """The weights (word, context, weight) that describe how each word is used; every word's squares add up to 1."""
    pairs = written(neighbours(posts), "neighbours")
    words = pairs.groupBy("word").agg(F.sum("n").alias("word_n")).where(F.col("word_n") >= LEAST_USES)
    contexts = pairs.groupBy("context").agg(F.sum("n").alias("seen")).where(F.col("seen") >= LEAST_USES)
    contexts = contexts.select("context", F.pow("seen", F.lit(EVEN)).alias("context_n"))
    contexts, (total,) = written_and_seen(contexts, "contexts", F.sum("context_n"))
    gain = F.log(F.col("n") * F.lit(float(total or 0)) / (F.col("word_n") * F.col("context_n")))
    weights = written(pairs.join(words, "word").join(contexts, "context").select("word", "context", gain.alias("weight")).where("weight > 0"), "weights")
    lengths = weights.groupBy("word").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weights.join(lengths, "word").select("word", "context", (F.col("weight") / F.col("length")).alias("weight"))


def suggest_words(posts: DataFrame, track_rules: DataFrame, top: int = TOP) -> DataFrame:
    """Up to ``top`` words for each active rule, each of which would find posts (id_str, text) that the rule misses.

    ``suggestion`` takes the place of ``instead_of``, a word of the rule, and
    ``alternative`` is what to add to the rule; it finds ``missed_posts`` more posts.
    The kind is ``spelling`` for a word written nearly like the rule's, or for an
    alternative written as one word; otherwise ``synonym``.  Words used most alike
    come first, then those first in the alphabet.  Rules without words, rules
    whose words nobody uses and empty tables get no suggestions.
    """
    rules = track_rules.where("active").select(F.col("rule_id").cast("bigint").alias("rule_id"), "track").distinct()
    alternatives = rules.select("rule_id", "track", F.explode(F.split("track", ",")).alias("own")).select("rule_id", "track", track_words("own").alias("own"))
    terms = alternatives.select("rule_id", "track", "own", F.explode(F.array_distinct("own")).alias("instead_of"))

    described = written(descriptions(posts), "descriptions")
    asked = described.join(terms.select(F.col("instead_of").alias("word")).distinct(), "word")
    asked = asked.select(F.col("word").alias("instead_of"), "context", F.col("weight").alias("asked"))
    alike = described.join(asked, "context").groupBy("instead_of", F.col("word").alias("suggestion")).agg(F.round(F.sum(F.col("weight") * F.col("asked")), 6).alias("similarity"))

    joined = (F.size("own") > 1) & (F.col("suggestion") == F.array_join("own", ""))
    changes = F.levenshtein("suggestion", "instead_of")
    spelled = joined | ((changes <= F.floor(F.length("instead_of") / LETTERS_A_CHANGE)))
    replaced = F.transform("own", lambda w: F.when(w == F.col("instead_of"), F.col("suggestion")).otherwise(w))
    found = terms.join(alike.where(F.col("similarity") >= LEAST_SPELLED), "instead_of").where(~F.array_contains(track_words("track"), F.col("suggestion")))
    found = found.withColumn("kind", F.when(spelled, "spelling").otherwise("synonym")).where((F.col("kind") == "spelling") | (F.col("similarity") >= LEAST_ALIKE))
    found = found.withColumn("alternative", F.when(joined, F.col("suggestion")).otherwise(F.array_join(replaced, " ")))
    # A word can stand for several of the rule's words; the one used most like it counts.
    order = F.struct("similarity", "instead_of", "alternative", "kind")
    found = written(found.groupBy("rule_id", "track", "suggestion").agg(F.max(order).alias("best")).select("rule_id", "track", "suggestion", "best.*"), "suggestions")

    # The new alternative stands last in its rule, so it only matches posts that the others miss.
    name = F.xxhash64("rule_id", "track", "suggestion")
    longer = active_rules(found.select(name.alias("rule_id"), F.concat_ws(",", "track", "alternative").alias("track"), F.lit(True).alias("active")), posts)
    more = track_phrases(posts, longer.where(F.col("place") == F.size("alternatives") - 1))
    missed = more.groupBy(F.col("rule_id").alias("name")).agg(F.countDistinct("id_str").alias("missed_posts"))
    first = Window.partitionBy("rule_id").orderBy(F.desc("similarity"), "suggestion", "track")
    ranked = found.withColumn("name", name).join(missed, "name").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    return ranked.select("rule_id", "rank", "suggestion", "instead_of", "kind", "similarity", "alternative", "missed_posts")
