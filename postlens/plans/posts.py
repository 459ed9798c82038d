"""Queries over typed posts: text, tokens, pairs, collocations and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import clean_text as clean_expr
from postlens.functions.text import fold_text as fold_expr
from postlens.functions.time import epoch_seconds, event_time as event_time_expr, local_time, utc_date
from postlens.operators import collocations as col_ops
from postlens.operators import counts, influence, pruning, search, spikes, suggestions, tagging, threads, topics, tracking, unify, wordings
from postlens.session import new_work_dir, use_utc
from postlens.sources.stopwords import DEFAULT_FILE, default_stopwords, load_stopwords as load_stopwords_op
from postlens.sources.tables import read_spread, read_table
from postlens.streaming.jobs import keyed_messages as keyed


def _posts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_spread(spark, root, "posts")


def _posts_as_read(spark: SparkSession, root: str) -> DataFrame:
    """Posts without spreading, for plain projections."""
    use_utc(spark)
    return read_table(spark, root, "posts")


def _stopwords(spark: SparkSession, root: str) -> list[str]:
    return default_stopwords(read_table(spark, root, "stopword_lines"))


def load_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The default stop-word file plus the job's extra words."""
    return load_stopwords_op(read_table(spark, root, "stopword_lines"))


def fold_text(spark: SparkSession, root: str) -> DataFrame:
    """Post text folded to lowercase ASCII, as tagging compares it."""
    posts = _posts(spark, root)
    return posts.where(F.col("text").isNotNull()).select("id_str", fold_expr("text").alias("text"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """The alternative cleaner: folded text with punctuation blanked out."""
    return _posts(spark, root).select("id_str", clean_expr("text").alias("text"))


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Ordered tokens per post with stop words removed."""
    posts = _posts(spark, root)
    return col_ops.tokenize_posts(posts, _stopwords(spark, root))


def _pairs(spark: SparkSession, root: str, signed: bool) -> DataFrame:
    posts = _posts(spark, root).select("id_str", "text")
    toks = col_ops.tokenize_posts(posts, _stopwords(spark, root))
    return col_ops.skip_pairs(toks, signed=signed)


def skip_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered token pair 1 to 4 positions apart, per post."""
    return _pairs(spark, root, signed=False)


def signed_skip_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Skip pairs in both directions; reversed pairs carry a negative distance."""
    return _pairs(spark, root, signed=True)


def pair_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, population sd and cov of the distance per ordered pair."""
    return col_ops.pair_stats(_pairs(spark, root, signed=False))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 25 steadiest collocations of the posts."""
    posts = _posts(spark, root)
    return col_ops.top_collocations(posts, _stopwords(spark, root))


def collocations_min_count(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """The 25 steadiest pairs among those seen at least ``min_count`` times, so
    that fixed phrases come before frequent pairs with one stray distance."""
    stats = col_ops.with_stats(col_ops.pair_moments(_pairs(spark, root, signed=False)))
    return col_ops.steadiest(stats, min_count=min_count)


def pair_stats_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Pair statistics of each author and the author's share of each phrase,
    which tells templated texts from phrases that many people use."""
    posts = _posts(spark, root).select(F.col("user.id_str").alias("user_id_str"), "text")
    toks = col_ops.tokenize_posts(posts, _stopwords(spark, root), keep=("user_id_str",))
    pairs = col_ops.skip_pairs(toks, keep=("user_id_str",))
    return col_ops.pair_shares(pairs, by=("user_id_str",))


def spike_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that set each day's busiest hour apart from all other posts."""
    posts = _posts(spark, root).select(epoch_seconds(F.col("timestamp_ms")).alias("seconds"), "text")
    toks = col_ops.tokenize_posts(posts, _stopwords(spark, root), keep=("seconds",))
    return spikes.peak_phrases(toks)


def signed_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 over pairs in both directions with signed distances."""
    posts = _posts(spark, root)
    return col_ops.top_collocations(posts, _stopwords(spark, root), signed=True)


def _timed_posts(posts: DataFrame) -> DataFrame:
    secs = epoch_seconds(F.col("timestamp_ms"))
    return posts.withColumn("_secs", secs).withColumn("event_time", F.timestamp_seconds("_secs"))


def collocations_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The 25 steadiest collocations of each UTC day of event time."""
    posts = _timed_posts(_posts(spark, root)).where(F.col("_secs").isNotNull())
    posts = posts.withColumn("day", utc_date(F.col("_secs")))
    return col_ops.top_collocations(posts, _stopwords(spark, root), by=("day",))


def collocations_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """The 25 steadiest collocations within each post language (null included)."""
    posts = _posts(spark, root)
    return col_ops.top_collocations(posts, _stopwords(spark, root), by=("lang",))


def tracked_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 over the posts that mention the tracked keyword."""
    posts = tracking.track_keyword(_posts(spark, root))
    return col_ops.top_collocations(posts, _stopwords(spark, root))


def _top_and_tags(spark: SparkSession, root: str):
    posts = _posts(spark, root)
    top = col_ops.top_collocations(posts, _stopwords(spark, root))
    ranked = tagging.ranked_phrases(top)
    tagged = tagging.tag_posts(posts, [(r, p) for r, p, _ in ranked], keep=("id_str", "id"))
    return ranked, tagged


def tag_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each post tagged with its best-ranked top collocation."""
    _, tagged = _top_and_tags(spark, root)
    return tagged.select("id_str", "phrases", "rank", "text")


def review_highlights(spark: SparkSession, root: str) -> DataFrame:
    """Per top collocation that tagged a post: rank, pair count, posts, sample."""
    ranked, tagged = _top_and_tags(spark, root)
    return tagging.review_highlights(tagged, ranked, sample_by="id")


def top_highlights(spark: SparkSession, root: str) -> DataFrame:
    """The first ten highlights by rank."""
    return tagging.top_highlights(review_highlights(spark, root))


def phrase_mentions_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Tagged posts per top collocation and event-time minute."""
    posts = _posts(spark, root)
    top = col_ops.top_collocations(posts, _stopwords(spark, root))
    ranked = tagging.ranked_phrases(top)
    tagged = tagging.tag_posts(posts, [(r, p) for r, p, _ in ranked], keep=("timestamp_ms",))
    timed = tagged.withColumn("event_time", event_time_expr(F.col("timestamp_ms")))
    return counts.windowed_counts(timed, by=("phrases",))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Whole-second event time of each post and its fixed UTC-7 local time."""
    posts = _posts_as_read(spark, root)
    ts = event_time_expr(F.col("timestamp_ms"))
    return posts.select("id_str", ts.alias("event_time")).withColumn("local_time", local_time(F.col("event_time")))


def track_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Posts that mention the tracked keyword as a whole word."""
    return tracking.track_keyword(_posts(spark, root)).select("id_str", "text")


def track_phrases(spark: SparkSession, root: str) -> DataFrame:
    """(rule_id, id_str) for every post matching an active track rule."""
    posts = _posts(spark, root)
    return tracking.track_phrases(posts, tracking.active_rules(read_table(spark, root, "track_rules"), posts))


def keyed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Posts shaped as keyed messages: author id as key, post id as value."""
    return keyed(_posts_as_read(spark, root))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the documents without stop words and without words that one text alone uses."""
    docs = read_spread(spark, root, "documents")
    listed = load_stopwords(spark, root).unionByName(pruning.words_of_one_text(docs))
    return pruning.remove_words(docs, listed, keep=("doc_id",))


def post_topics(spark: SparkSession, root: str) -> DataFrame:
    """The topic of each post, with the words that lead it; the stop words of all languages are left out."""
    lines = read_table(spark, root, "stopword_lines").withColumn("file_name", F.lit(DEFAULT_FILE))
    return topics.post_topics(_posts(spark, root), default_stopwords(lines))


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Whole conversations: posts, accounts, how long each ran and what of it never landed."""
    return threads.reply_threads(_posts_as_read(spark, root))


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by who replies to them and reposts them, and by how influential those are."""
    return influence.account_influence(_posts_as_read(spark, root))


def posts_unified(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the typed posts, the feed and the landed archive into the table at ``path``.

    Each post has one current row there.  By default a new table starts.
    """
    use_utc(spark)
    landings = unify.typed_landings(read_table(spark, root, "posts"))
    landings = landings.unionByName(unify.feed_landings(read_spread(spark, root, "feed_messages")))
    landings = landings.unionByName(unify.archive_landings(read_spread(spark, root, "archive_lines")))
    table = unify.PostTable(spark, path or new_work_dir(spark, "posts_unified"))
    table.merge(landings)
    return table.read()


def search_posts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Index the posts by word at ``path`` and find the ten most relevant texts for each track rule."""
    path = path or new_work_dir(spark, "post_index")
    search.write_index(_posts(spark, root).select("id_str", "text"), path)
    return search.search(spark, path, read_table(spark, root, "track_rules"))


def repeated_wordings(spark: SparkSession, root: str, least: int = 10) -> DataFrame:
    """Runs of three or more tokens that at least ``least`` posts share, each as long as it goes."""
    toks = col_ops.tokenize_posts(_posts(spark, root), _stopwords(spark, root))
    return wordings.repeated_wordings(toks, least)


def track_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten spellings and synonyms for each track rule that would find posts which it misses."""
    return suggestions.suggest_words(_posts(spark, root).select("id_str", "text"), read_table(spark, root, "track_rules"))


# Keyed messages, in DuckDB SQL over a view ``posts``.
KEYED_MESSAGES_SQL = """
SELECT "user".id_str AS key, id_str AS value FROM posts
"""

# Folded post text, in DuckDB SQL over a view ``posts``.
FOLD_TEXT_SQL = r"""
SELECT id_str, lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')) AS text
FROM posts
WHERE text IS NOT NULL
"""

# The default stop-word list plus the extra words, in DuckDB SQL over a view
# ``stopword_lines``.
LOAD_STOPWORDS_SQL = """
SELECT DISTINCT word FROM (
    SELECT trim(entry, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS word
    FROM (SELECT unnest(string_split(line, ',')) AS entry FROM stopword_lines WHERE file_name = 'stop-words.csv')
    UNION ALL
    SELECT unnest(['target', 'gt', 'rt', 'amp'])
) WHERE word <> ''
"""
