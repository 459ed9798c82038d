"""Tagging posts with ranked collocations and building highlight tables.

Matching works on the folded text, not on tokens: phrase ``w1 w2`` matches
when ``w1 + ' '`` and ``w2 + ' '`` both occur and the first occurrence of
the second starts after the first occurrence of the first.  There is no
left word boundary and no distance limit; the best-ranked match wins.

The ranked phrases are a bounded list (k rows, 25 by default) that is
inlined into the plan as literals: tagging is then a narrow projection with
no join and no shuffle, whatever the number of posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import fold_text

# Ranked phrase lists are inlined into plans as one CASE chain; past a few
# hundred branches generated code grows too large, so the list is bounded.
MAX_PHRASES = 1_000


def ranked_phrases(top: DataFrame, limit: int = MAX_PHRASES) -> list[tuple[int, str, int]]:
    """Collect ``(rank, phrases, count)`` of a top-k table after a size check."""
    rows = top.select("rank", "phrases", "count").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} ranked phrases; tagging inlines a bounded list")
    return sorted((int(r["rank"]), r["phrases"], int(r["count"])) for r in rows)


def best_match_rank(folded: Column, phrases: Sequence[tuple[int, str]]) -> Column:
    """Rank of the best-ranked phrase that matches.

    Phrases are tried in order until one matches, so a text is searched only for
    the words of the phrases up to its own.  ``contains`` screens first: it
    rejects most positions on one byte.
    """
    expr = None
    for rank, phrase in sorted(phrases):
        w1, _, w2 = phrase.partition(" ")
        first, second = w1 + " ", w2 + " "
        cond = folded.contains(first) & folded.contains(second) & (F.instr(folded, second) > F.instr(folded, first))
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr if expr is not None else F.lit(None).cast("int")


def tag_posts(
    posts: DataFrame,
    phrases: Sequence[tuple[int, str]],
    text_col: str = "text",
    keep: Sequence[str] = ("id_str",),
) -> DataFrame:
    """``keep + (phrases, rank, text)`` for posts whose folded text matches.

    ``text`` is the folded text.  Unmatched posts and null text are absent;
    repeated posts stay repeated.
    """
    by_rank = {rank: phrase for rank, phrase in phrases}
    folded = posts.where(F.col(text_col).isNotNull()).select(*keep, fold_text(F.col(text_col)).alias("_folded"))
    located = folded.select(*keep, "_folded", best_match_rank(F.col("_folded"), list(by_rank.items())).cast("int").alias("_rank"))
    lookup = F.create_map(*[x for r, p in sorted(by_rank.items()) for x in (F.lit(r), F.lit(p))]) if by_rank else None
    hit = F.struct(F.col("_rank").alias("rank"), F.col("_folded").alias("text"))
    # Matches leave through a generator rather than a filter on the rank: a
    # filter would be pushed below the projection and re-fold the text for
    # every phrase, while a generator reads the folded column once.
    matches = F.filter(F.array(hit), lambda h: h["rank"].isNotNull())
    found = located.select(*keep, F.inline(matches))
    phrase_col = F.element_at(lookup, F.col("rank")) if lookup is not None else F.lit(None).cast("string")
    return found.select(*keep, phrase_col.alias("phrases"), "rank", "text")


def review_highlights(
    tagged: DataFrame,
    ranked: Sequence[tuple[int, str, int]],
    sample_by: str | None = "id",
) -> DataFrame:
    """One row per ranked phrase that tagged a post.

    ``count`` is the phrase's pair count, ``n_posts`` the number of tagged
    rows (repeats included) and ``text`` a sample post: the text of the row
    with the smallest ``sample_by`` value, or the smallest text when
    ``sample_by`` is None.  The aggregate has at most k groups and is
    combined map-side, so a phrase that tags most posts stays cheap.
    """
    counts = F.create_map(*[x for r, _, c in ranked for x in (F.lit(r), F.lit(c))])
    sample = F.min_by("text", sample_by) if sample_by else F.min("text")
    agg = tagged.groupBy("rank", "phrases").agg(F.count(F.lit(1)).alias("n_posts"), sample.alias("text"))
    return agg.select(
        F.col("rank").cast("int").alias("rank"),
        "phrases",
        F.element_at(counts, F.col("rank")).cast("bigint").alias("count"),
        "n_posts",
        "text",
    )


def top_highlights(highlights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ranks, ordered by rank."""
    return highlights.orderBy("rank").limit(n)
