"""Dropping listed words from texts, for lists of any length.

The list is a table, not a setting, and may grow with the texts.  Tokens are
therefore joined with it, and what is left of each text moves up in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import APOSTROPHE_S, ASCII_WS, PROTECTED_OR_PUNCT, fold_text

#: Before a token that stays although it is listed.  Folded text is ASCII, so it has no such character.
KEPT = "§"


def marked_tokens(text: Column | str) -> Column:
    """Tokens of a text in order; those of chunks that start with http or @ are marked.  Null text has none."""
    folded = F.regexp_replace(fold_text(text), APOSTROPHE_S, "")
    spaced = F.regexp_replace(folded, PROTECTED_OR_PUNCT, f" {KEPT}$1 ")
    found = F.filter(F.split(spaced, ASCII_WS + "+"), lambda t: ~t.isin("", KEPT))
    return F.coalesce(found, F.array().cast("array<string>"))


def words_of_one_text(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The tokens (``word``) that occur in exactly one row, however often there."""
    own = F.array_distinct(F.transform(marked_tokens(text_col), lambda t: F.ltrim(t, F.lit(KEPT))))
    return texts.select(F.explode(own).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("word")


def remove_words(texts: DataFrame, listed: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per text: the kept columns and ``tokens`` in order, without those on the list (``word``).

    A null text, or one with listed words alone, has no tokens.  Repeated rows
    stay apart.
    """
    # The mark alone begins each text, so that one without any other token keeps its row.
    tokens = F.concat(F.array(F.lit(KEPT)), marked_tokens(text_col))
    rows = texts.select(F.struct(*keep).alias("_text"), F.monotonically_increasing_id().alias("_row"), tokens.alias("_tokens"))
    placed = rows.select("_row", "_text", F.posexplode("_tokens").alias("_place", "word"))
    left = placed.join(listed.where(~F.col("word").startswith(KEPT)), "word", "left_anti")
    own = left.groupBy("_row").agg(F.first("_text").alias("_text"), F.array_sort(F.collect_list(F.struct("_place", "word"))).alias("_own"))
    words = F.transform(F.filter("_own", lambda t: t["_place"] > 0), lambda t: F.ltrim(t["word"], F.lit(KEPT)))
    return own.select("_text.*", words.alias("tokens"))
