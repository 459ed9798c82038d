"""Text expressions: ASCII folding, the alternative cleaner, tokens and the
word split used for keyword tracking.

All of them are built-in Spark expressions (regex and higher-order array
functions), so they run inside the JVM with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character outside 0-127; deleted before anything else happens.
NON_ASCII = r"[^\x00-\x7F]"
# ASCII whitespace: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WS = r"[ \t\n\x0B\f\r]"
# The 31 ASCII punctuation marks other than the straight apostrophe.
PUNCT = r"[\x21-\x26\x28-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
# A straight apostrophe with the s that may follow it; removing every match
# in one pass equals deleting every "'s" and then every remaining "'".
APOSTROPHE_S = "'s?"
# Token prefixes that keep a chunk whole and exempt it from the stop list.
PROTECTED_PREFIXES = ("http", "@")
# Word split for keyword tracking: runs of anything but a-z, 0-9 and "'".
TRACK_SPLIT = "[^a-z0-9']+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_text(text: Column | str) -> Column:
    """Delete non-ASCII characters, then lowercase.  Null stays null."""
    return F.lower(F.regexp_replace(_col(text), NON_ASCII, ""))


def clean_text(text: Column | str) -> Column:
    """Fold, drop apostrophes (with a following s) and blank out punctuation.

    Each punctuation mark becomes one space; nothing is trimmed or collapsed.
    """
    folded = fold_text(text)
    return F.regexp_replace(F.regexp_replace(folded, APOSTROPHE_S, ""), PUNCT, " ")


def _not_stopword(piece: Column, stopwords: list[str]) -> Column:
    if not stopwords:
        return F.lit(True)
    # Catalyst turns a long literal IN list into a hash-set lookup (InSet).
    return ~piece.isin(stopwords)


# A chunk that starts with http or @ right after whitespace (group 1, kept
# whole), or a run of punctuation (replaced by a space).
_WS_CHARS = r" \t\n\x0B\f\r"
PROTECTED_OR_PUNCT = rf"((?<![^{_WS_CHARS}])(?:http|@)[^{_WS_CHARS}]*+)|[\x21-\x26\x28-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]++"


def tokens(text: Column | str, stopwords: Iterable[str] = ()) -> Column:
    """Ordered tokens of a post, as ``array<string>``.

    One regex pass blanks out punctuation everywhere except in protected
    chunks, then the text splits on whitespace and stop words are dropped.
    That equals the chunk-by-chunk rule whenever no stop word starts with
    ``http`` or ``@`` (so the stop-list exemption of protected tokens cannot
    matter); otherwise the chunk-by-chunk form is used.
    """
    stop = sorted(set(stopwords))
    if any(w.startswith(PROTECTED_PREFIXES) for w in stop):
        return chunked_tokens(text, stop)
    folded = F.regexp_replace(fold_text(text), APOSTROPHE_S, "")
    spaced = F.regexp_replace(folded, PROTECTED_OR_PUNCT, "$1 ")
    found = F.filter(F.split(spaced, ASCII_WS + "+"), lambda t: (t != "") & _not_stopword(t, stop))
    return F.coalesce(found, F.array().cast("array<string>"))


def chunked_tokens(text: Column | str, stopwords: Iterable[str] = ()) -> Column:
    """Ordered tokens of a post, as ``array<string>``, chunk by chunk.

    Fold the text, split it on ASCII whitespace and drop apostrophes.  A
    chunk that then starts with ``http`` or ``@`` is one token as it
    stands; any other chunk splits at punctuation, and each non-empty piece
    that is not a stop word is a token.  Null text gives an empty array.
    """
    stop = sorted(set(stopwords))
    folded = F.regexp_replace(fold_text(text), APOSTROPHE_S, "")
    chunks = F.filter(F.split(folded, ASCII_WS + "+"), lambda c: c != "")

    def per_chunk(c: Column) -> Column:
        protected = c.startswith(PROTECTED_PREFIXES[0]) | c.startswith(PROTECTED_PREFIXES[1])
        pieces = F.filter(F.split(c, PUNCT + "+"), lambda p: (p != "") & _not_stopword(p, stop))
        return F.when(protected, F.array(c)).otherwise(pieces)

    return F.coalesce(F.flatten(F.transform(chunks, per_chunk)), F.array().cast("array<string>"))


def track_words(text: Column | str) -> Column:
    """Lowercased words for keyword tracking: split at runs of characters
    other than a-z, 0-9 and the straight apostrophe, empties dropped."""
    return F.filter(F.split(F.lower(_col(text)), TRACK_SPLIT), lambda w: w != "")


def split_track_words(term: str) -> list[str]:
    """The same split applied to a tracked term on the driver, for literals."""
    import re

    return [w for w in re.split(TRACK_SPLIT, term.lower()) if w]
