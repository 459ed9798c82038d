"""Properties over generated texts and over real pair statistics."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.text import chunked_tokens, clean_text, fold_text, tokens
from postlens.plans import posts as P
from tests import brute
from tests.test_text import STOP

# Pieces of made-up post text: words, stop words, protected prefixes,
# apostrophes, every whitespace kind, punctuation and non-ASCII letters.
PIECES = st.sampled_from(
    ["black", "friday", "the", "http", "https://t.co/x", "@", "@amy", "'", "'s", "s", " ", "\t", "\n",
     "\x0b", "\x0c", "\r", " ", ",", ".", "!", "#", "-", "_", ":", "/", "é", "K", "Ü", "😀", "3", "rt"]
)
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_tokens_and_cleaning_match_rules(spark, texts):
    df = spark.createDataFrame(pd.DataFrame({"i": range(len(texts)), "text": texts}))
    rows = df.select(
        "i",
        tokens("text", STOP).alias("t"),
        chunked_tokens("text", STOP).alias("c"),
        fold_text("text").alias("f"),
        clean_text("text").alias("k"),
    ).collect()
    stop = set(STOP)
    for r in rows:
        text = texts[r["i"]]
        assert r["t"] == brute.tokens(text, stop) == r["c"]
        assert r["f"] == brute.fold(text)
        folded = brute.fold(text).replace("'s", "").replace("'", "")
        assert r["k"] == brute.PUNCT.sub(lambda m: " " * len(m.group(0)), folded)


def test_pair_statistics_ranges(spark, sf001):
    stats = P.pair_stats(spark, sf001)
    bad = stats.where((F.col("mean") < 1) | (F.col("mean") > 4) | (F.col("sd") < 0) | (F.col("sd") > 1.5)).count()
    assert bad == 0
    assert stats.where(F.col("count") == 1).where(F.col("sd") != 0).count() == 0
    from collections import Counter

    tagged = Counter(r["id_str"] for r in P.tag_posts(spark, sf001).collect())
    seen = Counter(pd.read_parquet(f"{sf001}/posts.parquet").id_str)
    assert all(n <= seen[i] for i, n in tagged.items())


WORDS = st.sampled_from(["black", "friday", "sale", "ack", "fri", "day", "@amy", "x"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    texts=TEXTS,
    phrases=st.lists(st.tuples(WORDS, WORDS).map(" ".join), min_size=1, max_size=6, unique=True),
)
def test_tagging_matches_rule(spark, texts, phrases):
    from postlens.operators.tagging import tag_posts

    ranked = list(enumerate(phrases, start=1))
    df = spark.createDataFrame(pd.DataFrame({"i": range(len(texts)), "text": texts}))
    got = {r["i"]: (r["phrases"], r["rank"], r["text"]) for r in tag_posts(df, ranked, keep=("i",)).collect()}
    for i, text in enumerate(texts):
        exp = brute.tag([text], ranked)
        assert got.get(i) == (exp[0] if exp else None)


TIMES = st.one_of(
    st.integers(min_value=0, max_value=10**16).map(str),
    st.tuples(st.integers(0, 10**14), st.integers(0, 999)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.tuples(st.sampled_from([" ", "\t", ""]), st.integers(0, 10**13), st.sampled_from([" ", "\n", ""])).map(
        lambda t: f"{t[0]}{t[1]}{t[2]}"
    ),
    st.sampled_from(["", "NaN", "1e12", "-5", "12a", ".5", "1.", None]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TIMES, min_size=1, max_size=50))
def test_event_time_rule(spark, values):
    from postlens.functions.time import epoch_seconds

    df = spark.createDataFrame(pd.DataFrame({"i": range(len(values)), "ms": values}).astype({"ms": object}), "i long, ms string")
    got = {r["i"]: r["s"] for r in df.select("i", epoch_seconds(F.col("ms")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == brute.epoch_seconds(v)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS, keyword=st.sampled_from(["target", "black friday", "Friday", "rt", "s"]))
def test_keyword_tracking_rule(spark, texts, keyword):
    import re

    from postlens.operators.tracking import track_keyword

    df = spark.createDataFrame(pd.DataFrame({"i": range(len(texts)), "text": texts}))
    got = {r["i"] for r in track_keyword(df, keyword).collect()}
    words = lambda t: {w for w in re.split(r"[^a-z0-9']+", t.lower()) if w}
    assert got == {i for i, t in enumerate(texts) if words(keyword) <= words(t)}


VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-(10**20), 10**20), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8), st.just({"a": 1}), st.just([1, "x"]),
)
POSTS = st.fixed_dictionaries(
    {},
    optional={
        "id": VALUES, "id_str": VALUES, "text": VALUES, "lang": VALUES, "timestamp_ms": VALUES,
        "created_at": VALUES, "user": st.one_of(VALUES, st.fixed_dictionaries({}, optional={"id_str": VALUES})),
    },
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=st.lists(st.tuples(POSTS, st.booleans()), min_size=1, max_size=40))
def test_decoding_keeps_only_typed_fields(spark, posts):
    import datetime as dt
    import json

    from postlens.sources.feed import FEED_SCHEMA, decode_posts

    values = []
    for obj, cut in posts:
        raw = json.dumps(obj).encode("utf-8")
        values.append(raw[: len(raw) // 2] if cut and len(raw) > 2 else raw)
    rows = [(None, v, "postfeed", 0, i, dt.datetime(2026, 11, 1), 0) for i, v in enumerate(values)]
    got = {r["offset"]: r for r in decode_posts(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    from decimal import Decimal

    for i, v in enumerate(values):
        try:
            obj = json.loads(v, parse_float=Decimal)
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        for k in ("id_str", "text", "lang", "timestamp_ms", "created_at"):
            want = obj.get(k) if isinstance(obj.get(k), str) else None
            assert got[i][k] == want, (v, k)
        user = obj.get("user")
        uid = user.get("id_str") if isinstance(user, dict) and isinstance(user.get("id_str"), str) else None
        assert got[i]["user_id_str"] == uid
        ident = obj.get("id")
        number = isinstance(ident, (int, Decimal)) and not isinstance(ident, bool)
        integral = number and ident == int(ident) and abs(ident) < 10**38
        want_id = int(ident) if integral else None
        assert (None if got[i]["id"] is None else int(got[i]["id"])) == want_id, v


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(
        st.lists(st.sampled_from(["a", " the", "of ", "RT", "rt", "", " ", "\r", "x\r", "\tand"]), max_size=8).map(",".join),
        min_size=1,
        max_size=5,
    )
)
def test_stopword_loading_rule(spark, lines):
    from postlens.sources.stopwords import load_stopwords

    rows = [("stop-words.csv", i + 1, l) for i, l in enumerate(lines)] + [("other.csv", 1, "zzz")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = sorted(r["word"] for r in load_stopwords(df).collect())
    words = {e.strip(" \t\n\r\x0b\x0c") for l in lines for e in l.split(",")} - {""}
    assert got == sorted(words | {"target", "gt", "rt", "amp"})
