"""Token, folding and cleaning rules on hand-made cases with odd text."""

import pandas as pd
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, fold_text, tokens
from tests import brute

STOP = ["a", "amp", "and", "at", "for", "gt", "i", "in", "is", "it", "of", "on", "rt", "target", "the", "to", "with", "you"]

# Post texts made up for the test, covering protected tokens, non-ASCII
# deletion, apostrophes, entities and whitespace kinds.
CASES = [
    ("RT @Bob: Target's BIG sale!! https://t.co/Ab1", ["@bob:", "big", "sale", "https://t.co/ab1"]),
    ("Café naïve 😀 ok", ["caf", "nave", "ok"]),
    ("Joe's Joe’s don't it's", ["joe", "joes", "dont"]),
    ("'sup o'shea", ["up", "ohea"]),
    ("salt &amp; pepper &lt;3 &gt;", ["salt", "pepper", "lt", "3"]),
    ("#Deal (@amy) '@amy", ["deal", "amy", "@amy"]),
    ("httpd-conf e-mail a_b 3.50", ["httpd-conf", "e", "mail", "b", "3", "50"]),
    ("red car\tblue\x0bvan", ["redcar", "blue", "van"]),
    ("Kelvin", ["elvin"]),
    ("the of @the", ["@the"]),
    ("", []),
    (None, []),
]


def _frame(spark, texts):
    return spark.createDataFrame(pd.DataFrame({"i": range(len(texts)), "text": texts}).astype({"text": object}))


def test_token_cases(spark):
    df = _frame(spark, [t for t, _ in CASES])
    got = {r["i"]: r["t"] for r in df.select("i", tokens(F.col("text"), STOP).alias("t")).collect()}
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, text
        assert brute.tokens(text, set(STOP)) == expected


def test_fold_and_clean(spark):
    df = _frame(spark, ["Joe's Joe’s don't it's", "Café Kelvin", None, "  A\tB  "])
    rows = df.select("i", fold_text("text").alias("f"), clean_text("text").alias("c")).orderBy("i").collect()
    assert rows[0]["c"] == "joe joes dont it"
    assert rows[1]["f"] == "caf elvin"
    assert rows[2]["f"] is None and rows[2]["c"] is None
    assert rows[3]["f"] == "  a\tb  "


def test_tokens_match_brute_force_on_posts(spark, sf001):
    from postlens.plans import posts as P

    got = sorted((r["id_str"] or "", tuple(r["tokens"])) for r in P.tokenize_posts(spark, sf001).collect())
    stop = {r["word"] for r in P.load_stopwords(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/posts.parquet")
    exp = sorted((i or "", tuple(brute.tokens(t, stop))) for i, t in zip(pdf.id_str, pdf.text))
    assert got == exp


def test_load_stopwords_trims_and_adds(spark, sf001):
    from postlens.plans import posts as P

    words = {r["word"] for r in P.load_stopwords(spark, sf001).collect()}
    assert {"target", "gt", "rt", "amp"} <= words
    assert "" not in words
    assert all(w == w.strip(" \t\r\n") for w in words)


def test_single_pass_tokens_equal_chunked_rule(spark, data_dir):
    from postlens.functions.text import chunked_tokens

    odd = spark.read.parquet(f"{data_dir}/odd/posts.parquet").select("text")
    for stop in (STOP, []):
        assert odd.where(tokens("text", stop) != chunked_tokens("text", stop)).count() == 0


def test_protected_stopword_uses_chunk_rule(spark):
    # A custom stop list with a word that looks like a protected token.
    df = _frame(spark, ["@amy says hi x-@amy", "http go"])
    got = [r["t"] for r in df.orderBy("i").select(tokens(F.col("text"), ["@amy", "http"]).alias("t")).collect()]
    assert got == [["@amy", "says", "hi", "x", "amy"], ["http", "go"]]
