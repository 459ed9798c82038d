"""Rule and word lists of any length, joined instead of held by each task."""

import random

import pandas as pd

from postlens.operators import pruning, tracking
from postlens.plans import posts as P
from tests import brute

RULES = "rule_id long, track string, active boolean"


def test_many_rules_match_as_when_tried_one_by_one(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    rules = [(i, ", ".join(" ".join(draw.choices(words, k=draw.randint(0, 3))) for _ in range(draw.randint(1, 4))), i % 9 != 0) for i in range(300)]
    rules += [(1000, None, True), (1001, "", True), (1002, " , ,,", True), (1003, "W1 w1,w1", True), (1004, "w1", None)]
    posts = [(str(i), " ".join(draw.choices(words, k=draw.randint(0, 12))).title()) for i in range(80)] + [("x", None), ("y", "w1"), ("y", "w1")]
    table = spark.createDataFrame(posts, "id_str string, text string")
    want = []
    for rule, track, active in rules:
        alternatives = [set(a.lower().split()) for a in (track or "").split(",") if a.split()] if active else []
        want += [(rule, i) for i, text in posts if text is not None and any(a <= set(text.lower().split()) for a in alternatives)]
    for sample in (None, table):
        index = tracking.active_rules(spark.createDataFrame(rules, RULES), sample)
        assert sorted(tuple(r) for r in tracking.track_phrases(table, index).collect()) == sorted(want)


def test_two_hundred_thousand_rules(spark):
    rules = spark.range(200_000).selectExpr("id as rule_id", "concat('the word', id, ', mill river', id) as track", "true as active")
    posts = spark.createDataFrame([("1", "The word7 and word199999"), ("2", "river5 at the mill"), ("3", "the mill")], "id_str string, text string")
    found = tracking.track_phrases(posts, tracking.active_rules(rules, posts))
    assert {tuple(r) for r in found.collect()} == {(7, "1"), (199_999, "1"), (5, "2")}


def test_pruned_documents(spark, any_root):
    docs = pd.read_parquet(f"{any_root}/documents.parquet")
    whole = [brute.tokens(t, set()) for t in docs.text]
    seen = pd.Series([w for own in whole for w in set(own)]).value_counts()
    stop = {r.word for r in P.load_stopwords(spark, any_root).collect()} | set(seen[seen == 1].index)
    got = {r.doc_id: r.tokens for r in P.remove_stopwords(spark, any_root).collect()}
    assert got == {i: brute.tokens(t, stop) for i, t in zip(docs.doc_id.tolist(), docs.text, strict=True)}


def test_lists_beyond_what_a_setting_may_hold(spark):
    listed = spark.range(150_000).selectExpr("concat('w', id) as word").unionByName(spark.createDataFrame([("http",), ("@ann",), ("§@ann",)], "word string"))
    rows = [(1, "w5 the W7, mill w149999"), (1, "w5"), (2, "(http x) @ann http w3"), (3, None), (4, "§ w1-river's")]
    table = spark.createDataFrame(rows, "id int, text string")
    got = sorted((r.id, r.tokens) for r in pruning.remove_words(table, listed, keep=("id",)).collect())
    assert got == [(1, []), (1, ["the", "mill"]), (2, ["x", "@ann", "http"]), (3, []), (4, ["river"])]
