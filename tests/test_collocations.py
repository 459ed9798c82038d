"""Pairs, statistics, ranking and tagging against plain-Python versions."""

import pandas as pd
import pytest

from postlens.operators import collocations as C
from postlens.operators import tagging
from postlens.plans import posts as P
from tests import brute
from tests.test_text import STOP

# Worked collocation cases, made up for the test: statistics come from
# posts 1-6, tags are checked for all of them.
POSTS = [
    (1, "black friday sale"),
    (2, "black friday sale"),
    (3, "black friday mega sale"),
    (4, "Black the Friday sale"),
    (5, "black big friday"),
    (6, None),
    (7, "jetblack friday deals"),
    (8, "friday then black friday sale now"),
    (9, "black friday, sale now"),
    (10, "friday came and one two three four five sale items"),
    (11, "black friday"),
]
EXPECTED_TAGS = {1: "black friday", 2: "black friday", 3: "black friday", 4: "black friday", 7: "black friday",
                 8: "black sale", 9: "black sale", 10: "friday sale"}


def _posts(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["id", "text"]).astype({"text": object}))


def test_worked_statistics_and_tags(spark):
    stats_src = _posts(spark, POSTS[:6])
    top = C.top_collocations(stats_src, STOP).collect()
    assert [(r["rank"], r["phrases"], r["count"]) for r in top] == [
        (1, "black friday", 5), (2, "black sale", 4), (3, "friday sale", 4)]
    assert top[0]["mean"] == pytest.approx(1.2) and top[0]["sd"] == pytest.approx(0.4)
    assert top[1]["sd"] == pytest.approx(0.433013, abs=1e-6) and top[2]["cov"] == pytest.approx(0.346410, abs=1e-6)
    ranked = [(r["rank"], r["phrases"]) for r in top]
    tagged = tagging.tag_posts(_posts(spark, POSTS), ranked, keep=("id",)).collect()
    assert {r["id"]: r["phrases"] for r in tagged} == EXPECTED_TAGS


def test_pair_volume_property(spark):
    df = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i))) for i in range(0, 9)], "id long, text string")
    pairs = C.skip_pairs(C.tokenize_posts(df, [], keep=("id",)), keep=("id",))
    counts = {r["id"]: r["count"] for r in pairs.groupBy("id").count().collect()}
    for n in range(2, 9):
        assert counts[n] == (4 * n - 10 if n >= 4 else n * (n - 1) // 2)
    signed = C.skip_pairs(C.tokenize_posts(df, [], keep=("id",)), keep=("id",), signed=True)
    assert signed.count() == 2 * pairs.count()


def test_exact_ties_order_by_count_then_phrase(spark):
    # Two pairs with variance 1/4 each (n=2 and n=4) and one with 3/16: exact
    # ordering, then count descending, then phrase.
    df = spark.createDataFrame(
        [("a", "b", 1), ("a", "b", 2), ("c", "d", 1), ("c", "d", 1), ("c", "d", 2), ("c", "d", 2),
         ("e", "f", 1), ("e", "f", 1), ("e", "f", 1), ("e", "f", 2)],
        "w1 string, w2 string, distance int",
    )
    ranked = C.steadiest(C.with_stats(C.pair_moments(df))).collect()
    assert [r["phrases"] for r in ranked] == ["e f", "c d", "a b"]


def test_top_collocations_match_brute_force(spark, any_root):
    got = [(r["rank"], r["phrases"], r["count"]) for r in P.top_collocations(spark, any_root).collect()]
    stop = {r["word"] for r in P.load_stopwords(spark, any_root).collect()}
    texts = list(pd.read_parquet(f"{any_root}/posts.parquet").text)
    exp = [(r, p, n) for r, p, _, _, n in brute.top(texts, stop)]
    assert got == exp


def test_signed_collocations_match_brute_force(spark, sf001):
    got = [(r["rank"], r["phrases"], r["count"]) for r in P.signed_collocations(spark, sf001).collect()]
    stop = {r["word"] for r in P.load_stopwords(spark, sf001).collect()}
    texts = list(pd.read_parquet(f"{sf001}/posts.parquet").text)
    exp = [(r, p, n) for r, p, _, _, n in brute.top(texts, stop, signed=True)]
    assert got == exp


def test_pair_stats_match_brute_force(spark, any_root):
    got = {r["phrases"]: (r["count"], r["mean"], r["sd"]) for r in P.pair_stats(spark, any_root).collect()}
    stop = {r["word"] for r in P.load_stopwords(spark, any_root).collect()}
    exp = brute.stats(list(pd.read_parquet(f"{any_root}/posts.parquet").text), stop)
    assert set(got) == set(exp)
    for ph, (n, mean, var) in exp.items():
        assert got[ph][0] == n
        assert got[ph][1] == pytest.approx(float(mean))
        assert got[ph][2] == pytest.approx(float(var) ** 0.5, abs=1e-12)


def test_tags_and_highlights_match_brute_force(spark, any_root):
    pdf = pd.read_parquet(f"{any_root}/posts.parquet")
    top = P.top_collocations(spark, any_root).collect()
    ranked = [(r["rank"], r["phrases"]) for r in top]
    exp = sorted(brute.tag(list(pdf.text), ranked))
    got = sorted((r["phrases"], r["rank"], r["text"]) for r in P.tag_posts(spark, any_root).collect())
    assert got == exp
    hl = {r["phrases"]: r for r in P.review_highlights(spark, any_root).collect()}
    per = {}
    for ph, rank, _ in exp:
        per[ph] = per.get(ph, 0) + 1
    assert {p: r["n_posts"] for p, r in hl.items()} == per
    sample = {}
    for ident, text in zip(pdf.id, pdf.text):
        tags = brute.tag([text], ranked)
        if tags and (tags[0][0] not in sample or int(ident) < sample[tags[0][0]][0]):
            sample[tags[0][0]] = (int(ident), tags[0][2])
    assert {p: r["text"] for p, r in hl.items()} == {p: t for p, (_, t) in sample.items()}
    top10 = P.top_highlights(spark, any_root).collect()
    assert [r["rank"] for r in top10] == sorted(r["rank"] for r in hl.values())[:10]


def test_grouped_top_k_matches_brute_force(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/posts.parquet")
    stop = {r["word"] for r in P.load_stopwords(spark, sf001).collect()}
    got = {}
    for r in P.collocations_by_lang(spark, sf001).collect():
        got.setdefault(r["lang"], []).append((r["rank"], r["phrases"]))
    for lang, grp in pdf.groupby(pdf.lang.fillna("<null>")):
        key = None if lang == "<null>" else lang
        exp = [(r, p) for r, p, *_ in brute.top(list(grp.text), stop)]
        assert sorted(got.get(key, [])) == exp


def test_exact_key_orders_large_and_small_counts(spark):
    from fractions import Fraction
    import random

    # Made-up moments: small counts (long path), counts past 46341 (decimal
    # path), exact ties across both, and near-equal variances.
    rng = random.Random(7)
    rows = []
    for i in range(300):
        n = rng.choice([2, 3, 7, 1000, 46340, 46341, 50000, 10**6, 10**9])
        k = rng.randint(1, n - 1)
        rows.append((f"p{i}", n, k))
    rows += [("tie_small", 2, 1), ("tie_large", 200000, 100000), ("near_a", 10**9, 1), ("near_b", 10**9 - 1, 1)]
    data = []
    for name, n, k in rows:
        # k observations at distance 2, the rest at distance 1.
        data.append(("a", name, n, n + k, n + 3 * k, 1, 2))
    df = spark.createDataFrame(data, "w1 string, w2 string, count bigint, sum_d bigint, sum_d2 bigint, min_d bigint, max_d bigint")
    got = [r["phrases"] for r in C.steadiest(C.with_stats(df), k=len(rows)).collect()]
    def var(n, k):
        return Fraction(n * (n + 3 * k) - (n + k) ** 2, n * n)
    exp = [f"a {name}" for name, n, k in sorted(rows, key=lambda r: (var(r[1], r[2]), -r[1], f"a {r[0]}"))]
    assert got == exp
