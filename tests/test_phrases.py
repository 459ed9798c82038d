"""Phrases by frequency, author and peak hour, and lost feed records, against plain Python."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from postlens.plans import posts
from tests import brute


def stop_words(spark, root):
    return {r["word"] for r in posts.load_stopwords(spark, root).collect()}


def test_frequent_pairs_keep_those_at_one_distance(spark, any_root):
    texts = pd.read_parquet(f"{any_root}/posts.parquet").text
    stats = brute.stats(texts, stop_words(spark, any_root))
    expected = sorted((var, -n, phrase) for phrase, (n, _, var) in stats.items() if n >= 10)[:25]
    got = posts.collocations_min_count(spark, any_root).orderBy("rank").collect()
    assert [(r["rank"], -r["count"], r["phrases"]) for r in got] == [(i, n, p) for i, (_, n, p) in enumerate(expected, 1)]


def test_author_shares(spark, any_root):
    table = pd.read_parquet(f"{any_root}/posts.parquet")
    stop = stop_words(spark, any_root)
    expected, totals = Counter(), Counter()
    for user, text in zip(table.user, table.text, strict=True):
        for w1, w2, _ in brute.pairs(brute.tokens(text, stop)):
            expected[user and user["id_str"], f"{w1} {w2}"] += 1
            totals[f"{w1} {w2}"] += 1
    got = posts.pair_stats_by_author(spark, any_root).toPandas()
    assert len(got) == len(expected)
    for user, phrase, n, share in zip(got.user_id_str, got.phrases, got["count"], got.share, strict=True):
        assert n == expected[user, phrase]
        assert share == n / totals[phrase]


def test_peak_phrases(spark, any_root):
    table = pd.read_parquet(f"{any_root}/posts.parquet")
    stop = stop_words(spark, any_root)
    hours = defaultdict(list)
    for ms, text in zip(table.timestamp_ms, table.text, strict=True):
        if (seconds := brute.epoch_seconds(ms)) is not None:
            hours[seconds // 3600].append({f"{a} {b}" for a, b, _ in brute.pairs(brute.tokens(text, stop))})
    everywhere = Counter(p for own in hours.values() for phrases in own for p in phrases)
    rows = sum(map(len, hours.values()))
    expected = {}
    for day in {h // 24 for h in hours}:
        hour = min((h for h in hours if h // 24 == day), key=lambda h: (-len(hours[h]), h))
        n, scored = len(hours[hour]), []
        m = rows - n
        for phrase, a in Counter(p for phrases in hours[hour] for p in phrases).items():
            b = everywhere[phrase] - a
            if a * m > b * n:
                p = (a + b) / rows
                score = 2 * (a * math.log(a / (n * p)) + (b * math.log(b / (m * p)) if b else 0))
                scored.append((-score, phrase, a, b))
        for rank, (score, phrase, a, b) in enumerate(sorted(scored)[:10], 1):
            expected[day, rank] = (phrase, hour * 3600, n, a, b, pytest.approx(-score))
    got = posts.spike_phrases(spark, any_root).selectExpr("unix_date(day) AS d", "unix_seconds(peak_start) AS s", "*").collect()
    assert {(r["d"], r["rank"]): (r["phrases"], r["s"], r["peak_posts"], r["phrase_posts"], r["other_posts"], r["score"]) for r in got} == expected
