"""Suggested words for track rules, against a plain version and with planted synonyms."""

import math
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from postlens.operators.suggestions import suggest_words
from postlens.plans import posts as P


def words(text):
    return [w for w in re.split("[^a-z0-9']+", text.lower()) if w]


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_descriptions(texts):
    pairs = Counter()
    for own in map(words, set(texts)):
        for i, w in enumerate(own):
            pairs.update((w, f"{d:+} {own[i + d]}") for d in (-2, -1, 1, 2) if 0 <= i + d < len(own))
    uses, contexts = Counter(), Counter()
    for (w, c), n in pairs.items():
        uses[w] += n
        contexts[c] += n
    total = sum(n**0.75 for n in contexts.values() if n >= 5)
    out = defaultdict(dict)
    for (w, c), n in pairs.items():
        gain = math.log(n * total / (uses[w] * contexts[c] ** 0.75))
        if uses[w] >= 5 and contexts[c] >= 5 and gain > 0:
            out[w][c] = gain
    return {w: {c: g / math.sqrt(sum(x * x for x in own.values())) for c, g in own.items()} for w, own in out.items()}


def plain_suggestions(posts, rules):
    """Every suggestion with its likeness and the posts that it adds, from (id, text) and (rule_id, track, active)."""
    described = plain_descriptions([t for _, t in posts if t is not None])
    held = [(i, set(words(t))) for i, t in posts if t is not None]
    out = {}
    for rule, track, active in rules:
        alternatives = [words(a) for a in (track or "").split(",") if words(a)] if active else []
        best = {}
        for own in alternatives:
            for term in set(own) & described.keys():
                for other in described.keys() - set(words(track)):
                    alike = sum(g * described[other].get(c, 0) for c, g in described[term].items())
                    joined = len(own) > 1 and other == "".join(own)
                    spelled = joined or changes(other, term) <= len(term) // 5
                    if alike >= (0.05 if spelled else 0.3):
                        new = other if joined else " ".join(other if w == term else w for w in own)
                        best[other] = max(best.get(other, (0,)), (round(alike, 6), term, new))
        for other, (alike, _, new) in best.items():
            missed = {i for i, own in held if set(words(new)) <= own and not any(set(a) <= own for a in alternatives)}
            if missed - {None}:
                out[rule, other] = (pytest.approx(alike, abs=2e-6), new, len(missed - {None}))
    return out


def test_suggestions_equal_a_comparison_of_all_words(spark, any_root):
    posts, rules = (pd.read_parquet(f"{any_root}/{t}.parquet") for t in ("posts", "track_rules"))
    want = plain_suggestions(list(zip(posts.id_str, posts.text.where(posts.text.notna(), None), strict=True)), zip(rules.rule_id, rules.track, rules.active, strict=True))
    table = spark.read.parquet(f"{any_root}/posts.parquet").select("id_str", "text")
    got = suggest_words(table, spark.read.parquet(f"{any_root}/track_rules.parquet"), top=10_000).collect()
    assert len(got) == len(want)
    assert {(r.rule_id, r.suggestion): (r.similarity, r.alternative, r.missed_posts) for r in got} == want
    assert all(r["rank"] <= 10 for r in P.track_suggestions(spark, any_root).collect())


def test_planted_synonyms_and_spellings_are_found(spark):
    draw = random.Random(4)
    shoes, drinks = ["sneakers", "trainers", "sneekers"], ["coffee", "espresso"]
    rows = [(None, None), ("empty", ""), ("long", "filler " * 20_000)]
    for i in range(600):
        thing = draw.choice(shoes) if i % 2 else draw.choice(drinks)
        before, after = (["wearing", "running", "lacing"], ["outdoors", "uphill", "barefoot"]) if i % 2 else (["drinking", "brewing", "spilling"], ["hot", "black", "iced"])
        rows.append((str(i), f"{draw.choice(before)} {draw.choice(before)} {thing} {draw.choice(after)} {i}"))
    posts = spark.createDataFrame(rows, "id_str string, text string")
    rules = spark.createDataFrame([(1, "Sneakers", True), (2, "coffee,,unheard of", True), (3, "coffee", False), (4, None, True), (5, " , ", True)], "rule_id long, track string, active boolean")
    got = sorted(suggest_words(posts, rules).collect(), key=lambda r: (r.rule_id, r["rank"]))
    # Words that stand beside the planted ones share some neighbours too, but rank below.
    assert {(r.suggestion, r.kind, r.instead_of) for r in got if r.rule_id == 1 and r["rank"] <= 2} == {("trainers", "synonym", "sneakers"), ("sneekers", "spelling", "sneakers")}
    assert [(r.suggestion, r.kind, r.instead_of) for r in got if r.rule_id == 2][0] == ("espresso", "synonym", "coffee")
    assert {r.rule_id for r in got} == {1, 2}
    assert suggest_words(posts.limit(0), rules).count() == suggest_words(posts, rules.limit(0)).count() == 0
