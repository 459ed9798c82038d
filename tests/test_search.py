"""Search and repeated wordings, against plain versions of their rules."""

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from postlens.operators import search, wordings
from postlens.plans import posts as P
from tests import brute


def words(text):
    return [w for w in re.split("[^a-z0-9']+", text.lower()) if w]


def plain_search(posts, rules):
    """The ten best texts per rule from (id, text) and (rule_id, track, active)."""
    ids = defaultdict(set)
    for i, text in posts:
        if text is not None and words(text):
            ids[text].add(i)
    docs = {t: Counter(words(t)) for t in ids}
    seen = Counter(w for own in docs.values() for w in own)
    mean = sum(c.total() for c in docs.values()) / max(len(docs), 1)
    out = {}
    for rule, track, active in rules:
        alternatives = [set(words(a)) for a in (track or "").split(",") if words(a)] if active else []
        scored = []
        for text, own in docs.items():
            if any(a <= own.keys() for a in alternatives):
                score = 0.0
                for w in sorted(set().union(*alternatives) & own.keys()):
                    idf = math.log(1 + (len(docs) - seen[w] + 0.5) / (seen[w] + 0.5))
                    score += idf * 2.2 * own[w] / (own[w] + 0.3 + 0.9 * own.total() / mean)
                scored.append((-round(score, 9), text, len(ids[text] - {None})))
        for rank, (score, text, n) in enumerate(sorted(scored)[:10], 1):
            out[rule, rank] = (text, pytest.approx(-score, abs=1e-8), n)
    return out


def as_found(rows):
    return {(r.rule_id, r["rank"]): (r.text, r.score, r.posts) for r in rows}


def test_search_equals_scoring_every_text(spark, any_root):
    posts, rules = (pd.read_parquet(f"{any_root}/{t}.parquet") for t in ("posts", "track_rules"))
    rows = P.search_posts(spark, any_root).collect()
    want = plain_search(zip(posts.id_str, posts.text.where(posts.text.notna(), None), strict=True), zip(rules.rule_id, rules.track, rules.active, strict=True))
    assert len(rows) == len(want)
    assert as_found(rows) == want


def test_search_of_odd_texts(spark, tmp_path):
    posts = [("1", "The mill"), ("1", "The mill"), ("2", "The mill"), (None, "mill the"), ("3", None), ("4", " -- "), ("5", "river mill " * 500), ("6", "the river")]
    rules = [(1, "MILL the,, river", True), (2, "nothing here", True), (3, "mill", False), (4, "", True), (5, None, True), (6, "mill,mill river", True)]
    table = spark.createDataFrame(posts, "id_str string, text string")
    ruled = spark.createDataFrame(rules, "rule_id long, track string, active boolean")
    for i, docs in enumerate((table, table.limit(0))):
        search.write_index(docs, str(tmp_path / str(i)))
        got = search.search(spark, str(tmp_path / str(i)), ruled).collect()
        assert as_found(got) == plain_search(posts if i == 0 else [], rules)


def plain_wordings(rows, least):
    """Wordings from (id, tokens), each run tried against every longer one."""
    held = defaultdict(set)
    for i, toks in rows:
        for a in range(len(toks)):
            for b in range(a + 3, len(toks) + 1):
                held[tuple(toks[a:b])].add(i)
    often = {run: len(ids - {None}) for run, ids in held.items() if len(ids - {None}) >= least}
    inside = lambda run, other: any(other[k : k + len(run)] == run for k in range(len(other) - len(run) + 1))
    return {(" ".join(r), len(r), n) for r, n in often.items() if not any(len(o) > len(r) and n == m and inside(r, o) for o, m in often.items())}


@pytest.mark.parametrize("least", [2, 10])
def test_wordings_equal_a_comparison_of_all_runs(spark, any_root, least):
    posts = pd.read_parquet(f"{any_root}/posts.parquet")
    stop = {r.word for r in P.load_stopwords(spark, any_root).collect()}
    rows = [(i, brute.tokens(t if isinstance(t, str) else None, stop)) for i, t in zip(posts.id_str, posts.text, strict=True)]
    got = [tuple(r) for r in P.repeated_wordings(spark, any_root, least).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_wordings(rows, least)


def test_wordings_of_odd_posts(spark):
    rows = [("1", list("abcde")), ("1", list("abcde")), ("1", list("xabcd")), ("2", list("abcdabcd")), ("3", list("bcd")), (None, list("bcd")), ("4", []), ("5", list("ab"))]
    table = spark.createDataFrame(rows, "id_str string, tokens array<string>")
    assert {tuple(r) for r in wordings.repeated_wordings(table, 2).collect()} == plain_wordings(rows, 2) == {("a b c d", 4, 2), ("b c d", 3, 3)}
    assert wordings.repeated_wordings(table.limit(0), 1).count() == 0


def test_runs_of_tokens_are_shuffled_only_to_be_counted(spark, monkeypatch):
    plans = []
    write = wordings.written
    monkeypatch.setattr(wordings, "written", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, name))
    # Two texts of a post stand side by side, but no wording reaches from one into the other.
    table = spark.createDataFrame([(i, text.split()) for i in "xyz" for text in ("a b c", "d e f g")], "id_str string, tokens array<string>")
    assert {tuple(r) for r in wordings.repeated_wordings(table, 3).collect()} == {("a b c", 3, 3), ("d e f g", 4, 3)}
    shuffled = [line for line in plans[1].splitlines() if "Exchange hashpartitioning" in line]
    assert "Window" not in plans[1]
    assert [line for line in shuffled if "run#" in line and "row#" in line] == []
    assert len([line for line in shuffled if "run#" in line]) == 1
