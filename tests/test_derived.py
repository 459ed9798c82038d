"""Queries built from other queries, against plain-Python compositions."""

import datetime as dt
import json
import re
from collections import Counter

import pandas as pd
from postlens.plans import posts as P
from postlens.plans import streams as S
from tests import brute

UTC = dt.timezone.utc


def _words(text):
    return {w for w in re.split(r"[^a-z0-9']+", text.lower()) if w}


def _stop(spark, root):
    return {r["word"] for r in P.load_stopwords(spark, root).collect()}


def test_collocations_by_day(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/posts.parquet")
    stop = _stop(spark, sf001)
    by_day = {}
    for t, ms in zip(pdf.text, pdf.timestamp_ms):
        s = brute.epoch_seconds(ms)
        if s is not None:
            by_day.setdefault(dt.date(1970, 1, 1) + dt.timedelta(days=s // 86400), []).append(t)
    got = {}
    for r in P.collocations_by_day(spark, sf001).collect():
        got.setdefault(r["day"], []).append((r["rank"], r["phrases"], r["count"]))
    exp = {d: [(k, p, n) for k, p, _, _, n in brute.top(ts, stop)] for d, ts in by_day.items()}
    exp = {d: v for d, v in exp.items() if v}
    assert {d: sorted(v) for d, v in got.items()} == exp


def test_tracked_collocations(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/posts.parquet")
    texts = [t for t in pdf.text if t is not None and "target" in _words(t)]
    exp = [(k, p, n) for k, p, _, _, n in brute.top(texts, _stop(spark, sf001))]
    got = [(r["rank"], r["phrases"], r["count"]) for r in P.tracked_collocations(spark, sf001).collect()]
    assert got == exp


def test_phrase_mentions_per_minute(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/posts.parquet")
    ranked = [(r["rank"], r["phrases"]) for r in P.top_collocations(spark, sf001).collect()]
    exp = Counter()
    for t, ms in zip(pdf.text, pdf.timestamp_ms):
        s = brute.epoch_seconds(ms)
        tags = brute.tag([t], ranked)
        if s is not None and tags:
            exp[(tags[0][0], s - s % 60)] += 1
    got = {(r["phrases"], int(r["start"].replace(tzinfo=UTC).timestamp())): r["count"]
           for r in P.phrase_mentions_per_minute(spark, sf001).collect()}
    assert got == dict(exp)


def _feed_posts(root):
    f = pd.read_parquet(f"{root}/feed_messages.parquet")
    out = []
    for part, off, v in zip(f.partition, f.offset, f.value):
        obj = None
        if v is not None:
            try:
                obj = json.loads(v.decode("utf-8", "replace"))
            except ValueError:
                obj = None
        obj = obj if isinstance(obj, dict) else {}
        g = lambda k: obj.get(k) if isinstance(obj.get(k), str) else None
        out.append((part, off, g("id_str"), g("text"), g("timestamp_ms")))
    return out


def test_streaming_tags_use_archive_phrases(spark, sf001):
    from postlens.plans import jobs as J

    ranked = [(r["rank"], r["phrases"]) for r in J.rank_archive(spark, sf001)]
    feed = _feed_posts(sf001)
    exp = {(p, o): brute.tag([t], ranked)[0][:2] for p, o, _, t, _ in feed if t is not None and brute.tag([t], ranked)}
    got = {(r["partition"], r["offset"]): (r["phrases"], r["rank"]) for r in S.streaming_tag_posts(spark, sf001).collect()}
    assert got == exp
