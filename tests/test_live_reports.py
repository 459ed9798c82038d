"""Surges and answer times of the feed, against plain versions; a restart repeats nothing."""

import datetime as dt
import json
import re
from collections import defaultdict

import pandas as pd

from postlens.plans import streams as S
from postlens.sources.feed import FEED_SCHEMA
from tests import brute

at = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
text_of = lambda post, key: post.get(key) if isinstance(post.get(key), str) else None


def timed(records):
    """(partition, offset, post, seconds) of records with an id and a usable time."""
    for partition, offset, value in records:
        try:
            post = json.loads(value.decode("utf-8", "replace")) if value is not None else None
        except ValueError:
            continue
        if isinstance(post, dict) and text_of(post, "id_str") is not None and brute.epoch_seconds(text_of(post, "timestamp_ms")) is not None:
            yield partition, offset, post, brute.epoch_seconds(text_of(post, "timestamp_ms"))


def plain_surges(records, rules):
    rows = list(timed(records))
    hours = {s // 3600 for *_, s in rows}
    split = lambda t: {w for w in re.split("[^a-z0-9']+", t.lower()) if w}
    out = set()
    for rule, track, active in rules:
        alternatives = [split(a) for a in (track or "").split(",") if split(a)] if active else []
        ids = defaultdict(set)
        for _, _, post, s in rows:
            if any(a <= split(text_of(post, "text") or "") for a in alternatives):
                ids[s // 3600].add(post["id_str"])
        n = defaultdict(int, {h: len(own) for h, own in ids.items()})
        high = [h for h in sorted(ids) if n[h] >= 10 and n[h] * 24 > 3 * sum(n.get(h - k, 0) for k in range(1, 25)) and any(h - k in hours for k in range(25, 49))]
        for h in high:
            if h - 1 not in high:
                end = next(e for e in range(h, h + 10**6) if e not in high)
                own = [n[k] for k in range(h, end)]
                out.add((rule, at(h * 3600), at(end * 3600), sum(own), max(own)))
    return out


def plain_answers(records):
    first = {}
    for _, _, post, s in sorted(timed(records), key=lambda r: r[:2]):
        user = post.get("user")
        account = text_of(user, "id_str") if isinstance(user, dict) else None
        first.setdefault(post["id_str"], (s, account, text_of(post, "in_reply_to_status_id_str")))
    replies = defaultdict(list)
    for i, (s, account, answered) in first.items():
        replies[answered].append((s, i, account))
    out = set()
    for i, (s, account, _) in first.items():
        fits = [(t, j) for t, j, by in replies.get(i, ()) if None not in (by, account) and by != account and 0 <= t - s <= 86400]
        if fits:
            out.add((i, at(s), min(fits)[1], at(min(fits)[0]), min(fits)[0] - s))
        elif s + 86400 < max(t for t, *_ in first.values()):
            out.add((i, at(s), None, None, None))
    return out


def unique(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_reports_equal_plain_versions(spark, any_root):
    feed, rules = (pd.read_parquet(f"{any_root}/{t}.parquet") for t in ("feed_messages", "track_rules"))
    records = list(zip(feed.partition, feed.offset, feed.value, strict=True))
    surges = unique(S.mention_surges(spark, any_root))
    assert surges and surges == plain_surges(records, zip(rules.rule_id, rules.track, rules.active, strict=True))
    assert unique(S.answer_times(spark, any_root)) == plain_answers(records)


def test_a_restart_repeats_nothing(spark, tmp_path):
    # Made-up posts: a quiet start, a surge with records sent again and late ones, answers before their posts.
    day = 86400
    post = lambda i, s, text, by="a", to=None: {"id_str": str(i), "timestamp_ms": str(s * 1000), "text": text, "user": {"id_str": by}, "in_reply_to_status_id_str": to}
    burst = [post(100 + i, 3 * day + 60 * i, "Mill!", f"u{i}", "1" if i % 2 else "500") for i in range(90)]
    parts = [[post(1, 2 * day + 5000, "a river"), post(2, day, "mill"), *burst[:50]], [*burst[30:], post(500, 3 * day, "mill", "u0"), post(3, 9 * day, None), {"id_str": "4"}]]
    rules = [(1, "mill", True), (2, "river", True), (None, "mill", False)]
    spark.createDataFrame(rules, "rule_id long, track string, active boolean").write.parquet(str(tmp_path / "track_rules.parquet"))
    records = []
    for k, posts in enumerate((*parts, [])):
        own = [(0, 1000 * k + i, json.dumps(p).encode()) for i, p in enumerate(posts)]
        records += own
        rows = [(None, v, "postfeed", p, o, dt.datetime(2026, 11, 1), 0) for p, o, v in own]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_messages.parquet"))
        surges = unique(S.mention_surges(spark, str(tmp_path), str(tmp_path / "surges")))
        answers = unique(S.answer_times(spark, str(tmp_path), str(tmp_path / "answers")))
        assert surges == plain_surges(records, rules)
        assert answers == plain_answers(records)
    assert surges and any(a[2] for a in answers)
