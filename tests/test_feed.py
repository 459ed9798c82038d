"""Feed decoding, event times, tracking, quarantine and minute counts
against plain-Python versions of the same rules."""

import datetime as dt
import json
import re
from collections import Counter

import pandas as pd
import pytest
from postlens.plans import posts as P
from tests import brute

UTC = dt.timezone.utc


def _decode(value):
    """(text of value or None, parsed object or None)."""
    if value is None:
        return None, None
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return text, None
    return text, obj if isinstance(obj, dict) else None


def _s(obj, key):
    v = obj.get(key) if obj else None
    return v if isinstance(v, str) else None


@pytest.fixture(scope="module")
def feed_pdf(sf001):
    return pd.read_parquet(f"{sf001}/feed_messages.parquet")


def test_event_time(spark, any_root):
    pdf = pd.read_parquet(f"{any_root}/posts.parquet")
    got = Counter((r["id_str"], r["event_time"], r["local_time"]) for r in P.event_time(spark, any_root).collect())
    exp = Counter()
    for i, t in zip(pdf.id_str, pdf.timestamp_ms):
        s = brute.epoch_seconds(t)
        et = None if s is None else dt.datetime.fromtimestamp(s, UTC).replace(tzinfo=None)
        lt = None if et is None else et - dt.timedelta(hours=7)
        exp[(i, et, lt)] += 1
    assert got == exp


def _minute(s):
    return s - s % 60


def _words(text):
    return {w for w in re.split(r"[^a-z0-9']+", text.lower()) if w}


def test_track_keyword_and_rules(spark, any_root):
    pdf = pd.read_parquet(f"{any_root}/posts.parquet")
    got = Counter(r["id_str"] for r in P.track_keyword(spark, any_root).collect())
    exp = Counter(i for i, t in zip(pdf.id_str, pdf.text) if t is not None and "target" in _words(t))
    assert got == exp
    rules = pd.read_parquet(f"{any_root}/track_rules.parquet")
    parsed = []
    for rid, track, active in zip(rules.rule_id, rules.track, rules.active):
        if active:
            alts = [_words(a) for a in track.split(",")]
            parsed.append((rid, [a for a in alts if a]))
    exp_pairs = Counter()
    for i, t in zip(pdf.id_str, pdf.text):
        if t is None:
            continue
        w = _words(t)
        for rid, alts in parsed:
            if any(a <= w for a in alts):
                exp_pairs[(rid, i)] += 1
    got_pairs = Counter((r["rule_id"], r["id_str"]) for r in P.track_phrases(spark, any_root).collect())
    assert got_pairs == exp_pairs


def test_keyed_messages(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/posts.parquet")
    got = Counter((r["key"], r["value"]) for r in P.keyed_messages(spark, sf001).collect())
    exp = Counter((u["id_str"] if u is not None else None, i) for u, i in zip(pdf.user, pdf.id_str))
    assert got == exp
