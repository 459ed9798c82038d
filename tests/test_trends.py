"""Trending hashtags of the feed, against a plain count; a restart counts nothing twice."""

import datetime as dt
import json
from collections import defaultdict

import pandas as pd

from postlens.plans import streams as S
from postlens.sources.feed import FEED_SCHEMA, file_stream
from postlens.streaming import sinks, trends
from tests import brute


def plain(values):
    """Top ten of each window from record values (bytes or None)."""
    carried = defaultdict(set)
    for v in values:
        try:
            post = json.loads(v.decode("utf-8", "replace")) if v is not None else None
        except ValueError:
            continue
        if not isinstance(post, dict) or not isinstance(post.get("id_str"), str):
            continue
        ms = post.get("timestamp_ms")
        seconds = brute.epoch_seconds(ms) if isinstance(ms, str) else None
        if seconds is None:
            continue
        entities = post.get("entities")
        found = entities.get("hashtags") if isinstance(entities, dict) else None
        for tag in found if isinstance(found, list) else []:
            text = tag.get("text") if isinstance(tag, dict) else None
            if isinstance(text, str) and text:
                for k in range(4):
                    carried[(seconds // 900 - k) * 900, text.lower()].add(post["id_str"])
    windows = defaultdict(list)
    for (start, tag), ids in carried.items():
        windows[start].append((-len(ids), tag))
    at = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    return {(at(s), at(s + 3600), i, tag, -n) for s, tags in windows.items() for i, (n, tag) in enumerate(sorted(tags)[:10], 1)}


def test_equals_a_plain_count(spark, any_root):
    got = [tuple(r) for r in S.trending_hashtags(spark, any_root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(pd.read_parquet(f"{any_root}/feed_messages.parquet").value)


def record(i, post):
    return (None, json.dumps(post).encode(), "postfeed", 0, i, dt.datetime(2026, 11, 1), 0)


def test_a_restart_counts_nothing_twice(spark, tmp_path):
    # Made-up records: one sent again, one late, odd entities.
    post = lambda i, ms, *tags: {"id_str": i, "timestamp_ms": str(ms), "entities": {"hashtags": [{"text": t} for t in tags]}}
    first = [post("1", 4_000_000, "Deal", "deal", ""), post("2", 4_000_000, "deal", "É"), {"id_str": "3", "timestamp_ms": "5", "entities": {"hashtags": ["x", {"text": 7}, None]}}]
    second = [post("1", 4_000_000, "DEAL"), post("4", 9_000_000, "late"), post("5", 1_000, "deal"), {"id_str": "6", "timestamp_ms": "5", "entities": "text"}]
    feed = str(tmp_path / "feed")
    for i, posts in enumerate((first, second, [])):
        rows = [record(10 * i + k, p) for k, p in enumerate(posts)]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        tagged = trends.tagged_windows(file_stream(spark, feed, FEED_SCHEMA))
        sinks.run_to_end(sinks.start_batches(tagged, trends.add_counts(str(tmp_path / "counts")), str(tmp_path / "checkpoint"), trigger=S.AVAILABLE_NOW))
    got = {tuple(r) for r in trends.ranking(spark, str(tmp_path / "counts")).collect()}
    assert got == plain([json.dumps(p).encode() for p in first + second])
