"""Streaming jobs that read a table as one stream, checked against the
batch operators over the same table."""

from collections import Counter

import pandas as pd
from postlens.plans import streams as S
from postlens.sources.feed import FEED_SCHEMA


def test_landing_lines_round_trip(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/feed_messages.parquet")
    exp = Counter(v.decode("utf-8", "replace") for v in pdf.value if v is not None)
    got = Counter(r["line"] for r in S.archive_landing_stream(spark, sf001).collect())
    assert got == exp


def test_ingest_round_trip(spark, sf001):
    from pyspark.sql import functions as F

    from postlens.operators.tracking import track_keyword

    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    out = S.feed_ingest_stream(spark, sf001)
    assert out.where("partition <> 0").count() == 0
    back = out.select(F.from_json("value", posts.schema).alias("p")).select("p.*")
    as_json = lambda df: Counter(r[0] for r in df.select(F.to_json(F.struct(*posts.columns))).collect())
    assert as_json(back) == as_json(track_keyword(posts))


def test_running_pair_stats_final_emission(spark, sf001):
    from postlens.operators import collocations as C
    from postlens.sources.feed import decode_posts
    from postlens.sources.stopwords import default_stopwords

    stop = default_stopwords(spark.read.parquet(f"{sf001}/stopword_lines.parquet"))
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{sf001}/feed_messages.parquet")
    pairs = C.skip_pairs(C.tokenize_posts(decode_posts(feed), stop, keep=()), keep=())
    exp = {r["phrases"]: (r["count"], r["mean"]) for r in C.pair_stats(pairs).collect()}
    got = {r["phrases"]: (r["count"], r["mean"]) for r in S.streaming_pair_stats(spark, sf001).collect()}
    assert got == exp
