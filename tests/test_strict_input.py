"""Input that must not pass for a post, late times, and tables stored as folders."""

import os

import pytest
from pyspark.sql import functions as F

from postlens.functions.time import epoch_seconds
from postlens.operators.collocations import top_collocations
from postlens.plans import streams
from postlens.sources.feed import decode_posts

# Made-up records: each is text that is not one JSON object.
NOT_ONE_OBJECT = ['{"id_str":"1"}xyz', '{"id_str":"1"} {"id_str":"2"}', '{"id_str":"1"},{"id_str":"2"}', "{'id_str':'1'}", "[1]", "7", '{"id_str":']


def test_times_far_ahead_are_kept(spark):
    times = spark.createDataFrame([("1793500219231000",), ("12\u2028",), ("9" * 19,)], "ms string")
    assert [r[0] for r in times.select(epoch_seconds(F.col("ms"))).collect()] == [1793500219231, None, None]


@pytest.mark.parametrize("query", [streams.stream_source, streams.archive_landing_stream, streams.feed_decode_stream])
def test_a_table_may_be_a_folder(spark, sf0001, tmp_path, query):
    feed = spark.read.parquet(os.path.join(sf0001, "feed_messages.parquet"))
    feed.repartition(3).write.parquet(str(tmp_path / "feed_messages.parquet"))
    one, many = query(spark, sf0001), query(spark, str(tmp_path))
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).count() == 0


def test_ranking_starts_no_job_before_an_action(spark, sf0001):
    from postlens.sources.tables import read_spread

    context = spark.sparkContext
    context.setJobGroup("building", "building the ranking")
    try:
        top_collocations(read_spread(spark, sf0001, "posts").select("text"), ["the"])
        assert not [i for i in context.statusTracker().getJobIdsForGroup("building") if context.statusTracker().getJobInfo(i).stageIds[1:]]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_ids_keep_all_digits_in_any_notation(spark):
    ids = {"5.306763658107746e+16": 53067636581077460, "1.2345678901234567890e19": 12345678901234567890, "7.0": 7, "70e-1": 7, "-1.5e1": -15}
    ids |= {"7.5": None, "75e-1": None, "9007199254740993.5e0": None, "5e-324": None, "1e39": None, '"7"': None, "true": None}
    feed = spark.createDataFrame([(i, f'{{"id":{text}}}') for i, text in enumerate(ids)], "offset long, value string")
    got = {r.offset: r.id for r in decode_posts(feed.withColumn("value", F.col("value").cast("binary")), keep=("offset",)).collect()}
    assert [got[i] for i in range(len(ids))] == list(ids.values())
