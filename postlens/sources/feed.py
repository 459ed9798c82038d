"""The post feed: message records with a binary JSON value.

In production the feed is a Kafka topic; any source with the Kafka record
columns (key, value, topic, partition, offset, timestamp, timestampType)
works, including a folder of files holding those columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.json import is_object, parse_post, post_columns, utf8_text
from postlens.functions.plan import fence

DECODED_COLUMNS = ("id", "id_str", "created_at", "text", "lang", "timestamp_ms", "user_id_str")
FEED_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
FEED_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def decode_posts(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed post fields from message values; bad input gives nulls.

    The value is decoded as UTF-8 (invalid bytes become U+FFFD) and parsed
    as one JSON object.  Each field keeps its value only when it has the
    expected JSON type.
    """
    parsed = messages.select(*keep, parse_post(utf8_text(F.col("value"))).alias("_p"))
    fields = post_columns(F.col("_p"))
    return fence(parsed.select(*keep, *[fields[c] for c in DECODED_COLUMNS]))


def decode_with_validity(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded fields plus the checks the quarantine needs."""
    text = utf8_text(F.col("value"))
    parsed = messages.select(
        *keep,
        F.col("value"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("_utf8_ok"),
        parse_post(text).alias("_p"),
    )
    fields = post_columns(F.col("_p"))
    return fence(
        parsed.select(
            *keep,
            "value",
            "_utf8_ok",
            is_object(F.col("_p")).alias("_is_object"),
            *[fields[c] for c in DECODED_COLUMNS],
        )
    )


def stream_source(spark: SparkSession, fmt: str = "kafka", options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to the feed from the earliest offsets, tolerating lost ones.

    For Kafka pass ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options``.  Other formats (such as Parquet folders of feed records)
    read with the feed schema.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("failOnDataLoss", "false")
    else:
        reader = reader.schema(FEED_SCHEMA)
    return reader.options(**opts).load()


def file_stream(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A folder of files as a stream, oldest file first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_topic(spark: SparkSession, fmt: str = "kafka", options: Mapping[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Everything a topic holds, read as a batch from the earliest offsets.

    For Kafka pass ``kafka.bootstrap.servers`` and ``subscribe``; other
    formats read the folder at ``path`` that a file sink wrote.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(fmt).options(**opts).load(path)
