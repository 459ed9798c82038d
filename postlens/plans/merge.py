"""Incremental pair statistics: add each day's pair moments to a stored table
instead of recomputing the whole history.

The store keeps one delta for each date: the moments (count, sum of distances,
sum of squared distances) of that date's phrases.  Merging dates writes only
their deltas; a date merged again replaces its own, so nothing counts twice and
an interrupted merge is simply run again.  The table keyed by phrases is the sum
of the deltas, written once after the last date.  Moments are integers, so merged
statistics equal a full recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import epoch_seconds, utc_date
from postlens.operators import collocations as col_ops
from postlens.session import new_work_dir, use_utc
from postlens.sources.stopwords import default_stopwords
from postlens.sources.tables import read_spread, read_table

MOMENTS_SCHEMA = "day date, phrases string, count bigint, sum_d bigint, sum_d2 bigint"


class PairStatsTable:
    """Stored pair moments keyed by phrases, kept current date by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.deltas, self.table = f"{path.rstrip('/')}/deltas", f"{path.rstrip('/')}/table"

    def merge(self, moments: DataFrame) -> None:
        """Put the moments of whole dates in the place of what those dates had."""
        writer = moments.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(self.deltas)

    def combine(self) -> DataFrame:
        """Write the table keyed by phrases anew from all deltas, and read it."""
        deltas = self.spark.read.schema(MOMENTS_SCHEMA).parquet(self.deltas)
        sums = [F.sum(c).alias(c) for c in ("count", "sum_d", "sum_d2")]
        deltas.groupBy("phrases").agg(*sums).write.mode("overwrite").parquet(self.table)
        return self.spark.read.parquet(self.table)


def with_deviation(moments: DataFrame) -> DataFrame:
    """Moments with mean and population sd."""
    return moments.select("phrases", "count", "sum_d", "sum_d2", F.try_divide("sum_d", "count").alias("mean"), col_ops.deviation().alias("sd"))


def daily_moments(posts: DataFrame, stopwords: list[str]) -> DataFrame:
    """Pair moments per UTC date of event time."""
    secs = epoch_seconds(F.col("timestamp_ms"))
    timed = posts.select(utc_date(secs).alias("day"), "text").where(F.col("day").isNotNull())
    pairs = col_ops.skip_pairs(col_ops.tokenize_posts(timed, stopwords, keep=("day",)), keep=("day",))
    return col_ops.pair_moments(pairs, by=("day",)).select(
        "day", F.concat_ws(" ", "w1", "w2").alias("phrases"), "count", "sum_d", "sum_d2"
    )


def incremental_pair_stats_merge(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the dates of the posts into the pair statistics stored at ``path``.

    All dates of the posts go in with one pass.  Dates that an earlier run
    merged there are replaced, other dates stay.  By default a new table starts.
    """
    use_utc(spark)
    stop = default_stopwords(read_table(spark, root, "stopword_lines"))
    table = PairStatsTable(spark, path or new_work_dir(spark, "pair_stats"))
    table.merge(daily_moments(read_spread(spark, root, "posts"), stop))
    return with_deviation(table.combine())
