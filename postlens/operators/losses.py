"""Gaps in the offsets of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ("topic", "partition")
#: Offsets that are put in order by one task.
BLOCK = 1_000_000


def lost_offsets(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per gap between neighbouring offsets of a topic's partition.

    A feed may have a single partition, so its records are ordered in blocks of
    offsets.  The first and last record of each block then show the gaps
    between blocks.  Repeated records make no gap.
    """
    record = F.struct("offset", F.col("timestamp").alias("time"))
    records = messages.select(*PARTITION, F.floor(F.col("offset") / block).alias("block"), record.alias("own"))
    in_block = Window.partitionBy(*PARTITION, "block").orderBy("own")
    within = records.select(*PARTITION, "own", F.lead("own").over(in_block).alias("next"))
    ends = records.groupBy(*PARTITION, "block").agg(F.min("own").alias("first"), F.max("own").alias("own"))
    blocks = Window.partitionBy(*PARTITION).orderBy("block")
    between = ends.select(*PARTITION, "own", F.lead("first").over(blocks).alias("next"))
    lost = F.col("next.offset") - F.col("own.offset") - 1
    return within.unionByName(between).where(lost > 0).select(
        *PARTITION,
        (F.col("own.offset") + 1).alias("first_lost"),
        (F.col("next.offset") - 1).alias("last_lost"),
        lost.alias("lost"),
        F.col("own.time").alias("before_time"),
        F.col("next.time").alias("after_time"),
    )
