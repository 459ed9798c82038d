"""Session settings the jobs rely on.

Jobs write intermediate and result tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  When that setting is absent, as
in a local run, a fresh folder is created and set for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone: window bounds and dates are defined on UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder if unset."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = tempfile.mkdtemp(prefix="postlens-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def results_dir(spark: SparkSession, name: str) -> str:
    """The folder where a job keeps its results, the same for every run.

    It lies in the folder that ``spark.checkpoint.dir`` names, so that later
    sessions find and replace it; without that setting, in this session's.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/results/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, written as a table in the shared folder and read back.

    This cuts the lineage as a checkpoint does, in a fraction of the space.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_and_seen(df: DataFrame, name: str, *values: Column) -> tuple[DataFrame, list]:
    """Like :func:`written`, with aggregates over the rows that the same job works out."""
    seen = Observation()
    table = written(df.observe(seen, *(v.alias(f"v{i}") for i, v in enumerate(values))), name)
    return table, [seen.get.get(f"v{i}") for i in range(len(values))]


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or its core count when the
    setting is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return int(value)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
