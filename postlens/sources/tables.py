"""Reading the Parquet tables a job is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame (column pruning and filter
    pushdown reach the Parquet scan)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_spread(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a scan with fewer partitions than the
    session has cores (a small file, one row group) is spread over them,
    so parsing and tokenizing run in parallel.  Large inputs already have
    enough partitions and are left alone."""
    df = read_table(spark, root, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
