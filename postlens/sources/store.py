"""Result stores: where batch jobs put review_stats and review.

``TableStore`` keeps each result as a Parquet table in a folder (on a
cluster, a shared one).  ``JdbcStore`` writes to a relational database
through Spark's JDBC source; connection settings are passed in, never
built in.  Both replace a table entirely on each write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """Parquet tables under ``root``: ``<root>/<table>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


class JdbcStore:
    """Tables in a relational database reached through JDBC.

    ``options`` carries ``user``, ``password``, ``driver`` and any other
    JDBC option.  ``column_types`` (``name TYPE, ...``) overrides the types of
    the created columns; by default text columns have no length limit.
    """

    def __init__(self, url: str, options: Mapping[str, str] | None = None, column_types: str = ""):
        self.url = url
        self.options = dict(options or {})
        self.column_types = column_types

    def write(self, df: DataFrame, table: str) -> None:
        jdbc_overwrite(df, self.url, table, self.options, self.column_types)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return jdbc_scan(spark, self.url, table, self.options)


def jdbc_overwrite(df: DataFrame, url: str, table: str, options: Mapping[str, str], column_types: str = "") -> None:
    """Replace ``table`` with the rows of ``df`` (drop and recreate)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("overwrite").save()


def jdbc_scan(spark: SparkSession, url: str, table: str, options: Mapping[str, str]) -> DataFrame:
    """The whole stored table, unordered."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()


def rows_as_json(df: DataFrame) -> DataFrame:
    """Each row as one JSON object in column order; nulls are kept as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))
