"""The size of what Python reads at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows of whole texts that a Python process holds at a time.
BATCH_ROWS = 500


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand whole texts to Python in batches of at most BATCH_ROWS rows, for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
