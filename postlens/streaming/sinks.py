"""Starting streaming queries against topics, folders and tables.

Every query is checkpointed; file and table sinks are exactly-once through
Spark's commit log, so a restart from the checkpoint neither loses nor
repeats output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def query_settings(df: DataFrame, n: int | None) -> Iterator[None]:
    """Start queries inside with ``n`` shuffle (state) partitions, by default
    the session's number, and the single-stateful-operator mode.

    Every job here has at most one stateful operator.  In that mode Spark
    drops a late row by the watermark of the row's own micro-batch (with
    chained stateful operators it would use the previous batch's), which is
    how the jobs define lateness.  A streaming query copies the session
    settings when it starts and keeps the partition count in its
    checkpoint, so the session is restored right after.
    """
    conf = df.sparkSession.conf
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    if n is not None:
        settings["spark.sql.shuffle.partitions"] = str(n)
    old = {k: conf.get(k, None) for k in settings}
    for k, v in settings.items():
        conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                conf.unset(k)
            else:
                conf.set(k, v)


def _trigger(writer, trigger: Mapping[str, object] | None):
    if trigger:
        return writer.trigger(**trigger)
    return writer


def start(
    df: DataFrame,
    fmt: str,
    checkpoint: str,
    mode: str = "append",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    trigger: Mapping[str, object] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start ``df`` into a sink.

    ``fmt`` is ``kafka`` (pass ``kafka.bootstrap.servers`` and ``topic`` in
    ``options``; the frame holds ``value`` and optionally ``key`` and
    ``partition``), a file format with ``path``, or ``console``.
    """
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if options:
        writer = writer.options(**options)
    writer = _trigger(writer, trigger)
    with query_settings(df, partitions):
        return writer.start(path) if path else writer.start()


def start_batches(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: Mapping[str, object] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start ``df`` with a per-micro-batch handler (``foreachBatch``)."""
    writer = df.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
    with query_settings(df, partitions):
        return _trigger(writer, trigger).start()


def overwrite_table(path: str) -> Callable[[DataFrame, int], None]:
    """Handler that replaces a Parquet table with each emission (complete mode)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return handle


def append_emissions(path: str) -> Callable[[DataFrame, int], None]:
    """Handler that keeps every trigger's rows, tagged with the batch id.

    Each batch lands in its own folder, rewritten if the batch is replayed,
    so the record of emissions stays exact across restarts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return handle


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query (with an ``availableNow`` trigger) to finish and
    re-raise its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err
