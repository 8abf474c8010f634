"""Starting streaming queries with checkpoints and exactly-once file sinks.

A query writes to a file sink (Parquet or headerless CSV) whose commit log
lives next to the output, and keeps its progress and state in a checkpoint
folder; restarting with the same checkpoint resumes after the last committed
micro-batch, so output is neither lost nor repeated. ``available_now`` runs
until the source has no more input and then stops, which is how scheduled
(rather than always-on) deployments run a stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_to_files(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
):
    """Append ``stream`` to files in ``out``; waits for completion when run
    with ``available_now``, else returns the running query."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    if fmt == "csv":
        writer = writer.option("header", "false")
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    output_mode: str = "append",
):
    """Run ``handler(batch, batch_id)`` for every micro-batch.

    The handler must be idempotent per ``batch_id``: after a failure the last
    batch is handed over again with the same id.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_files(spark: SparkSession, out: str, schema, fmt: str = "parquet") -> DataFrame:
    """What a file sink has committed (its metadata log hides partial files)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "false")
    return reader.format(fmt).load(out)
