"""Keyed stores kept as folders of append-only segments.

The search index and the key-value hashes are keyed stores: writing a key
again replaces its value. Kept in a folder, each write appends a *segment*
(a Parquet folder named by a sortable write id), and a reader resolves each
key to its value in the newest segment that holds it. Appending never
rewrites earlier output, a failed write leaves no partial segment (Spark
commits a folder only when all its tasks succeed), and writing the same rows
again leaves what readers see unchanged.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_COLUMN = "write_id"


def new_segment_id() -> str:
    """A write id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_segment(rows: DataFrame, folder: str, segment_id: str | None = None) -> str:
    """Write ``rows`` as a segment of the store in ``folder``.

    A given ``segment_id`` (such as a micro-batch id) is written over if it
    exists, so handing the same batch over again after a failure leaves one
    copy; without one, a new id later than all earlier ones is used.
    """
    name = segment_id if segment_id is not None else new_segment_id()
    segment = os.path.join(folder, f"{SEGMENT_COLUMN}={name}")
    rows.write.mode("overwrite").parquet(segment)
    return segment


def read_store(
    spark: SparkSession, folder: str, key: list[str], version: list[str] | None = None
) -> DataFrame:
    """The current value of every key.

    The winner is the row with the greatest ``version`` columns, then the
    newest segment. Resolution is an aggregation on the key, partial before
    the shuffle, so a key rewritten in many segments costs a handful of rows
    per task.
    """
    segments = spark.read.option("basePath", folder).parquet(folder)
    version = list(version or [])
    value_cols = [c for c in segments.columns if c not in (*key, SEGMENT_COLUMN)]
    newest = F.max(
        F.struct(
            *[F.col(v).alias(f"_o{i}") for i, v in enumerate(version)],
            F.col(SEGMENT_COLUMN).cast("string").alias("_s"),
            *[F.col(c) for c in value_cols],
        )
    )
    return segments.groupBy(*key).agg(newest.alias("_v")).select(
        *key, *[F.col(f"_v.{c}").alias(c) for c in value_cols]
    )


def compact_store(
    spark: SparkSession, folder: str, key: list[str], into: str, version: list[str] | None = None
) -> str:
    """Write the current value of every key of the store in ``folder`` as a
    single segment of a new store in ``into``, and return its path.

    Readers of the new store see the same rows as readers of the old one,
    with one segment to resolve instead of many; the old store is left as it
    is for its owner to retire.
    """
    current = read_store(spark, folder, key, version)
    return append_segment(current, into)
