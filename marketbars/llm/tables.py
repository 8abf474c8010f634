"""Reading tables, cutting lineage, and keeping memory bounded by bytes."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from marketbars.session import work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read back.

    Later steps then read the files, which outlive any executor.
    """
    path = work_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a text column into ranges ``(start, stop)`` of about ``limit`` bytes.

    A text longer than the limit gets a range of its own.
    """
    start = size = 0
    for i, length in enumerate(pc.binary_length(texts).to_pylist()):
        length = length or 0
        if i > start and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if len(texts) > start:
        yield start, len(texts)
