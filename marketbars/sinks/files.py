"""File sinks: headerless CSV folders and Parquet tables.

Writes replace the target folder as a whole, so a rerun leaves exactly one
copy of the output. Spark writes a folder of part files and commits it only
when every task succeeded, so a lost executor cannot leave half a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> str:
    """Replace ``path`` with headerless CSV of ``df`` in column order."""
    (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("nullValue", "")
        .csv(path)
    )
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace ``path`` with a Parquet table of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
