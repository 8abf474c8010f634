"""Parquet readers with explicit schemas.

Reading with a fixed schema, rather than inferring it, keeps every job's
input types stable and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketbars import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its schema."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(tables_dir, name))


def read_minute_bars(spark: SparkSession, path: str) -> DataFrame:
    """Typed minute bars from a Parquet file or folder."""
    return spark.read.schema(S.MINUTE_BARS).parquet(path)


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Bar CSV files as a table of lines (column ``value``), or as a stream
    of the files arriving in the folder."""
    return (spark.readStream if stream else spark.read).text(path)


def read_series_lines(spark: SparkSession, path: str) -> DataFrame:
    """Archived bar files in folders ``topic=.../symbol=...``: one row per line, with its series."""
    return spark.read.schema("value string, topic string, symbol string").option("lineSep", "\n").text(path)


def read_rollup_csv(spark: SparkSession, path: str, grain: str) -> DataFrame:
    """Reload a rollup written as headerless CSV, with the schema of its grain.

    Hour and day rollups have four value columns after the series; minute
    price files have one.
    """
    shape = S.MINUTE_PRICE_CSV if grain == "minute" else S.HOUR_OR_DAY_ROLLUP_CSV
    return spark.read.schema(shape).option("header", "false").csv(path)


# Rollup files written one folder per series hold only the rollup's own
# columns: time and three prices for hours and days, time and price for minutes.
ROLLUP_FILE_SCHEMAS = {
    "hour": "time string, avg_price double, min_price double, max_price double",
    "day": "time string, avg_price double, min_price double, max_price double",
    "minute": "time string, price double",
}


def read_rollup_files(spark: SparkSession, path: str, grain: str) -> DataFrame:
    """Reload rollup CSV written one folder per series (``venue=.../symbol=...``).

    The files are read with the grain's own schema; venue and symbol come
    from the folder names.
    """
    df = (
        spark.read.schema(ROLLUP_FILE_SCHEMAS[grain])
        .option("header", "false")
        .option("basePath", path)
        .csv(path)
    )
    return df.select("venue", "symbol", *[c for c in df.columns if c not in ("venue", "symbol")])
