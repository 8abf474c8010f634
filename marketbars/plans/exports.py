"""Export jobs: minute prices, hourly and daily rollups, calendar split rows.

Each job reads stored bars with an explicit schema, resolves them to clean
current bars, computes its table and writes it as headerless CSV. The job
functions take the input folder and an output folder; the ``main`` entry
point runs one of them from the command line::

    python -m marketbars.plans.exports hourly --tables /data/bars --out /out/hourly
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import epoch_millis, is_number, shifted_by_zone, weekday_label
from marketbars.operators.rollups import (
    daily_prices,
    hourly_prices,
    minute_prices,
    sliding_price_range,
)
from marketbars.operators.bars import PRICE, TRADE
from marketbars.plans.common import bars_of, job_arguments, output_dir, session_for
from marketbars.sinks.files import write_csv
from marketbars.sources.tables import read_rollup_csv


def calendar_parts(bars: DataFrame, tz: str = "UTC") -> DataFrame:
    """Bars without OHLC, with zero-padded calendar parts and a weekday label.

    The parts are read in ``tz`` (UTC by default). Bars whose volume or
    turnover is not a number are dropped, because the calendar analyses
    average them.
    """
    t = F.col("ts") if tz == "UTC" else shifted_by_zone("ts", tz)
    return bars.filter(is_number("volume") & is_number("turnover")).select(
        "venue",
        "symbol",
        epoch_millis("ts").alias("ts_ms"),
        "volume",
        "turnover",
        "price",
        F.date_format(t, "yyyy").alias("year"),
        F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"),
        F.date_format(t, "HH").alias("hour"),
        F.date_format(t, "mm").alias("minute"),
        weekday_label(t).alias("weekday"),
    )


def _export(spark: SparkSession, table: DataFrame, out: str | None, job: str, grain: str | None):
    path = write_csv(table, output_dir(spark, out, job))
    if grain is None:
        return spark.read.schema(table.schema).csv(path)
    return read_rollup_csv(spark, path, grain)


def minute_price_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one line per clean bar: minute label and truncated price."""
    return _export(spark, minute_prices(bars_of(spark, tables_dir, PRICE)), out, "minute_prices", "minute")


def hourly_price_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write truncated hourly mean, minimum and maximum price per series."""
    return _export(spark, hourly_prices(bars_of(spark, tables_dir, PRICE, by_day=True)), out, "hourly_prices", "hour")


def daily_price_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write truncated daily mean, minimum and maximum price per series."""
    return _export(spark, daily_prices(bars_of(spark, tables_dir, PRICE, by_day=True)), out, "daily_prices", "day")


def calendar_split_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write trade measures with calendar parts and weekday labels."""
    return _export(spark, calendar_parts(bars_of(spark, tables_dir, TRADE)), out, "calendar_split", None)


def sliding_range_monitor(
    spark: SparkSession, tables_dir: str, size_hours: int = 24, slide_hours: int = 1
) -> DataFrame:
    """Truncated 24-hour price range per series, sliding by one hour."""
    return sliding_price_range(bars_of(spark, tables_dir, PRICE, by_day=True), size_hours, slide_hours)


def sliding_range_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the sliding 24-hour price ranges as Parquet."""
    path = output_dir(spark, out, "sliding_ranges")
    sliding_range_monitor(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


JOBS = {
    "minute": minute_price_export,
    "hourly": hourly_price_export,
    "daily": daily_price_export,
    "calendar": calendar_split_export,
    "sliding": sliding_range_export,
}


def main() -> None:
    args = job_arguments(
        "Export minute prices, hourly or daily rollups, or calendar rows as CSV.",
        ("job", {"choices": sorted(JOBS)}),
    )
    spark = session_for(args, f"export-{args.job}")
    JOBS[args.job](spark, args.tables, args.out)
    print(args.out or "written", file=sys.stderr)


if __name__ == "__main__":
    main()
