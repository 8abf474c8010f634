"""Keeping a stored hourly rollup current as bars keep arriving.

Each run takes the stored bars that arrived (``ingest_ts``) after the
previous run's high-water mark, finds the (series, hour) pairs they touch,
recomputes exactly those hours from all stored rows of those hours (so
restatements and late rows are taken into account and an hour whose bars all
became empty disappears), and replaces them in the stored rollup. The rollup
is partitioned by day and only the touched days are rewritten; a run with no
new rows changes nothing. The high-water mark is recorded after the table is
written, so a failed run is simply repeated.

Store layout under ``store``: ``table/day=.../`` (the rollup),
``runs/write_id=.../`` (one row per run: high-water mark and rows taken),
``staging/<run>/`` (the rewritten days of a run, kept as the run's record).

    python -m marketbars.plans.incremental --tables /data/bars --out /stores/hourly
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.bars import clean_bars
from marketbars.operators.rollups import hourly_prices
from marketbars.plans.common import job_arguments, prepare, session_for
from marketbars.sinks.stores import append_segment, new_segment_id
from marketbars.sources.tables import read_table

ROLLUP_SCHEMA = (
    "venue string, symbol string, time string, avg_price double, min_price double, max_price double, day date"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def high_water_mark(spark: SparkSession, store: str):
    """The ``ingest_ts`` up to which the stored rollup is current, or None."""
    runs = os.path.join(store, "runs")
    if not _exists(spark, runs):
        return None
    row = spark.read.parquet(runs).agg(F.max("high_water").alias("m")).first()
    return row["m"] if row else None


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    table = os.path.join(store, "table")
    if not _exists(spark, table):
        return spark.createDataFrame([], ROLLUP_SCHEMA).drop("day")
    return _hours(spark, table).drop("day")


def _hours(spark: SparkSession, table: str) -> DataFrame:
    """The stored hours, without the rows that only mark a day as recomputed."""
    return spark.read.schema(ROLLUP_SCHEMA).parquet(table).where("time is not null")


def refresh_hourly_rollup(spark: SparkSession, bars: DataFrame, store: str, until=None) -> int:
    """Bring the rollup in ``store`` up to date with ``bars``; returns the
    number of new rows taken (0 when there was nothing to do).

    ``until`` caps the arrival time taken in this run.
    """
    prepare(spark)
    mark = high_water_mark(spark, store)
    arrived = bars
    if until is not None:
        arrived = arrived.filter(F.col("ingest_ts") <= F.lit(until))
    new = arrived if mark is None else arrived.filter(F.col("ingest_ts") > F.lit(mark))
    stats = new.agg(F.count(F.lit(1)).alias("n"), F.max("ingest_ts").alias("top")).first()
    if not stats["n"]:
        return 0
    hour = F.date_trunc("hour", "ts")
    touched = new.select("venue", "symbol", hour.alias("hour")).distinct().withColumn(
        "day", F.to_date("hour")
    )
    # All stored rows of the touched hours, as far as this run sees the table.
    relevant = arrived.withColumn("hour", hour).withColumn("day", F.to_date("hour")).join(
        touched, ["venue", "symbol", "day", "hour"], "left_semi"
    )
    recomputed = hourly_prices(clean_bars(relevant.drop("hour", "day"), by_day=True)).withColumn(
        "day", F.to_date(F.substring("time", 1, 10))
    )
    touched_labels = touched.select(
        "venue", "symbol", "day", F.date_format("hour", "yyyy-MM-dd HH:mm").alias("time")
    )
    table = os.path.join(store, "table")
    days = touched.select("day").distinct()
    if _exists(spark, table):
        kept = (
            _hours(spark, table)
            .join(days, "day", "left_semi")
            .join(touched_labels, ["venue", "symbol", "day", "time"], "left_anti")
        )
        merged = kept.unionByName(recomputed)
    else:
        merged = recomputed
    # Overwriting skips a day without rows, so each touched day gets a row without a time.
    merged = merged.unionByName(days, allowMissingColumns=True)
    run = new_segment_id()
    staging = os.path.join(store, "staging", run)
    merged.write.mode("overwrite").partitionBy("day").parquet(staging)
    (
        spark.read.schema(ROLLUP_SCHEMA).parquet(staging)
        .repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )
    record = spark.createDataFrame([(stats["top"], stats["n"])], "high_water timestamp, rows long")
    append_segment(record, os.path.join(store, "runs"), run)
    return stats["n"]


def main() -> None:
    args = job_arguments("Bring a stored hourly price rollup up to date with new bars.")
    spark = session_for(args, "incremental-hourly")
    refresh_hourly_rollup(spark, read_table(spark, args.tables, "minute_bars"), args.out)


if __name__ == "__main__":
    main()
