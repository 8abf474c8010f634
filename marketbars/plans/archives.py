"""Jobs over archived bars: price files from raw lines, and one history from all sources.

From the command line::

    python -m marketbars.plans.archives prices --lines /archive --out /out/prices
    python -m marketbars.plans.archives history --tables /data/bars --out /out/history --sources stored,feed
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import day_label, exact_mean, minute_label, trunc4
from marketbars.operators.history import SOURCES, bar_history
from marketbars.plans.common import output_dir, prepare, session_for
from marketbars.sinks.files import write_csv, write_parquet
from marketbars.sources.feed import FEED_CLASSIFIED_SQL, classify_records, valid_records
from marketbars.sources.tables import read_series_lines, read_table

SOURCE_TABLES = dict(zip(SOURCES, ("minute_bars", "bar_feed", "kv_bars", "bar_docs")))
ROLLUP_FILE = "topic string, symbol string, time string, avg_price double, min_price double, max_price double, grain string"


def archive_price_rollups(spark: SparkSession, archive: str, out: str | None = None) -> DataFrame:
    """Write minute, hourly and daily price files from archived bar lines.

    ``archive`` holds text files in folders ``topic=.../symbol=...``. Every
    valid line counts, as lines carry no arrival time. Invalid lines go to
    ``out/rejects`` with their reason. Returns the hourly and daily rows.
    """
    prepare(spark)
    out = output_dir(spark, out, "archive_prices")
    lines = read_series_lines(spark, archive).withColumnRenamed("symbol", "key")
    rejects = classify_records(lines).where("reason is not null").select("topic", "key", "value", "reason")
    write_parquet(rejects, os.path.join(out, "rejects"))
    prices = valid_records(lines).select(
        "topic", "symbol", F.timestamp_seconds("epoch").alias("ts"), F.col("price_value").alias("price")
    )
    write_csv(prices.select("topic", "symbol", minute_label("ts").alias("time"), trunc4("price")), os.path.join(out, "minutes"))
    periods = F.explode(F.array(*[
        F.struct(F.lit(grain).alias("grain"), F.date_trunc(grain, "ts").alias("start")) for grain in ("hour", "day")
    ]))
    rolled = (
        prices.select("topic", "symbol", "price", periods.alias("_p")).groupBy("topic", "symbol", "_p.grain", "_p.start")
        .agg(*[trunc4(c).alias(n) for n, c in (
            ("avg_price", exact_mean("price")), ("min_price", F.min("price")), ("max_price", F.max("price")))])
        .withColumn("time", F.when(F.col("grain") == "hour", minute_label("start")).otherwise(day_label("start")))
    )
    path = os.path.join(out, "rollups")
    values = ("avg_price", "min_price", "max_price")
    rolled.select("topic", "symbol", "time", *values, "grain").write.mode("overwrite").partitionBy("grain").csv(path)
    return spark.read.schema(ROLLUP_FILE).csv(path).select("topic", "symbol", "grain", "time", *values)


def bar_history_build(
    spark: SparkSession, tables_dir: str, out: str | None = None, sources: tuple[str, ...] = tuple(SOURCES)
) -> DataFrame:
    """Write one clean bar history, stored by UTC day, from stored bars, feed, hashes and documents.

    ``sources`` names those to use, the most trusted first. The history is
    replaced as a whole, so building it again changes nothing.
    """
    prepare(spark)
    history = bar_history({name: read_table(spark, tables_dir, SOURCE_TABLES[name]) for name in sources})
    # Ranges of days keep the number of files near that of tasks and days.
    by_day = history.withColumn("day", F.to_date("ts")).repartitionByRange("day", "venue", "symbol")
    path = write_parquet(by_day, output_dir(spark, out, "bar_history"), partition_by=["day"])
    return spark.read.schema(by_day.schema).parquet(path).drop("day")


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build price files or one bar history from archived bars.")
    parser.add_argument("job", choices=("prices", "history"))
    parser.add_argument("--lines", help="folder of archived lines, for the prices job")
    parser.add_argument("--tables", help="folder holding the source tables, for the history job")
    parser.add_argument("--sources", default=",".join(SOURCES), help="sources of the history, the most trusted first")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(arguments)
    spark = session_for(args, args.job)
    if args.job == "prices":
        archive_price_rollups(spark, args.lines, args.out)
    else:
        bar_history_build(spark, args.tables, args.out, tuple(args.sources.split(",")))


if __name__ == "__main__":
    main()

# DuckDB statement of the hourly and daily rows, where ``bar_feed`` holds the archived lines.
ARCHIVE_PRICE_ROLLUPS_SQL = FEED_CLASSIFIED_SQL + """
, p as (select topic, key as symbol, to_timestamp(try_cast(fields[1] as bigint)) as ts, fields[8]::double as price
        from classified where reason is null)
select topic, symbol, g as grain,
       strftime(date_trunc(g, ts), case g when 'hour' then '%Y-%m-%d %H:%M' else '%Y-%m-%d' end) as time,
       trunc((sum(price::decimal(38,18)) / count(price)) * 1e4) / 1e4 as avg_price,
       trunc(min(price) * 1e4) / 1e4 as min_price, trunc(max(price) * 1e4) / 1e4 as max_price
from p, (values ('hour'), ('day')) grains(g) group by all
"""
