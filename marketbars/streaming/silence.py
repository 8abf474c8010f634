"""Alarms for series that stop delivering new minutes, while the feed runs.

A series *advances* when a record brings a later minute than all before it, so
replays and late records neither prevent nor end a silence. The clock is the
broker time of the whole feed: an alarm is raised by the first batch that takes it
past the limit, whether or not the silent series is in that batch.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.lines import strip_space
from marketbars.sinks.stores import append_segment, read_store
from marketbars.sources.feed import topics_matching
from marketbars.streaming.runner import run_each_batch

SERIES = ["topic", "symbol"]
STATE = "topic string, symbol string, last long, since timestamp"


def minutes_received(records: DataFrame) -> DataFrame:
    """The latest minute of each series at each broker time; empty minutes count, and those from the future do not."""
    field = strip_space(F.substring_index("value", ",", 1))
    minute = F.when(field.rlike(r"\A[0-9]+\z"), field.try_cast("long"))
    known = records.where("key is not null").select("topic", F.col("key").alias("symbol"), "broker_ts", minute.alias("last"))
    return known.where(F.col("last") * 1_000_000 <= F.unix_micros("broker_ts")).groupBy(*SERIES, "broker_ts").agg(F.max("last").alias("last"))


def silence_job(
    records: DataFrame, out: str, checkpoint: str, limit_minutes: int = 15, pattern: str = r"^bars\."
) -> None:
    """Raise one alarm for each silence of more than ``limit_minutes``, and note when it ends.

    Records arrive in broker time. Folders below ``out``: ``alarms`` (read them with
    :func:`read_alarms`), ``series`` and ``clock``. Every write is named by its
    batch, so a batch handed over again changes nothing. A task gets what one
    series delivers in one batch, and one row of its past.
    """
    alarms, series, clock = (os.path.join(out, x) for x in ("alarms", "series", "clock"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:020d}"
        batch = topics_matching(batch, pattern).persist()
        past, seen = spark.createDataFrame([], STATE), None
        if batch_id:
            earlier = F.col("write_id").cast("long") < batch_id
            seen = spark.read.option("basePath", clock).parquet(clock).where(earlier).agg(F.max("seen")).first()[0]
            rows = spark.read.option("basePath", series).parquet(series).where(earlier)
            past = rows.groupBy(*SERIES).agg(F.max(F.struct("last", "since")).alias("s")).select(*SERIES, "s.*")
        latest = batch.agg(F.max(F.unix_micros("broker_ts"))).first()[0]
        now = max((t for t in (seen, latest) if t is not None), default=None)
        append_segment(spark.createDataFrame([(now,)], "seen long"), clock, name)

        arrived = minutes_received(batch).withColumnRenamed("broker_ts", "since").withColumn("new", F.lit(True))
        order = Window.partitionBy(*SERIES).orderBy("since", "new")
        before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        advances = past.withColumn("new", F.lit(False)).unionByName(arrived).withColumn("before", before).where(
            "before is null or last > before"
        )
        append_segment(advances.where("new").select(*SERIES, "last", "since"), series, name)

        due = F.unix_micros("since") + limit_minutes * 60_000_000
        resumed = F.lead("since").over(order)
        passed = lambda t: F.coalesce(F.lit(t).cast("long") > due, F.lit(False))
        # A silence that goes on is reported by the batch in which it became one, and once more when it ends.
        first = passed(now) & (F.col("new") | ~passed(seen))
        silent = advances.withColumn("resumed_ts", resumed).where(
            F.coalesce(F.unix_micros("resumed_ts") > due, first)
        )
        append_segment(silent.select(
            *SERIES, F.col("since").alias("silent_since"), F.timestamp_seconds("last").alias("last_ts"),
            F.timestamp_micros(due).alias("alarm_ts"), "resumed_ts",
        ), alarms, name)
        batch.unpersist()

    run_each_batch(records, handle, checkpoint)


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    """One row for each silence so far; ``resumed_ts`` is null while it lasts."""
    return read_store(spark, os.path.join(out, "alarms"), [*SERIES, "silent_since"])


def main(arguments: list[str] | None = None) -> None:
    """Watch topics for silent series, over the input available now; run it again to continue."""
    from marketbars.session import build_session
    from marketbars.sources.feed import read_feed_folder, read_topics

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--records", help="folder of recorded feed records (Parquet)")
    parser.add_argument("--pattern", default=r"bars\..*", help="topic name pattern")
    parser.add_argument("--limit-minutes", type=int, default=15)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--master")
    args = parser.parse_args(arguments)
    spark = build_session(master=args.master, app_name="marketbars-silence")
    records = read_topics(spark, args.servers, args.pattern) if args.servers else read_feed_folder(spark, args.records, files_per_batch=1)
    silence_job(records, args.out, args.checkpoint, args.limit_minutes, "^" + args.pattern)


if __name__ == "__main__":
    main()
