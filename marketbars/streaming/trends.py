"""Sustained-trend warnings from the raw topics, raised at once and corrected later.

A warning cannot wait until no more records can come late, and a late record may
change it. So warnings are kept by series and day, and a day that a record may have
changed is computed anew, with the same operator that works on stored bars.

A strict fall leaves nothing armed, whatever came before it. What a record can
change therefore lies between the last fall before it and the next one behind it.
Each series is cut into *stretches* of days that end with a day holding a fall, and
a record touches at most its own stretch and the two beside it. One more on either
side is read, to start and end in a known state. Work and state are dealt out by
series and day, so one busy series does not end up in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.operators.feeds import latest_per_minute
from marketbars.operators.trends import sustained_trend_alerts
from marketbars.sinks.stores import append_segment, read_store
from marketbars.sources.feed import quarantine, topics_matching
from marketbars.streaming.runner import run_each_batch

SERIES = ["topic", "symbol"]
BY_DAY = [*SERIES, "day"]


def _prices(minutes: DataFrame) -> DataFrame:
    """The current price of each minute: greatest broker time, then offset, then partition."""
    best = F.max(F.struct("broker_ts", "topic_offset", "topic_partition", "price")).alias("b")
    return minutes.groupBy(*BY_DAY, "ts").agg(best).select(*BY_DAY, "ts", "b.price")


def _days_with_fall(prices: DataFrame, direction: str) -> DataFrame:
    """Whether a day holds a move that disarms, among its own bars."""
    before = F.lag("price").over(Window.partitionBy(*BY_DAY).orderBy("ts"))
    disarms = F.col("price") < before if direction == "up" else F.col("price") > before
    return prices.withColumn("disarms", disarms).groupBy(*BY_DAY).agg(
        F.coalesce(F.max("disarms"), F.lit(False)).alias("falls")
    )


def _days_to_read(days: DataFrame, touched: DataFrame) -> DataFrame:
    """Days of the stretches around ``touched`` ones; ``renewed`` if their warnings may change."""
    earlier = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    own = days.join(touched.select(*SERIES).distinct(), SERIES, "left_semi").withColumn(
        "stretch", F.coalesce(F.count_if("falls").over(earlier), F.lit(0))
    )
    steps = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    near = own.join(touched, BY_DAY, "left_semi").select(*SERIES, "stretch", steps.alias("step"))
    wanted = near.groupBy(*SERIES, (F.col("stretch") + F.col("step")).alias("stretch")).agg(
        F.max(F.abs("step") <= 1).alias("renewed")
    )
    return own.join(wanted, [*SERIES, "stretch"]).select(*BY_DAY, "renewed")


def sustained_trend_job(
    records: DataFrame,
    out: str,
    checkpoint: str,
    direction: str = "up",
    interval_minutes: int = 10,
    pattern: str = r"^bars\.",
) -> None:
    """Keep the warnings of all series current while ``records`` arrive.

    Folders below ``out``: ``minutes`` (all prices received), ``days``,
    ``warnings`` (read them with :func:`read_warnings`) and ``quarantine``. No
    record is dropped as late. Every write is named by its batch, so a batch
    handed over again changes nothing.
    """
    minutes, days, warnings, rejected = (os.path.join(out, x) for x in ("minutes", "days", "warnings", "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:020d}"
        batch = topics_matching(batch, pattern).persist()
        append_segment(quarantine(batch), rejected, name)
        latest = latest_per_minute(batch).withColumn("ts", F.timestamp_seconds("epoch")).select(
            *SERIES, "ts", F.to_date("ts").alias("day"), "broker_ts", "topic_offset", "topic_partition",
            F.col("price_value").alias("price"),
        )
        latest.write.mode("overwrite").partitionBy("day").parquet(os.path.join(minutes, f"write_id={name}"))
        batch.unpersist()
        received = spark.read.option("basePath", minutes).parquet(minutes)
        touched = received.where(F.col("write_id").cast("long") == batch_id).select(*BY_DAY).distinct().persist()

        def of_days(wanted: DataFrame) -> DataFrame:
            # A row for each calendar day at most, so that other days' files are not read.
            dated = received.join(F.broadcast(wanted.select("day").distinct()), "day", "left_semi")
            return _prices(dated.join(wanted, BY_DAY, "left_semi"))

        append_segment(_days_with_fall(of_days(touched), direction), days, name)
        region = _days_to_read(read_store(spark, days, BY_DAY), touched).persist()
        found = sustained_trend_alerts(of_days(region), direction, interval_minutes, keys=SERIES)
        by_day = found.groupBy(*SERIES, F.to_date("armed_ts").alias("day")).agg(
            F.collect_list(F.struct("armed_ts", "fired_ts", "last_ts")).alias("warnings")
        )
        # A day without warnings is written too: that withdraws those it had.
        append_segment(region.where("renewed").drop("renewed").join(by_day, BY_DAY, "left"), warnings, name)
        region.unpersist()
        touched.unpersist()

    run_each_batch(records, handle, checkpoint)


def read_warnings(spark: SparkSession, out: str) -> DataFrame:
    """The warnings that hold now: those of the latest computation of each day."""
    current = read_store(spark, os.path.join(out, "warnings"), BY_DAY)
    return current.select(*SERIES, F.explode("warnings").alias("w")).select(*SERIES, "w.*")
