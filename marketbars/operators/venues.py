"""How far a venue's prices stray from what other venues show at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.ranks import medians


def venue_price_deviation(bars: DataFrame, tolerance_minutes: int = 5) -> DataFrame:
    """Compare each bar with the latest bars of the symbol's other venues, at most so many minutes old.

    A bar is offered to its own minute and the next ``tolerance_minutes``, up to the
    venue's next bar. Bars meet by symbol and hour, so a task never holds a whole
    symbol; an hour also gets the bars that reach into it. Columns: ``bars``;
    ``compared``, those with an offer; and of price over the median offer, less
    1: ``median_deviation``, ``max_deviation`` (the largest size) and its earliest
    ``max_ts``. Symbols on one venue have nothing to compare.
    """
    priced = bars.where("price > 0").select("venue", "symbol", "ts", "price")
    series = priced.groupBy("venue", "symbol").agg(F.count("*").alias("bars"))
    shared = series.groupBy("symbol").count().where("count > 1").select("symbol")
    rows = priced.join(F.broadcast(shared), "symbol", "left_semi")
    minute, tolerance = F.expr("interval 1 minute"), F.make_dt_interval(mins=F.lit(tolerance_minutes))
    hours = F.sequence(F.date_trunc("hour", "ts"), F.date_trunc("hour", F.col("ts") + tolerance), F.expr("interval 1 hour"))
    # The number is given so that small shuffled partitions are not joined: their rows grow when they are offered.
    partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_hour = rows.withColumn("hour", F.explode(hours)).repartition(partitions, "symbol", "hour")
    following = F.lead("ts").over(Window.partitionBy("symbol", "hour", "venue").orderBy("ts"))
    first = F.greatest("ts", "hour")
    last = F.least(F.col("ts") + tolerance, F.col("following") - minute, F.col("hour") + F.expr("interval 59 minutes"))
    offers = (
        by_hour.withColumn("following", following)
        .withColumn("minute", F.explode(F.when(first <= last, F.sequence(first, last, minute))))
        .groupBy("symbol", "hour", "minute")
        .agg(F.sort_array(F.collect_list(F.struct("price", "venue", (F.col("ts") == F.col("minute")).alias("own")))).alias("offers"))
        .withColumn("n", F.size("offers")).where("n > 1")
    )
    # Without the bar's own, the median of n sorted offers lies among the three from place (n - 2) / 2, counted from 0.
    each = offers.select(
        "symbol", "minute", "n", F.expr("slice(offers.price, (n - 2) div 2 + 1, 3)").alias("middle"), F.posexplode("offers").alias("place", "offer")
    ).where("offer.own")
    lower, upper = (F.expr(f"get(middle, int({i} - (n - 2) div 2 + if(place <= {i}, 1, 0)))") for i in ("(n - 2) div 2", "(n - 1) div 2"))
    compared = each.select(
        F.col("offer.venue").alias("venue"), "symbol", F.col("minute").alias("ts"),
        (F.col("offer.price") / ((lower + upper) / 2) - 1).alias("deviation"),
    )
    middle = medians(compared, ["venue", "symbol"], "deviation").select("venue", "symbol", F.col("median").alias("median_deviation"))
    size = F.abs("deviation").alias("size")
    most = compared.groupBy("venue", "symbol").agg(
        F.count("*").alias("compared"), F.max(F.struct(size, (-F.unix_micros("ts")).alias("before"))).alias("most")
    )
    return series.join(most, ["venue", "symbol"], "left").join(middle, ["venue", "symbol"], "left").select(
        "venue", "symbol", "bars", F.coalesce("compared", F.lit(0)).alias("compared"),
        "median_deviation", F.col("most.size").alias("max_deviation"),
        F.timestamp_micros(-F.col("most.before")).alias("max_ts"),
    )
