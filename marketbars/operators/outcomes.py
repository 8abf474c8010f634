"""Whether patterns pay off: trading on last year's hours, and prices after trend warnings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import exact_mean
from marketbars.operators.ranks import medians
from marketbars.schema import SERIES


def hour_timing_backtest(bars: DataFrame, profile: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Trade each year on the cheapest and dearest hour of the latest year before it.

    ``profile`` is the hour-of-day profile of ``bars``. Every UTC day of a year
    offers one trade: buy at the mean price of the cheap hour, sell at that of
    the next dear hour, which may fall on the following day. A trade counts if
    both hours hold bars and the buying price is above 0. Years of a series
    without an earlier one, or whose two hours are the same, give no row.
    """
    keys = list(keys)
    years = profile.where("year is not null").groupBy(*keys, "year").agg(
        F.min(F.struct("avg_price", "slot"))["slot"].alias("_cheap"),
        F.max(F.struct("avg_price", -F.col("slot"), "slot"))["slot"].alias("_dear"),
    )
    before = Window.partitionBy(*keys).orderBy("year")  # one row per year
    plans = years.select(
        *keys, "year", F.lag("_cheap").over(before).alias("buy_hour"), F.lag("_dear").over(before).alias("sell_hour")
    ).where("buy_hour <> sell_hour")

    hours = bars.groupBy(*keys, F.date_trunc("hour", "ts").alias("_hour")).agg(exact_mean("price").alias("_price"))
    wait = F.pmod(F.col("sell_hour") - F.col("buy_hour"), F.lit(24))
    bought = (
        hours.withColumn("year", F.year("_hour")).join(plans, [*keys, "year"])
        .where((F.hour("_hour") == F.col("buy_hour")) & (F.col("_price") > 0))
        .select(*keys, "year", F.col("_price").alias("_paid"), F.timestamp_seconds(F.unix_seconds("_hour") + 3600 * wait).alias("_hour"))
    )
    # At most one trade a day, so a year's ratios fit one aggregation buffer.
    results = bought.join(hours, [*keys, "_hour"]).groupBy(*keys, "year").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("_price") > F.col("_paid")).alias("won"),
        F.median(F.col("_price") / F.col("_paid")).alias("median_ratio"),
    )
    return plans.join(results, [*keys, "year"], "left").select(
        *keys, "year", "buy_hour", "sell_hour",
        F.coalesce("trades", F.lit(0)).alias("trades"), F.coalesce("won", F.lit(0)).alias("won"), "median_ratio",
    )


def following_prices(bars: DataFrame, minutes: int = 10, keys: Sequence[str] = SERIES) -> DataFrame:
    """Bars with ``later``: the price of the latest bar at most ``minutes`` after them, or null.

    Bars are windowed by day. The first minutes of a day also serve the day before.
    """
    own_day = F.date_trunc("day", "ts")
    served = F.date_trunc("day", F.col("ts") - F.expr(f"interval {int(minutes)} minutes"))
    ahead = Window.partitionBy(*keys, "_day").orderBy(F.unix_micros("ts")).rangeBetween(1, minutes * 60_000_000)
    return (
        bars.select(*keys, "ts", "price", F.explode(F.array_distinct(F.array(own_day, served))).alias("_day"))
        .withColumn("later", F.last("price").over(ahead))
        .where(own_day == F.col("_day")).drop("_day")
    )


def trend_alert_outcomes(
    bars: DataFrame, rises: DataFrame, falls: DataFrame, minutes: int = 10, keys: Sequence[str] = SERIES
) -> DataFrame:
    """How often the price keeps moving as a warning says, against all bars of the series.

    ``rises`` and ``falls`` are sustained-trend warnings over ``bars``. A bar is
    judged if its price is above 0 and a bar follows within ``minutes``; the
    latest such bar decides. A warning is judged by the bar at its ``last_ts``.
    """
    keys = list(keys)
    judged = following_prices(bars, minutes, keys).where("price > 0 and later is not null").select(
        *keys, "ts", (F.col("later") / F.col("price")).alias("ratio"),
        (F.col("later") > F.col("price")).alias("rise"), (F.col("later") < F.col("price")).alias("fall"),
    )
    warnings = rises.withColumn("direction", F.lit("rise")).unionByName(falls.withColumn("direction", F.lit("fall")))
    warned = [*keys, "direction"]
    alerts = warnings.groupBy(*warned).agg(F.count(F.lit(1)).alias("alerts"))
    followed = warnings.select(*warned, F.col("last_ts").alias("ts")).join(judged, [*keys, "ts"])
    continued = F.count_if(F.when(F.col("direction") == "rise", F.col("rise")).otherwise(F.col("fall")))
    base = judged.groupBy(*keys).agg(F.count_if("rise").alias("_rises"), F.count_if("fall").alias("_falls"))
    return (
        alerts.join(followed.groupBy(*warned).agg(continued.alias("continued")), warned, "left")
        .join(medians(followed, warned, "ratio").toDF(*warned, "judged", "median_ratio"), warned, "left")
        .join(base, keys, "left")
        .join(medians(judged, keys, "ratio").toDF(*keys, "base_judged", "base_median_ratio"), keys, "left")
        .select(
            *warned, "alerts", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("judged", "continued")], "median_ratio",
            F.coalesce("base_judged", F.lit(0)).alias("base_judged"),
            F.coalesce(F.when(F.col("direction") == "rise", F.col("_rises")).otherwise(F.col("_falls")), F.lit(0)).alias("base_continued"),
            "base_median_ratio",
        )
    )


# DuckDB statements: the first over the clean bars ``b`` and their hour-of-day
# profile ``hp``, the second over ``b`` and the warnings ``rises`` and ``falls``.
HOUR_TIMING_BACKTEST_SQL = """
, y as (
  select venue, symbol, year, first(slot order by avg_price, slot) as cheap, first(slot order by avg_price desc, slot) as dear
  from hp where year is not null group by venue, symbol, year),
plan as (
  select * from (
    select venue, symbol, year, lag(cheap) over w as buy_hour, lag(dear) over w as sell_hour
    from y window w as (partition by venue, symbol order by year))
  where buy_hour != sell_hour),
h as (
  select venue, symbol, date_trunc('hour', ts) as hour, (sum(price::decimal(38,18)) / count(*))::double as price
  from b group by all),
t as (
  select p.venue, p.symbol, p.year, buy.price as paid, sell.price as got
  from plan p
  join h buy on buy.venue = p.venue and buy.symbol = p.symbol and year(buy.hour) = p.year
    and hour(buy.hour) = p.buy_hour and buy.price > 0
  join h sell on sell.venue = p.venue and sell.symbol = p.symbol
    and sell.hour = date_trunc('day', buy.hour) + p.sell_hour * interval 1 hour
                    + case when p.sell_hour > p.buy_hour then 0 else 1 end * interval 1 day)
select p.*, count(t.paid) as trades, count(*) filter (where t.got > t.paid) as won, median(t.got / t.paid) as median_ratio
from plan p left join t using (venue, symbol, year) group by all
"""

TREND_ALERT_OUTCOMES_SQL = """
, o as (
  select *, later / price as ratio from (
    select venue, symbol, ts, price,
           last(price) over (partition by venue, symbol order by ts
                             range between interval 1 microsecond following and interval 10 minute following) as later
    from b)
  where price > 0 and later is not null),
w as (select *, 'rise' as direction, 1 as sign from rises union all select *, 'fall', -1 from falls),
a as (
  select w.venue, w.symbol, direction, sign, count(*) as alerts, count(o.ts) as judged,
         count(*) filter (where sign * (later - price) > 0) as continued, median(ratio) as median_ratio
  from w left join o on o.venue = w.venue and o.symbol = w.symbol and o.ts = w.last_ts group by all)
select a.venue, a.symbol, direction, alerts, judged, continued, a.median_ratio, count(o.ts) as base_judged,
       count(*) filter (where sign * (later - price) > 0) as base_continued, median(ratio) as base_median_ratio
from a left join o on o.venue = a.venue and o.symbol = a.symbol
group by a.venue, a.symbol, direction, alerts, judged, continued, a.median_ratio
"""
