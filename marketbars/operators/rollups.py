"""Price rollups: minute prices, hourly and daily statistics, sliding ranges.

Rollups use the unweighted mean of the bars' weighted prices, computed exactly
(see :func:`marketbars.functions.exact_mean`), and truncate every reported
price to four decimals. Empty periods give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import (
    day_label,
    exact_mean,
    is_number,
    minute_label,
    trunc4,
    try_ratio,
)
from marketbars.functions.numeric import SUM_DECIMAL
from marketbars.operators.bars import day_column
from marketbars.schema import SERIES

GRAIN_UNITS = {"hour": "1 hour", "day": "1 day"}


def minute_prices(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per clean bar: minute label and truncated price. No aggregation."""
    return bars.select(
        *keys,
        minute_label("ts").alias("time"),
        trunc4("price").alias("price"),
    )


def price_rollup(
    bars: DataFrame, grain: str = "hour", keys: Sequence[str] = SERIES
) -> DataFrame:
    """Mean, minimum and maximum price per series and UTC hour or day.

    The bucket is the epoch-aligned period holding the bar; the label is its
    start, ``yyyy-MM-dd HH:mm`` for hours and ``yyyy-MM-dd`` for days. Bars
    that are laid out by series and day are not shuffled again.
    """
    if grain not in GRAIN_UNITS:
        raise ValueError(f"grain must be one of {sorted(GRAIN_UNITS)}")
    period = F.date_trunc(grain, "ts")
    label = minute_label if grain == "hour" else day_label
    return (
        bars.groupBy(*keys, *day_column(bars), period.alias("_period"))
        .agg(
            exact_mean("price").alias("_avg"),
            F.min("price").alias("_min"),
            F.max("price").alias("_max"),
        )
        .select(
            *keys,
            label("_period").alias("time"),
            trunc4("_avg").alias("avg_price"),
            trunc4("_min").alias("min_price"),
            trunc4("_max").alias("max_price"),
        )
    )


def hourly_prices(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return price_rollup(bars, "hour", keys)


def daily_prices(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return price_rollup(bars, "day", keys)


def price_candles(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Hourly and daily candles from the bars' weighted prices, untruncated.

    The stored open, high, low and close are not used. Volume and turnover are
    summed over the bars that have both; ``vwap`` is their ratio. Days are put
    together from their hours, so both grains agree and bars are read once.
    """
    both = is_number("volume") & is_number("turnover")
    total = lambda c: F.sum(F.when(both, F.col(c)).cast(SUM_DECIMAL)).alias(c)
    hours = bars.groupBy(*keys, *day_column(bars), F.date_trunc("hour", "ts").alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.min_by("price", "ts").alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", "ts").alias("close"), total("volume"), total("turnover"),
    )
    day = F.col(*day_column(bars)) if day_column(bars) else F.date_trunc("day", "period")
    days = hours.groupBy(*keys, day.alias("_start")).agg(
        F.sum("n").alias("n"), F.min_by("open", "period").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "period").alias("close"),
        F.sum("volume").alias("volume"), F.sum("turnover").alias("turnover"),
    ).withColumnRenamed("_start", "period")
    candles = hours.drop(*day_column(bars)).withColumn("grain", F.lit("hour")).unionByName(days.withColumn("grain", F.lit("day")))
    volume, turnover = F.col("volume").cast("double"), F.col("turnover").cast("double")
    return candles.select(
        *keys, "grain", "period", "n", "open", "high", "low", "close", volume.alias("volume"), turnover.alias("turnover"),
        try_ratio(turnover, volume).alias("vwap"),
    )


def sliding_price_range(
    bars: DataFrame,
    size_hours: int = 24,
    slide_hours: int = 1,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Truncated min and max price and their ratio over sliding windows.

    Windows are ``[s, s + size)`` for every epoch-aligned slide start ``s``
    and hold at least one bar. Bars are first reduced to one row per series
    and slide period (a partial aggregate), so each bar is not copied into
    ``size / slide`` windows; only the small per-period rows are. The ratio
    is ``(1e4 * max) / min`` on the untruncated extremes, cut toward zero to
    an integer and divided by 1e4; it is null when the minimum is zero.
    """
    if size_hours % slide_hours:
        raise ValueError("size_hours must be a multiple of slide_hours")
    copies = size_hours // slide_hours
    slide_s = slide_hours * 3600
    pane = (F.floor(F.unix_seconds("ts") / slide_s) * slide_s).cast("long")
    panes = bars.groupBy(*keys, *day_column(bars), pane.alias("_pane")).agg(
        F.min("price").alias("_lo"), F.max("price").alias("_hi")
    )
    starts = panes.select(
        *keys,
        "_lo",
        "_hi",
        F.explode(
            F.sequence(
                F.col("_pane") - F.lit((copies - 1) * slide_s),
                F.col("_pane"),
                F.lit(slide_s).cast("long"),
            )
        ).alias("_start"),
    )
    ranged = starts.groupBy(*keys, "_start").agg(
        F.min("_lo").alias("_min"), F.max("_hi").alias("_max")
    )
    ratio = F.when(
        F.col("_min") != 0,
        ((F.lit(1e4) * F.col("_max")) / F.col("_min")).cast("long") / F.lit(1e4),
    )
    return ranged.select(
        *keys,
        F.timestamp_seconds("_start").alias("window_start"),
        trunc4("_min").alias("min_price"),
        trunc4("_max").alias("max_price"),
        ratio.alias("ratio"),
    )


# DuckDB statements of the same results over the clean bars ``b``.
MINUTE_PRICES_SQL = """
select venue, symbol, strftime(ts, '%Y-%m-%d %H:%M') as time, trunc(price * 1e4) / 1e4 as price
from b
"""

HOURLY_PRICES_SQL = """
select venue, symbol, strftime(date_trunc('hour', ts), '%Y-%m-%d %H:%M') as time,
       trunc((sum(price::decimal(38,18)) / count(price)) * 1e4) / 1e4 as avg_price,
       trunc(min(price) * 1e4) / 1e4 as min_price,
       trunc(max(price) * 1e4) / 1e4 as max_price
from b group by venue, symbol, date_trunc('hour', ts)
"""

DAILY_PRICES_SQL = """
select venue, symbol, strftime(date_trunc('day', ts), '%Y-%m-%d') as time,
       trunc((sum(price::decimal(38,18)) / count(price)) * 1e4) / 1e4 as avg_price,
       trunc(min(price) * 1e4) / 1e4 as min_price,
       trunc(max(price) * 1e4) / 1e4 as max_price
from b group by venue, symbol, date_trunc('day', ts)
"""

PRICE_CANDLES_SQL = """
, t as (select *, volume is not null and not isnan(volume) and turnover is not null and not isnan(turnover) as traded from b),
c as (
  select venue, symbol, g as grain, date_trunc(g, ts) as period, count(*) as n, arg_min(price, ts) as open,
         max(price) as high, min(price) as low, arg_max(price, ts) as close,
         sum(volume) filter (where traded) as volume, sum(turnover) filter (where traded) as turnover
  from t, (values ('hour'), ('day')) grains(g) group by all)
select *, case when volume != 0 then turnover / volume end as vwap from c
"""

SLIDING_PRICE_RANGE_SQL = """
, starts as (
  select venue, symbol, price,
         unnest(generate_series(0, 23)) as k,
         date_trunc('hour', ts) as h
  from b)
select venue, symbol, h - k * interval 1 hour as window_start,
       trunc(min(price) * 1e4) / 1e4 as min_price,
       trunc(max(price) * 1e4) / 1e4 as max_price,
       case when min(price) = 0 then null
            else trunc((1e4 * max(price)) / min(price)) / 1e4 end as ratio
from starts group by venue, symbol, h - k * interval 1 hour
"""
