"""Streaming price rollups: hourly, daily and 24-hour sliding ranges.

Bars arrive in ingest order with event time ``ts``. A bar may be restated
(same minute, later ``ingest_ts``) while its period is open, so the stream
first keeps the current version of each minute, per series and period, in an
event-time aggregation keyed by the period's end; that operator drops a row
as late when its period's end is at or before the watermark, and releases a
period's minutes once the watermark passes its end. A second, chained
aggregation rolls the minutes up; for sliding ranges a third one combines
hourly panes into 24-hour windows, so no bar is copied into 24 windows.

All stages run in append mode: each period or window is emitted exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import day_label, is_number, minute_label, nan_to_null, trunc4
from marketbars.functions.numeric import exact_sums, mean_of_sums
from marketbars.schema import SERIES

PERIOD_SECONDS = {"hour": 3600, "day": 86400}


def with_period_watermark(bars: DataFrame, seconds: int, delay: str) -> DataFrame:
    """Add ``period_end`` (end of the epoch-aligned period of ``ts``) as the
    event-time column, while the query's watermark stays that of ``ts``.

    The watermark must follow the bars' times (largest ``ts`` seen, minus
    the delay), but late rows and state eviction must be decided by the
    period's end, so that a row counts while its period is open. Spark gives
    each input of a union its own watermark and uses the smallest: the bars
    carry a watermark on ``period_end``, and a second input, the same stream
    reduced to its times and filtered to no rows, carries the watermark on
    ``ts``. A period ends after every time in it, so the smaller watermark is
    always the one on ``ts``.
    """
    end = F.timestamp_seconds((F.floor(F.unix_seconds("ts") / seconds) + 1) * seconds)
    shaped = bars.withColumn("period_end", end)
    main = shaped.withWatermark("period_end", delay)
    clock = (
        shaped.withWatermark("ts", delay)
        .filter(F.col("ts") < F.lit("0001-01-02").cast("timestamp"))
        .select(*main.columns)
    )
    return main.unionByName(clock)


def current_minutes(
    bars: DataFrame, seconds: int = 3600, delay: str = "10 minutes", keys: Sequence[str] = SERIES
) -> DataFrame:
    """Per series, period and minute, the current version of the bar.

    A minute is released when its period closes, so a restatement arriving
    while the period is open still replaces the earlier version. The minute
    is grouped as a plain number; the period end is the event-time key.
    """
    rank = F.struct(
        F.col("ingest_ts"), nan_to_null("price").alias("_p"), nan_to_null("volume").alias("_v"), F.col("price")
    )
    return (
        with_period_watermark(bars, seconds, delay)
        .groupBy(*keys, "period_end", F.unix_micros("ts").alias("_minute"))
        .agg(F.max(rank).alias("_cur"))
        .filter(is_number(F.col("_cur.price")))
        .select(*keys, "period_end", F.col("_cur.price").alias("price"))
    )


def stream_price_rollup(
    bars: DataFrame, grain: str = "hour", delay: str = "10 minutes", keys: Sequence[str] = SERIES
) -> DataFrame:
    """Hourly or daily truncated mean, minimum and maximum price, per closed period."""
    seconds = PERIOD_SECONDS[grain]
    label = minute_label if grain == "hour" else day_label
    minutes = current_minutes(bars, seconds, delay, keys)
    whole, rest = exact_sums("price")
    rolled = minutes.groupBy(*keys, "period_end").agg(
        whole.alias("_whole"),
        rest.alias("_rest"),
        F.count("price").alias("_n"),
        F.min("price").alias("_lo"),
        F.max("price").alias("_hi"),
    )
    mean = mean_of_sums(F.col("_whole"), F.col("_rest"), F.col("_n"))
    start = F.timestamp_seconds(F.unix_seconds("period_end") - seconds)
    return rolled.select(
        *keys,
        label(start).alias("time"),
        trunc4(mean).alias("avg_price"),
        trunc4("_lo").alias("min_price"),
        trunc4("_hi").alias("max_price"),
    )


def stream_sliding_range(
    bars: DataFrame,
    size_hours: int = 24,
    slide_hours: int = 1,
    delay: str = "10 minutes",
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Truncated min, max and ratio over sliding windows, per closed window.

    Panes (one per series and slide period) are placed into sliding windows by
    their end instant. The windows start and end a microsecond late, so that a
    pane belongs to the window that ends with it, and a window closes as soon
    as the watermark passes its end.
    """
    seconds = slide_hours * 3600
    minutes = current_minutes(bars, seconds, delay, keys)
    panes = minutes.groupBy(*keys, "period_end").agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    ranged = panes.groupBy(
        *keys, F.window("period_end", f"{size_hours} hours", f"{slide_hours} hours", "1 microsecond").alias("w")
    ).agg(F.min("_lo").alias("_min"), F.max("_hi").alias("_max"))
    ratio = F.when(
        F.col("_min") != 0, ((F.lit(1e4) * F.col("_max")) / F.col("_min")).cast("long") / F.lit(1e4)
    )
    return ranged.select(
        *keys,
        F.timestamp_seconds(F.unix_seconds("w.start")).alias("window_start"),
        trunc4("_min").alias("min_price"),
        trunc4("_max").alias("max_price"),
        ratio.alias("ratio"),
    )


# DuckDB statement of the stored rows a stream keeps: those not late by the
# row-by-row watermark rule (largest ``ts`` among rows that arrived strictly
# earlier, minus the delay). ``{delay}`` is an interval, ``{closes}`` the
# time that must be past the watermark for a row to be late.
ON_TIME_ROWS_TEMPLATE = """
with a as (select ingest_ts, max(ts) as mts from minute_bars group by ingest_ts),
w as (select ingest_ts,
             max(mts) over (order by ingest_ts rows between unbounded preceding and 1 preceding)
               - interval {delay} as wm
      from a),
kept as (
  select m.* from minute_bars m join w using (ingest_ts)
  where w.wm is null or not ({closes} <= w.wm)),
b as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by venue, symbol, ts
      order by ingest_ts desc,
               case when isnan(price) then null else price end desc nulls last,
               case when isnan(volume) then null else volume end desc nulls last,
               turnover desc nulls last, volume desc nulls last, price desc nulls last,
               open desc nulls last, high desc nulls last, low desc nulls last,
               close desc nulls last) as rn
    from kept)
  where rn = 1 and price is not null and not isnan(price)
)
"""
HOUR_ON_TIME_SQL = ON_TIME_ROWS_TEMPLATE.format(
    delay="10 minute", closes="date_trunc('hour', m.ts) + interval 1 hour"
)
DAY_ON_TIME_SQL = ON_TIME_ROWS_TEMPLATE.format(
    delay="10 minute", closes="date_trunc('day', m.ts) + interval 1 day"
)
WEEK_ON_TIME_SQL = ON_TIME_ROWS_TEMPLATE.format(delay="7 day", closes="m.ts")
