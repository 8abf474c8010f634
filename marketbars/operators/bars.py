"""Resolve stored bars to one current row per series and minute.

A loader may store the same minute several times: exact repeats, and
restatements with new measures and a later ``ingest_ts``. Every analytic reads
the *current* bar of a minute: the latest ``ingest_ts``; among rows tied on it
the highest price, then the highest volume, then the highest turnover, with
null and ``NaN`` ranking lowest. The *clean* bars are the current bars whose price is a number.

The resolution is an aggregation on ``(venue, symbol, ts)``, not a window: the
partial aggregate collapses repeats before the shuffle, so a minute copied
millions of times still reaches one reducer as a handful of rows.

Jobs that go on to work within hours or days can have the bars laid out by
series and day instead. The resolution and what follows then share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import is_number, nan_to_null
from marketbars.schema import MEASURES, SERIES

BAR_COLUMNS = (*SERIES, "ts", *MEASURES, "ingest_ts")

#: Column that names the UTC day of bars that are laid out by series and day.
DAY = "_day"


# Order in which the remaining fields break ties after the ranking (ingest
# time, price, volume). A job that needs only some columns carries the prefix
# of this order up to the last one it needs, so the values it reads are those
# of the full resolution. Price and volume are part of the ranking, so tied
# rows agree on them (up to NaN against null, which every analytic treats
# alike) and they need no prefix.
TIE_ORDER = ("turnover", "volume", "price", "open", "high", "low", "close", "ingest_ts")
RANKED = ("price", "volume")

# Columns each kind of job needs.
PRICE = ("price",)
PRICE_VOLUME = ("volume", "price")
TRADE = ("turnover", "volume", "price")
ALL = TIE_ORDER


def _payload(available: Sequence[str], columns: Sequence[str] | None) -> list[str]:
    ordered = [c for c in TIE_ORDER if c in available]
    rest = [c for c in available if c not in TIE_ORDER]
    if columns is None:
        return ordered + rest
    wanted = set(columns)
    last = max((ordered.index(c) for c in wanted if c in ordered and c not in RANKED), default=-1)
    keep = set(ordered[: last + 1]) | wanted
    return [c for c in ordered if c in keep] + [c for c in rest if c in wanted]


def current_bars(
    bars: DataFrame, keys: Sequence[str] = SERIES, columns: Sequence[str] | None = None, by_day: bool = False
) -> DataFrame:
    """One row per ``(keys, ts)``: the current version of each minute.

    Columns are copied unchanged from the winning row, ``NaN`` and null
    included. ``columns`` limits the copied columns to what a job needs (the
    scan then reads only those and the ranking fields); rows that tie on
    every ranking field are resolved by the remaining fields in
    ``TIE_ORDER``, so the values of any prefix of it are the same as in the
    full resolution.

    With ``by_day``, bars are shuffled by series and day, and keep the column
    :data:`DAY`: grouping by it as well needs no further shuffle.
    """
    keys = list(keys)
    available = [c for c in bars.columns if c not in (*keys, "ts")]
    payload = _payload(available, columns)
    minute = [*keys, "ts"]
    if by_day:
        bars = bars.withColumn(DAY, F.date_trunc("day", "ts")).repartition(*keys, DAY)
        minute.append(DAY)
    best = F.max(
        F.struct(
            F.col("ingest_ts").alias("_r_ingest"),
            nan_to_null("price").alias("_r_price"),
            nan_to_null("volume").alias("_r_volume"),
            *[nan_to_null(c).alias("_r_turnover") for c in payload if c == "turnover"],
            *[F.col(c) for c in payload],
        )
    ).alias("_best")
    out = [c for c in available if c in payload]
    return bars.groupBy(*minute).agg(best).select(*minute, *[F.col(f"_best.{c}").alias(c) for c in out])


def clean_bars(
    bars: DataFrame, keys: Sequence[str] = SERIES, columns: Sequence[str] | None = None, by_day: bool = False
) -> DataFrame:
    """Current bars whose price is neither null nor ``NaN``."""
    cols = None if columns is None else [*columns, *(["price"] if "price" not in columns else [])]
    return current_bars(bars, keys, cols, by_day).filter(is_number("price"))


def day_column(bars: DataFrame) -> list[str]:
    """The column :data:`DAY` if the bars are laid out by it, to group by or to carry along."""
    return [DAY] if DAY in bars.columns else []


def trade_measures(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Drop open, high, low and close, which the analytics treat as unreliable."""
    return bars.select(*keys, "ts", "volume", "turnover", "price")


# DuckDB statement of the clean current bars, used by the tests as a common
# table expression named ``b`` ahead of each analytic's DuckDB statement. Rows
# tied on every ranking field are resolved by the remaining fields in the
# order of ``TIE_ORDER``, largest first (NaN above numbers, null lowest), as
# Spark's struct ordering does.
CLEAN_BARS_SQL = """
with b as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by venue, symbol, ts
      order by ingest_ts desc,
               case when isnan(price) then null else price end desc nulls last,
               case when isnan(volume) then null else volume end desc nulls last,
               case when isnan(turnover) then null else turnover end desc nulls last,
               turnover desc nulls last, volume desc nulls last, price desc nulls last,
               open desc nulls last, high desc nulls last, low desc nulls last,
               close desc nulls last) as rn
    from minute_bars)
  where rn = 1 and price is not null and not isnan(price)
)
"""

# DuckDB statement of the current bars (empty minutes kept).
CURRENT_BARS_SQL = """
select * exclude (rn) from (
  select *, row_number() over (
    partition by venue, symbol, ts
    order by ingest_ts desc,
             case when isnan(price) then null else price end desc nulls last,
             case when isnan(volume) then null else volume end desc nulls last,
             case when isnan(turnover) then null else turnover end desc nulls last,
             turnover desc nulls last, volume desc nulls last, price desc nulls last,
             open desc nulls last, high desc nulls last, low desc nulls last,
             close desc nulls last) as rn
  from minute_bars)
where rn = 1
"""
