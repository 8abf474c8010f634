"""Lowest and highest prices between any two times, from stored blocks.

A range is cut into a few minutes at either end and whole hours, days and months in
between. Those have their extremes in a table of *blocks*, so a question costs about a
hundred short lookups however long its range is, and reads bars only for the two
hours at its ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import trunc4
from marketbars.schema import SERIES

UNITS = ("hour", "day", "month")


def _extremes() -> tuple[Column, Column]:
    """Aggregates: the lowest and the highest price, each with the earliest time of it."""
    return F.min(F.struct("price", "ts")), F.max(F.struct("price", (-F.unix_micros("ts")).alias("before")))


def price_blocks(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Bars, lowest and highest price of each UTC hour, day and month, built from one another."""
    low, high = _extremes()
    level = bars.groupBy(*keys, F.date_trunc("hour", "ts").alias("start")).agg(
        F.count("*").alias("n"), low.alias("low"), high.alias("high")
    )
    blocks = level.withColumn("unit", F.lit("hour"))
    for unit in UNITS[1:]:
        level = level.groupBy(*keys, F.date_trunc(unit, "start").alias("start")).agg(
            F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")
        )
        blocks = blocks.unionByName(level.withColumn("unit", F.lit(unit)))
    return blocks


def _pieces() -> tuple[Column, Column]:
    """Of a range from ``from_ts`` to ``to_ts``: stretches of minutes, and starts of whole units."""
    first, last = F.col("from_ts"), F.col("to_ts")
    minutes, starts = None, []
    finer = None
    for unit in UNITS:
        step = F.expr(f"interval 1 {unit}")
        down = F.date_trunc(unit, last)
        up = F.when(F.date_trunc(unit, first) == first, first).otherwise(F.date_trunc(unit, first) + step)
        whole = up <= down
        ends = F.array(
            F.struct(first.alias("lo"), F.when(whole, up).otherwise(last).alias("hi")),
            F.struct(F.when(whole, down).alias("lo"), last.alias("hi")),
        )
        ends = F.filter(ends, lambda x: F.coalesce(x["lo"] < x["hi"], F.lit(False)))
        if finer is None:
            minutes = ends
        else:
            starts.append(_starts(ends, finer))
        finer, first, last = unit, F.when(whole, up), F.when(whole, down)
    middle = F.filter(F.array(F.struct(first.alias("lo"), last.alias("hi"))), lambda x: F.coalesce(x["lo"] < x["hi"], F.lit(False)))
    return minutes, F.concat(*starts, _starts(middle, finer))


def _starts(stretches: Column, unit: str) -> Column:
    step = F.expr(f"interval 1 {unit}")
    each = F.transform(stretches, lambda x: F.sequence(x["lo"], x["hi"] - step, step))
    return F.transform(F.flatten(each), lambda t: F.struct(F.lit(unit).alias("unit"), t.alias("start")))


def price_ranges(questions: DataFrame, bars: DataFrame, blocks: DataFrame | None = None, keys: Sequence[str] = SERIES) -> DataFrame:
    """Answer ``questions`` (keys, from_ts, to_ts): a row for each, over bars with ``from_ts <= ts < to_ts``.

    Columns: ``n``; ``min_price`` and ``max_price``, cut to four decimals, with
    ``min_ts`` and ``max_ts`` (of equal prices the earliest); and ``ratio`` of the
    uncut prices, null if the lowest is 0. A question without bars has n = 0
    and nulls. ``blocks`` are stored :func:`price_blocks`; without them they are
    made from ``bars``.
    """
    keys = list(keys)
    asked = [*keys, "from_ts", "to_ts"]
    blocks = price_blocks(bars, keys) if blocks is None else blocks
    minutes, starts = _pieces()
    cut = questions.select(*asked).distinct().where("from_ts < to_ts").withColumns({"minutes": minutes, "starts": starts})
    ends = cut.select(*asked, F.explode("minutes").alias("m")).withColumn("hour", F.date_trunc("hour", "m.lo"))
    low, high = _extremes()
    near = ends.join(bars.select(*keys, "ts", "price", F.date_trunc("hour", "ts").alias("hour")), [*keys, "hour"]).where(
        (F.col("ts") >= F.col("m.lo")) & (F.col("ts") < F.col("m.hi"))
    ).groupBy(*asked).agg(F.count("*").alias("n"), low.alias("low"), high.alias("high"))
    whole = cut.select(*asked, F.inline("starts")).join(blocks, [*keys, "unit", "start"])
    found = near.unionByName(whole.select(near.columns)).groupBy(*asked).agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    least, most = F.col("low.price"), F.col("high.price")
    return questions.select(*asked).join(found, asked, "left").select(
        *asked, F.coalesce("n", F.lit(0)).alias("n"), trunc4(least).alias("min_price"), F.col("low.ts").alias("min_ts"),
        trunc4(most).alias("max_price"), F.timestamp_micros(-F.col("high.before")).alias("max_ts"),
        F.when(least != 0, ((F.lit(1e4) * most) / least).cast("long") / F.lit(1e4)).alias("ratio"),
    )


# DuckDB statement over the clean bars ``b``: one question for each stored daily price.
PRICE_RANGE_LOOKUP_SQL = """
, q as (select venue, symbol, day::timestamp at time zone 'UTC' as from_ts, updated_at as to_ts from price_history),
a as (
  select q.venue, q.symbol, from_ts, to_ts, count(ts) as n, min(price) as lo, max(price) as hi,
         arg_min(ts, (price, ts)) as min_ts, arg_min(ts, (-price, ts)) as max_ts
  from q left join b on b.venue = q.venue and b.symbol = q.symbol and ts >= from_ts and ts < to_ts
  group by all)
select venue, symbol, from_ts, to_ts, n, trunc(lo * 1e4) / 1e4, min_ts, trunc(hi * 1e4) / 1e4, max_ts,
       case when lo <> 0 then trunc((1e4 * hi) / lo) / 1e4 end
from a
"""
