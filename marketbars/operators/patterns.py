"""Calendar patterns that spikes, trends and chance do not distort.

Quartiles by hour of the day come from small daily summaries, so any span of days is
answered without the bars. The weekly pattern is taken from day-to-day changes, which
a rising year leaves alone. Breaks cut a series' months where its daily rhythm
changed, and the credibility of a profile comes from how much its days differ.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import exact_mean, is_number, nan_to_null
from marketbars.operators.profiles import SLOTS, calendar_dashboard
from marketbars.schema import SERIES

#: Size of a quantile sketch: ranks are off by less than half a percent.
SKETCH = 800
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def hour_summaries(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Sketches of price and volume for each series, UTC day and hour, to be stored.

    A new day only adds rows of its own.
    """
    day = F.to_date("ts").alias("day")
    return bars.groupBy(*keys, day, F.hour("ts").alias("slot")).agg(
        F.count("*").alias("n"), F.count_if(is_number("volume")).alias("n_volume"),
        F.kll_sketch_agg_double("price", SKETCH).alias("price"),
        F.kll_sketch_agg_double(nan_to_null("volume"), SKETCH).alias("volume"),
    )


def hour_of_day_quartiles(summaries: DataFrame, spans: Sequence[int] = (30, 90, 365), keys: Sequence[str] = SERIES) -> DataFrame:
    """Quartiles of price and volume by hour over the last ``spans`` days of each series, from :func:`hour_summaries`."""
    last = summaries.groupBy(*keys).agg(F.max("day").alias("last"))
    spanned = summaries.join(last, list(keys)).withColumn("days", F.explode(F.array(*map(F.lit, spans))))
    merged = spanned.where(F.datediff("last", "day") < F.col("days")).groupBy(*keys, "days", "slot").agg(
        F.sum("n").alias("n"), F.sum("n_volume").alias("n_volume"),
        F.kll_merge_agg_double("price", SKETCH).alias("price"),
        # Hours without any volume hold empty sketches.
        F.kll_merge_agg_double(F.when(F.col("n_volume") > 0, F.col("volume")), SKETCH).alias("volume"),
    )
    rank = lambda c, q: F.when(F.col("n" if c == "price" else "n_volume") > 0, F.kll_sketch_get_quantile_double(c, F.lit(q)))
    return merged.select(*keys, "days", "slot", "n", *(rank(c, q).alias(f"{c}_{name}") for c in ("price", "volume") for name, q in QUARTILES.items()))


def weekday_price_pattern(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """How price moves over the week, without the trend: seven rows for each series and year, and over all years.

    ``change`` is the median of a weekday's mean price over the day before's, and
    ``n`` their number. ``pattern`` strings the seven changes together, after
    taking out their common growth; its geometric mean is 1. It is null if a
    weekday has no change. Days priced at or below 0 are left out.
    """
    keys = list(keys)
    days = bars.groupBy(*keys, F.to_date("ts").alias("day")).agg(exact_mean("price").alias("price"))
    before = lambda c: F.lag(c).over(Window.partitionBy(*keys).orderBy("day"))
    years = lambda: F.explode(F.array(F.year("day"), F.lit(None).cast("int"))).alias("year")
    changes = days.where("price > 0").select(*keys, "day", (F.col("price") / before("price")).alias("change"), before("day").alias("last"))
    found = changes.where(F.datediff("day", "last") == 1).select(*keys, years(), (F.weekday("day") + 1).alias("slot"), "change")
    medians = found.groupBy(*keys, "year", "slot").agg(F.count("*").alias("n"), F.median("change").alias("change"))
    frame = days.select(*keys, years()).distinct().withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(7))))
    same = [F.col(f"f.{k}") == F.col(f"m.{k}") for k in (*keys, "slot")]
    rows = frame.alias("f").join(medians.alias("m"), [*same, F.col("f.year").eqNullSafe(F.col("m.year"))], "left").select(
        *(f"f.{k}" for k in (*keys, "year", "slot")), F.coalesce("n", F.lit(0)).alias("n"), "change"
    )
    week = Window.partitionBy(*keys, "year")
    growth = F.ln("change") - F.avg(F.ln("change")).over(week)
    level = rows.withColumn("_level", F.sum(growth).over(week.orderBy("slot")))
    pattern = F.when(F.count("change").over(week) == 7, F.exp(F.col("_level") - F.avg("_level").over(week)))
    return level.select(*keys, "year", "slot", "n", "change", pattern.alias("pattern"))


def best_cuts(patterns: np.ndarray, most: int) -> list[tuple[list[int], float]]:
    """For 1 to ``most`` runs of neighbouring rows: where the runs start, and the least sum of squared distances to their means."""
    n = len(patterns)
    sums = np.vstack([np.zeros(patterns.shape[1]), np.cumsum(patterns, axis=0)])
    squares = np.append(0, np.cumsum((patterns**2).sum(axis=1)))

    def cost(start: np.ndarray, end: int) -> np.ndarray:
        return squares[end] - squares[start] - ((sums[end] - sums[start]) ** 2).sum(axis=-1) / (end - start)

    best = np.full((most + 1, n + 1), np.inf)
    best[0, 0], since = 0, np.zeros((most + 1, n + 1), int)
    for parts in range(1, most + 1):
        for end in range(parts, n + 1):
            starts = np.arange(parts - 1, end)
            errors = best[parts - 1, starts] + cost(starts, end)
            since[parts, end] = starts[np.argmin(errors)]
            best[parts, end] = errors.min()
    found = []
    for parts in range(1, most + 1):
        starts, end = [], n
        for left in range(parts, 0, -1):
            end = int(since[left, end])
            starts.insert(0, end)
        found.append((starts, float(best[parts, n]) if best[parts, n] >= 1e-9 else 0.0))
    return found


def daily_pattern_breaks(bars: DataFrame, most: int = 4, keys: Sequence[str] = SERIES) -> DataFrame:
    """Cut each series' months into 1 to ``most`` runs of like daily volume patterns.

    A month's pattern is the share of each UTC hour in its mean volumes. What one
    task gets of a series is a row for each month.
    """
    keys = list(keys)
    month = F.date_trunc("month", "ts").cast("date").alias("month")
    hours = bars.where(is_number("volume")).groupBy(*keys, month, F.hour("ts").alias("slot")).agg(exact_mean("volume").alias("v"))
    months = hours.groupBy(*keys, "month").agg(
        F.array(*(F.coalesce(F.max(F.when(F.col("slot") == h, F.col("v"))), F.lit(0.0)) for h in range(24))).alias("v")
    )
    names = [*keys, "parts", "part", "first_month", "last_month", "months", "error"]

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        volumes = np.array(rows["v"].tolist())
        rows, volumes = rows[volumes.sum(axis=1) > 0], volumes[volumes.sum(axis=1) > 0]
        found = []
        for starts, error in best_cuts(volumes / volumes.sum(axis=1, keepdims=True), min(most, len(rows))) if len(rows) else ():
            for part, (a, b) in enumerate(zip(starts, [*starts[1:], len(rows)]), 1):
                found.append((*key, len(starts), part, rows["month"].iloc[a], rows["month"].iloc[b - 1], b - a, error))
        return pd.DataFrame(found, columns=names)

    types = ", ".join(f"{k} {bars.schema[k].dataType.simpleString()}" for k in keys)
    return months.groupBy(*keys).applyInPandas(
        cut, f"{types}, parts int, part int, first_month date, last_month date, months long, error double"
    )


def profile_credibility(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The calendar profiles with standard errors and 95 % intervals of their means.

    Bars of one day resemble each other, so a mean is as good as its days agree:
    the error comes from the sums of whole days, not from single bars.
    """
    keys = list(keys)
    slots = F.explode(F.array(*(F.struct(F.lit(p).alias("profile"), f(F.col("ts")).cast("int").alias("slot")) for p, f in SLOTS.items())))
    number = {m: nan_to_null(m) for m in ("price", "volume")}
    days = bars.select(*keys, F.to_date("ts").alias("day"), slots.alias("p"), *(c.alias(m) for m, c in number.items())).groupBy(
        *keys, "day", "p.profile", "p.slot"
    ).agg(*(a(m).alias(f"{m}_{name}") for m in number for name, a in (("c", F.count), ("s", F.sum))))
    by_year = days.withColumn("year", F.explode(F.array(F.year("day"), F.lit(None).cast("int"))))
    point = ["profile", *keys, "year", "slot"]
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"m.{k}")) if k == "year" else F.col(f"d.{k}") == F.col(f"m.{k}") for k in point]
    means = calendar_dashboard(bars, keys).select(*point, "avg_price", "avg_volume")
    off = lambda m: F.sum((F.col(f"{m}_s") - F.col(f"{m}_c") * F.col(f"m.avg_{m}")) ** 2).alias(f"{m}_off")
    spread = by_year.alias("d").join(means.alias("m"), same).groupBy(*(f"m.{k}" for k in point), "avg_price", "avg_volume").agg(
        *(a for m in number for a in (off(m), F.sum(f"{m}_c").alias(f"{m}_n"), F.count_if(F.col(f"{m}_c") > 0).alias(f"{m}_days")))
    )
    columns = []
    for m in number:
        mean, d = F.col(f"avg_{m}"), F.col(f"{m}_days")
        error = F.when(d >= 2, F.sqrt(d / (d - 1) * F.col(f"{m}_off")) / F.col(f"{m}_n"))
        columns += [mean, d, error.alias(f"{m}_error"), (mean - 1.96 * error).alias(f"{m}_low"), (mean + 1.96 * error).alias(f"{m}_high")]
    return spread.select(*point, *columns)


# DuckDB statements over the clean bars ``b``.
WEEKDAY_PRICE_PATTERN_SQL = """
, d as (select venue, symbol, ts::date as day, avg(price::decimal(38, 12)) as price from b group by all),
c as (select venue, symbol, day, price / lag(price) over w as change, lag(day) over w as last
      from d where price > 0 window w as (partition by venue, symbol order by day)),
y as (select venue, symbol, unnest([year(day), null]) as year, isodow(day) as slot, change from c where day - last = 1),
m as (select venue, symbol, year, slot, count(*) as n, median(change) as change from y group by all),
f as (select distinct venue, symbol, unnest([year(day), null]) as year from d),
s as (select f.*, slot, coalesce(m.n, 0) as n, m.change
      from f cross join (select unnest(range(1, 8)) as slot) k
      left join m using (venue, symbol, slot) where m.year is not distinct from f.year or m.venue is null
      union
      select f.*, slot, 0, null from f cross join (select unnest(range(1, 8)) as slot) k
      where not exists (select 1 from m where m.venue = f.venue and m.symbol = f.symbol
                        and m.slot = k.slot and m.year is not distinct from f.year)),
l as (select *, count(change) over w as known, ln(change) - avg(ln(change)) over w as growth
      from s window w as (partition by venue, symbol, year)),
t as (select *, sum(growth) over (partition by venue, symbol, year order by slot) as level from l)
select venue, symbol, year, slot, n, change,
       case when known = 7 then exp(level - avg(level) over (partition by venue, symbol, year)) end
from t
"""

PROFILE_CREDIBILITY_SQL = """
, x as (
  select venue, symbol, ts::date as day, unnest([year(ts), null]) as year, price,
         case when isnan(volume) then null else volume end as volume,
         minute(ts) as minute_of_hour, hour(ts) as hour_of_day, isodow(ts) as day_of_week, day(ts) as day_of_month
  from b),
p as (unpivot x on minute_of_hour, hour_of_day, day_of_week, day_of_month into name profile value slot),
m as (select profile, venue, symbol, year, slot, avg(price) as mp, avg(volume) as mv from p group by all),
d as (select profile, venue, symbol, year, slot, day, count(price) as cp, sum(price) as sp, count(volume) as cv, sum(volume) as sv
      from p group by all),
e as (
  select m.profile, m.venue, m.symbol, m.year, m.slot, mp, mv,
         count(*) filter (where cp > 0) as dp, count(*) filter (where cv > 0) as dv,
         sqrt(sum((sp - cp * mp) ** 2)) / sum(cp) as ep, sqrt(sum((sv - cv * mv) ** 2)) / nullif(sum(cv), 0) as ev
  from m join d on m.profile = d.profile and m.venue = d.venue and m.symbol = d.symbol
    and m.slot = d.slot and m.year is not distinct from d.year
  group by all),
s as (select *, case when dp >= 2 then ep * sqrt(dp / (dp - 1)) end as p_error,
             case when dv >= 2 then ev * sqrt(dv / (dv - 1)) end as v_error from e)
select profile, venue, symbol, year, slot, mp, dp, p_error, mp - 1.96 * p_error, mp + 1.96 * p_error,
       mv, dv, v_error, mv - 1.96 * v_error, mv + 1.96 * v_error
from s
"""
