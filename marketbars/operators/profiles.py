"""Calendar profiles and trends of price and volume.

A profile averages price and volume by calendar position (minute of the hour,
hour of the day, day of the week, day of the month), per series and year and
over all years. Bars are aggregated once per ``(series, year, slot)`` into
exact decimal sums; the all-years rows are then summed from that small table
instead of from the bars, so each bar is read and shuffled once however many
levels are reported. Means are exact, so they do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import is_number, iso_weekday, shifted_by_zone, try_ratio
from marketbars.functions.numeric import SUM_DECIMAL
from marketbars.schema import SERIES

# Slot of each dashboard profile, as a function of the (possibly shifted) time.
SLOTS = {
    "minute_of_hour": lambda t: F.minute(t),
    "hour_of_day": lambda t: F.hour(t),
    "day_of_week": lambda t: iso_weekday(t),
    "day_of_month": lambda t: F.dayofmonth(t),
}

ZONES = ("UTC+8", "UTC-5", "UTC-8")


def _valid(c: str) -> Column:
    return F.when(is_number(c), F.col(c))


def _sums(measures: Sequence[str]) -> list[Column]:
    out = [F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast(SUM_DECIMAL)).alias("_sp")]
    for m in measures:
        out += [
            F.sum(_valid(m).cast(SUM_DECIMAL)).alias(f"_s_{m}"),
            F.count(_valid(m)).alias(f"_n_{m}"),
        ]
    return out


def _merge(measures: Sequence[str]) -> list[Column]:
    out = [F.sum("n").alias("n"), F.sum("_sp").alias("_sp")]
    for m in measures:
        out += [F.sum(f"_s_{m}").alias(f"_s_{m}"), F.sum(f"_n_{m}").alias(f"_n_{m}")]
    return out


def _mean(total: str, count: str) -> Column:
    return F.when(
        F.col(count) > 0, (F.col(total) / F.col(count).cast("decimal(20,0)")).cast("double")
    )


def _finish(df: DataFrame, group: Sequence[str], measures: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    cols = [*group, F.col("n").cast("long").alias("n"), _mean("_sp", "n").alias("avg_price")]
    for m in measures:
        cols.append(_mean(f"_s_{m}", f"_n_{m}").alias(f"avg_{m}"))
    for m in extra:
        cols.append(F.col(f"_s_{m}").cast("double").alias(f"sum_{m}"))
    return df.select(*cols)


def _profile_table(
    tagged: DataFrame, tags: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Per-year and all-years rows of a table with ``year`` and ``slot`` columns."""
    keys = list(keys)
    per_year = tagged.groupBy(*tags, *keys, "year", "slot").agg(*_sums(["volume"]))
    all_years = (
        per_year.groupBy(*tags, *keys, "slot")
        .agg(*_merge(["volume"]))
        .withColumn("year", F.lit(None).cast("int"))
    )
    both = per_year.unionByName(all_years)
    return _finish(both, [*tags, *keys, "year", "slot"], ["volume"])


def calendar_profile(
    bars: DataFrame,
    profile: str = "hour_of_day",
    tz: str | None = None,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """``[keys, year, slot, n, avg_price, avg_volume]`` for one calendar profile.

    ``year`` is null on the all-years rows. ``tz`` reads the calendar in
    another zone (both slot and year move with it).
    """
    t = F.col("ts") if tz is None else shifted_by_zone("ts", tz)
    tagged = bars.select(
        *keys,
        F.year(t).alias("year"),
        SLOTS[profile](t).cast("int").alias("slot"),
        "price",
        "volume",
    )
    return _profile_table(tagged, [], keys)


def hour_of_day_by_quarter(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean volume per UTC hour of the day for each quarter, to see busy hours drift.

    ``volume_index`` compares an hour with the mean of the quarter's hours, and
    ``volume_rank`` is 1 for the busiest one; of equal hours the earlier is first.
    Bars without a volume take no part.
    """
    quarter = F.date_trunc("quarter", "ts").cast("date").alias("quarter")
    hours = bars.where(is_number("volume")).groupBy(*keys, quarter, F.hour("ts").alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("volume").cast(SUM_DECIMAL)).alias("_sv")
    ).select(*keys, "quarter", "slot", "n", _mean("_sv", "n").alias("avg_volume"))
    day = Window.partitionBy(*keys, "quarter")
    return hours.withColumns({
        "volume_index": try_ratio(F.col("avg_volume"), F.avg("avg_volume").over(day)),
        "volume_rank": F.row_number().over(day.orderBy(F.desc("avg_volume"), "slot")),
    })


def calendar_dashboard(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """All four calendar profiles in one pass, tagged by ``profile``.

    Each bar is expanded into its four ``(profile, slot)`` pairs in the same
    stage that reads it, and one aggregation computes every profile.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("profile"), fn(F.col("ts")).cast("int").alias("slot"))
                  for name, fn in SLOTS.items()])
    )
    tagged = bars.select(*keys, F.year("ts").alias("year"), "price", "volume", pairs.alias("_p")).select(
        "_p.profile", *keys, "year", "_p.slot", "price", "volume"
    )
    return _profile_table(tagged, ["profile"], keys)


def hour_of_day_by_zone(
    bars: DataFrame, zones: Sequence[str] = ZONES, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Hour-of-day profiles read in each of ``zones``, tagged by ``zone``."""
    zone = F.explode(F.array(*[F.lit(z) for z in zones])).alias("zone")
    shifted = bars.select(*keys, "price", "volume", "ts", zone).withColumn(
        "_t", F.from_utc_timestamp("ts", F.col("zone"))
    )
    tagged = shifted.select(
        "zone", *keys, F.year("_t").alias("year"), F.hour("_t").alias("slot"), "price", "volume"
    )
    return _profile_table(tagged, ["zone"], keys)


def measure_trend(
    bars: DataFrame, measure: str = "volume", grain: str = "day", keys: Sequence[str] = SERIES
) -> DataFrame:
    """Per series and period: bars, mean price, and mean and total of ``measure``.

    The mean and total of the measure use only bars where it is a number and
    are null when there are none.
    """
    period = F.date_trunc(grain, "ts").cast("date").alias("period")
    agg = bars.groupBy(*keys, period).agg(*_sums([measure]))
    out = _finish(agg, [*keys, "period"], [measure], extra=[measure])
    return out.withColumn(
        f"sum_{measure}", F.when(F.col(f"avg_{measure}").isNotNull(), F.col(f"sum_{measure}"))
    )


def yearly_volume(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean volume per bar for each series and UTC year, over bars with a volume."""
    return (
        bars.filter(is_number("volume"))
        .groupBy(*keys, F.year("ts").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("volume").cast(SUM_DECIMAL)).alias("_sv"),
        )
        .select(*keys, "year", "n", _mean("_sv", "n").alias("avg_volume"))
    )


PROFILE_SQL_TEMPLATE = """
select venue, symbol, {year}::int as year, {slot}::int as slot, count(*) as n,
       avg(price) as avg_price,
       avg(case when not isnan(volume) then volume end) as avg_volume
from b
group by grouping sets ((venue, symbol, {year}, {slot}), (venue, symbol, {slot}))
"""

# DuckDB statements of the same results over the clean bars ``b``.
MINUTE_OF_HOUR_PROFILE_SQL = PROFILE_SQL_TEMPLATE.format(year="year(ts)", slot="minute(ts)")
HOUR_OF_DAY_PROFILE_SQL = PROFILE_SQL_TEMPLATE.format(year="year(ts)", slot="hour(ts)")
DAY_OF_WEEK_PROFILE_SQL = PROFILE_SQL_TEMPLATE.format(year="year(ts)", slot="isodow(ts)")
DAY_OF_MONTH_PROFILE_SQL = PROFILE_SQL_TEMPLATE.format(year="year(ts)", slot="day(ts)")

HOUR_OF_DAY_BY_ZONE_SQL = """
, z as (
  select zone, venue, symbol, price, volume,
         ts + (case zone when 'UTC+8' then 8 when 'UTC-5' then -5 else -8 end) * interval 1 hour as t
  from b, (values ('UTC+8'), ('UTC-5'), ('UTC-8')) zones(zone))
select zone, venue, symbol, year(t)::int as year, hour(t)::int as slot, count(*) as n,
       avg(price) as avg_price,
       avg(case when not isnan(volume) then volume end) as avg_volume
from z
group by grouping sets ((zone, venue, symbol, year(t), hour(t)), (zone, venue, symbol, hour(t)))
"""

CALENDAR_DASHBOARD_SQL = """
, p as (
  select 'minute_of_hour' as profile, venue, symbol, year(ts) as y, minute(ts) as s, price, volume from b
  union all select 'hour_of_day', venue, symbol, year(ts), hour(ts), price, volume from b
  union all select 'day_of_week', venue, symbol, year(ts), isodow(ts), price, volume from b
  union all select 'day_of_month', venue, symbol, year(ts), day(ts), price, volume from b)
select profile, venue, symbol, y::int as year, s::int as slot, count(*) as n,
       avg(price) as avg_price,
       avg(case when not isnan(volume) then volume end) as avg_volume
from p
group by grouping sets ((profile, venue, symbol, y, s), (profile, venue, symbol, s))
"""

HOUR_OF_DAY_BY_QUARTER_SQL = """
, q as (
  select venue, symbol, date_trunc('quarter', ts)::date as quarter, hour(ts)::int as slot, count(*) as n,
         (sum(volume::decimal(38,18)) / count(*))::double as avg_volume
  from b where volume is not null and not isnan(volume) group by all)
select *, case when avg(avg_volume) over d != 0 then avg_volume / avg(avg_volume) over d end as volume_index,
       (row_number() over (partition by venue, symbol, quarter order by avg_volume desc, slot))::int as volume_rank
from q window d as (partition by venue, symbol, quarter)
"""

TREND_SQL_TEMPLATE = """
select venue, symbol, ts::date as period, count(*) as n, avg(price) as avg_price,
       avg(case when not isnan({m}) then {m} end) as avg_{m},
       sum(case when not isnan({m}) then {m} end) as sum_{m}
from b group by venue, symbol, ts::date
"""
PRICE_VOLUME_TREND_SQL = TREND_SQL_TEMPLATE.format(m="volume")
PRICE_TURNOVER_TREND_SQL = TREND_SQL_TEMPLATE.format(m="turnover")

YEARLY_VOLUME_SQL = """
select venue, symbol, year(ts)::int as year, count(*) as n, avg(volume) as avg_volume
from b where volume is not null and not isnan(volume)
group by venue, symbol, year(ts)
"""
