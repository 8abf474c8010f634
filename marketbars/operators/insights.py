"""Measurements behind the dashboard's written findings.

The findings (volume falls after the hour, price and volume move inversely
across the day, some hours are far busier than others) are turned into
numbers computed from profiles. A profile has at most 60 slots per series and
year, so windows over ``(series, year)`` here are small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import exact_mean, is_number, try_ratio
from marketbars.schema import SERIES


def price_volume_correlation(profile: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Sample correlation of mean price and mean volume across a profile's slots.

    Null when fewer than two slots or when either series of means is
    constant. Spelled out as covariance over deviations so that a constant
    column gives null rather than an error.
    """
    p = profile.filter(F.col("avg_volume").isNotNull())
    agg = p.groupBy(*keys, "year").agg(
        F.count(F.lit(1)).alias("slots"),
        F.covar_samp("avg_price", "avg_volume").alias("_cov"),
        F.stddev_samp("avg_price").alias("_sp"),
        F.stddev_samp("avg_volume").alias("_sv"),
    )
    corr = F.when(F.col("slots") >= 2, try_ratio(F.col("_cov"), F.col("_sp") * F.col("_sv")))
    return agg.select(*keys, "year", "slots", corr.alias("corr"))


def profile_dispersion(profile: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Coefficient of variation of mean volume across a profile's slots."""
    p = profile.filter(F.col("avg_volume").isNotNull())
    agg = p.groupBy(*keys, "year").agg(
        F.stddev_pop("avg_volume").alias("_sd"), F.avg("avg_volume").alias("_mean")
    )
    return agg.select(*keys, "year", try_ratio(F.col("_sd"), F.col("_mean")).alias("volume_cv"))


def profile_steps(profile: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Slot-to-slot relative changes and local volume peaks, wrapping at the ends.

    The neighbour before the lowest slot is the highest slot and the one after
    the highest is the lowest. A slot is a local peak when its mean volume is
    above both neighbours'; with a single slot nothing is a peak.
    """
    group = Window.partitionBy(*keys, "year")
    ordered = group.orderBy("slot")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def before(c: str):
        return F.when(F.lag("slot").over(ordered).isNull(), F.last(c).over(whole)).otherwise(
            F.lag(c).over(ordered)
        )

    def after(c: str):
        return F.when(F.lead("slot").over(ordered).isNull(), F.first(c).over(whole)).otherwise(
            F.lead(c).over(ordered)
        )

    def change(c: str, prev: str):
        return F.when(
            F.col(prev).isNotNull() & (F.col(prev) != 0), F.col(c) / F.col(prev) - 1
        )

    steps = profile.select(
        *keys, "year", "slot", "n", "avg_price", "avg_volume",
        before("avg_price").alias("_pp"),
        before("avg_volume").alias("_pv"),
        after("avg_volume").alias("_nv"),
        F.count(F.lit(1)).over(group).alias("_slots"),
    )
    peak = (
        (F.col("_slots") > 1)
        & F.coalesce(
            (F.col("avg_volume") > F.col("_pv")) & (F.col("avg_volume") > F.col("_nv")), F.lit(False)
        )
    )
    return steps.select(
        *keys, "year", "slot", "n", "avg_price", "avg_volume",
        change("avg_price", "_pp").alias("price_change"),
        change("avg_volume", "_pv").alias("volume_change"),
        peak.alias("is_local_peak"),
    )


def profile_extremes(
    profile: DataFrame, k: int = 2, keys: Sequence[str] = SERIES, measure: str = "avg_volume"
) -> DataFrame:
    """The ``k`` highest and ``k`` lowest slots by ``measure``, and the spread.

    Ties go to the lower slot. ``spread = max / min - 1`` over all the group's
    slots, null when the minimum is 0. Slots where the measure is null are
    ignored.
    """
    p = profile.filter(F.col(measure).isNotNull())
    group = Window.partitionBy(*keys, "year")
    sides = F.explode(F.array(F.lit("high"), F.lit("low"))).alias("side")
    ranked = p.select(
        *keys, "year", "slot", F.col(measure).alias("_m"), sides,
        F.max(measure).over(group).alias("_max"),
        F.min(measure).over(group).alias("_min"),
    )
    order = Window.partitionBy(*keys, "year", "side").orderBy(
        F.when(F.col("side") == "high", -F.col("_m")).otherwise(F.col("_m")),
        F.col("slot"),
    )
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(
            *keys, "year", "side", F.col("rank").cast("int").alias("rank"), "slot",
            F.col("_m").alias("value"),
            F.when(F.col("_min") != 0, F.col("_max") / F.col("_min") - 1).alias("spread"),
        )
    )


def volume_response(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean volume change in the minute after a price rise, fall or standstill.

    A bar ``b`` counts when bars exist exactly one minute before (``p``) and
    after (``q``) and ``b`` and ``q`` have a volume. Rather than joining the
    bars to themselves twice, every bar is sent to the three minutes it is a
    neighbour of, tagged by role, and one aggregation on ``(series, minute)``
    assembles each triple: one shuffle, on a key that is unique per series
    and minute and so cannot be skewed.
    """
    roles = F.explode(
        F.array(
            F.struct(F.lit("b").alias("role"), F.col("ts").alias("anchor")),
            F.struct(F.lit("p").alias("role"), (F.col("ts") + F.expr("interval 1 minute")).alias("anchor")),
            F.struct(F.lit("q").alias("role"), (F.col("ts") - F.expr("interval 1 minute")).alias("anchor")),
        )
    )
    tagged = bars.select(*keys, "price", "volume", roles.alias("_r")).select(
        *keys, "_r.role", "_r.anchor", "price", "volume"
    )

    def pick(role: str, c: str):
        return F.max(F.when(F.col("role") == role, F.col(c)))

    def has(role: str):
        return F.max(F.when(F.col("role") == role, F.lit(1)))

    triples = tagged.groupBy(*keys, "anchor").agg(
        has("b").alias("_hb"), has("p").alias("_hp"), has("q").alias("_hq"),
        pick("p", "price").alias("p_price"),
        pick("b", "price").alias("b_price"),
        pick("b", "volume").alias("b_volume"),
        pick("q", "volume").alias("q_volume"),
    )
    usable = triples.filter(
        (F.col("_hb") == 1) & (F.col("_hp") == 1) & (F.col("_hq") == 1)
        & is_number("b_volume") & is_number("q_volume")
    )
    return (
        usable.select(
            *keys,
            F.year("anchor").alias("year"),
            F.signum(F.col("b_price") - F.col("p_price")).cast("int").alias("price_direction"),
            (F.col("q_volume") - F.col("b_volume")).alias("_dv"),
        )
        .groupBy(*keys, "year", "price_direction")
        .agg(F.count(F.lit(1)).alias("n"), exact_mean("_dv").alias("avg_next_volume_change"))
    )


# DuckDB statements of the same results. ``hp`` is the hour-of-day profile and
# ``mp`` the minute-of-hour profile, defined ahead of these.
PRICE_VOLUME_CORRELATION_SQL = """
select venue, symbol, year, count(*) as slots,
       case when count(*) >= 2 and stddev_samp(avg_price) * stddev_samp(avg_volume) != 0
            then covar_samp(avg_price, avg_volume) / (stddev_samp(avg_price) * stddev_samp(avg_volume))
       end as corr
from hp where avg_volume is not null group by venue, symbol, year
"""

PROFILE_DISPERSION_SQL = """
select venue, symbol, year,
       case when avg(avg_volume) != 0 then stddev_pop(avg_volume) / avg(avg_volume) end as volume_cv
from hp where avg_volume is not null group by venue, symbol, year
"""

PROFILE_STEPS_SQL = """
, s as (
  select *,
    coalesce(lag(avg_price) over w, last(avg_price) over wa) as pp,
    case when lag(slot) over w is null then last(avg_volume) over wa else lag(avg_volume) over w end as pv,
    case when lead(slot) over w is null then first(avg_volume) over wa else lead(avg_volume) over w end as nv,
    count(*) over (partition by venue, symbol, year) as cnt
  from mp
  window w as (partition by venue, symbol, year order by slot),
         wa as (partition by venue, symbol, year order by slot
                rows between unbounded preceding and unbounded following))
select venue, symbol, year, slot, n, avg_price, avg_volume,
  case when pp is not null and pp != 0 then avg_price / pp - 1 end as price_change,
  case when pv is not null and pv != 0 then avg_volume / pv - 1 end as volume_change,
  coalesce(cnt > 1 and avg_volume > pv and avg_volume > nv, false) as is_local_peak
from s
"""

PROFILE_EXTREMES_SQL = """
, h as (select * from hp where avg_volume is not null),
r as (
  select venue, symbol, year, 'high' as side,
         row_number() over (partition by venue, symbol, year order by avg_volume desc, slot) as rank,
         slot, avg_volume as value,
         max(avg_volume) over (partition by venue, symbol, year) as mx,
         min(avg_volume) over (partition by venue, symbol, year) as mn
  from h
  union all
  select venue, symbol, year, 'low',
         row_number() over (partition by venue, symbol, year order by avg_volume, slot),
         slot, avg_volume,
         max(avg_volume) over (partition by venue, symbol, year),
         min(avg_volume) over (partition by venue, symbol, year)
  from h)
select venue, symbol, year, side, rank::int as rank, slot, value,
       case when mn != 0 then mx / mn - 1 end as spread
from r where rank <= 2
"""

VOLUME_RESPONSE_SQL = """
select b1.venue, b1.symbol, year(b1.ts)::int as year,
       sign(b1.price - p.price)::int as price_direction, count(*) as n,
       avg(q.volume - b1.volume) as avg_next_volume_change
from b b1
join b p on p.venue = b1.venue and p.symbol = b1.symbol and p.ts = b1.ts - interval 1 minute
join b q on q.venue = b1.venue and q.symbol = b1.symbol and q.ts = b1.ts + interval 1 minute
where b1.volume is not null and not isnan(b1.volume) and q.volume is not null and not isnan(q.volume)
group by b1.venue, b1.symbol, year(b1.ts), sign(b1.price - p.price)
"""
