"""Sustained-trend warnings: a price that keeps rising (or falling) for a while.

Per series, in time order, with the previous price starting at ``seed``: a
strict rise arms a deadline ``ts + interval`` if none is armed; a strict fall
disarms; an equal price does nothing. An armed deadline fires when the series
has a row at or after it and no strict fall came after arming and at or
before it. Firing disarms, so a later strict rise re-arms. Each firing reports
the arming row's time, the deadline and the latest row at or before the
deadline. For ``direction="down"`` rises and falls swap roles.

The plan has no step that walks a series row by row. Falls cut a series into
*runs*. Nothing disarms within a run, so a rise can only fire if no fall comes
within the interval behind it; few can, and a window over one UTC day tells which.
Only those go on, grouped by run. There the first rise arms, and then each first
rise after the deadline before: every warning of a run follows from its list of
rises by one fold.

A deadline may lie in the next day, and a run may span several. So each day also
reports, to the run it belongs to: its first rows, the fall that ends a run from
an earlier day, and its last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.bars import CLEAN_BARS_SQL, DAY
from marketbars.operators.sequence import series_context
from marketbars.schema import SERIES


def sustained_trend_alerts(
    bars: DataFrame,
    direction: str = "up",
    interval_minutes: int = 10,
    seed: float | None = 0.0,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Sustained rise (``up``) or fall (``down``) warnings over clean bars.

    Returns ``[keys, armed_ts, fired_ts, last_ts]``. ``seed`` is the price
    before a series' first row (``None`` skips the first comparison).
    """
    keys = list(keys)
    if direction not in ("up", "down"):
        raise ValueError("direction must be 'up' or 'down'")
    interval = F.make_dt_interval(mins=F.lit(interval_minutes))
    day = F.col(DAY) if DAY in bars.columns else F.date_trunc("day", "ts")
    priced = bars.select(*keys, "ts", "price", day.alias(DAY), day.alias("_own_day"))
    before = F.col("prev.price")
    if seed is not None:
        before = F.coalesce(before, F.lit(float(seed)))
    change = F.col("price") - before if direction == "up" else before - F.col("price")
    moves = series_context(priced, keys, previous=["price"]).select(
        *keys, "ts", F.coalesce(change > 0, F.lit(False)).alias("_rise"), F.coalesce(change < 0, F.lit(False)).alias("_fall"),
        F.col("_own_day").alias(DAY), "_own_day",
    )
    rows = series_context(moves, keys, counts={"_run": F.col("_fall")})

    in_day = Window.partitionBy(*keys, "_own_day")
    until_deadline = f"""over (partition by {", ".join(f"`{k}`" for k in (*keys, "_own_day"))} order by ts
        range between current row and interval '{interval_minutes}' minute following)"""
    seen = rows.withColumns({
        # The row's own fall counts as well, so a rise sees only those behind it.
        "_falls": F.expr(f"count_if(_fall) {until_deadline}"),
        "_last": F.expr(f"max(ts) {until_deadline}"),
        "_fallen": F.count_if("_fall").over(in_day.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)),
        "_day_last": F.max("ts").over(in_day),
    })
    deadline = F.col("ts") + interval
    arm = F.struct("ts", "_last", (F.col("_day_last") >= deadline).alias("sure"))
    reports = seen.select(
        *keys,
        (F.col("_run") - F.col("_fall").cast("int")).alias("_run"),  # a fall reports to the run that it ends
        F.when(F.col("_rise") & (F.col("_falls") == 0), arm).alias("arm"),
        F.when(F.col("_fall") & (F.col("_fallen") == 1), F.col("ts")).alias("end"),
        F.when(~F.col("_fall") & (F.col("ts") == F.col("_day_last")), F.col("ts")).alias("last"),
        F.when(~F.col("_fall") & (F.col("ts") <= F.col("_own_day") + interval), F.col("ts")).alias("early"),
    ).where("arm is not null or end is not null or last is not null or early is not null")
    runs = reports.groupBy(*keys, "_run").agg(
        F.sort_array(F.collect_list("arm")).alias("arms"), F.min("end").alias("end"), F.max("last").alias("last"),
        F.collect_list("early").alias("early"),
    )

    def fires(a: Column) -> Column:
        """A later row is known, and no fall up to the deadline."""
        due = a["ts"] + interval
        return a["sure"] | F.coalesce(F.col("end") > due, F.col("last") >= due, F.lit(False))

    def armed(found: Column, a: Column) -> Column:
        free = (F.size(found) == 0) | (a["ts"] > F.element_at(found, -1)["ts"] + interval)
        return F.when(free, F.concat(found, F.array(a))).otherwise(found)

    arms = F.filter("arms", fires)
    none = F.slice("arms", 1, 0)
    fired = runs.where(F.size("arms") > 0).select(*keys, "early", F.explode(F.aggregate(arms, none, armed)).alias("a"))
    due = F.col("a.ts") + interval
    return fired.select(
        *keys, F.col("a.ts").alias("armed_ts"), due.alias("fired_ts"),
        F.greatest("a._last", F.array_max(F.filter("early", lambda t: t <= due))).alias("last_ts"),
    )


def sustained_trend_plain(prices: list[tuple[int, float]], direction: str = "up",
                              interval: int = 600, seed: float | None = 0.0):
    """Plain state machine over one series' ``(epoch seconds, price)`` rows.

    The direct reading of the rule, used to check the distributed plan.
    """
    sign = 1 if direction == "up" else -1
    armed = None
    out = []
    prev = seed
    last = None
    for t, p in sorted(prices):
        if armed is not None:
            deadline = armed + interval
            if deadline < t or (deadline == t and not (prev is not None and sign * (p - prev) < 0)):
                out.append((armed, deadline, t if deadline == t else last))
                armed = None
                if deadline == t:
                    prev, last = p, t
                    continue
        if prev is not None and sign * (p - prev) < 0:
            armed = None
        elif prev is not None and sign * (p - prev) > 0 and armed is None:
            armed = t
        prev, last = p, t
    return out


# DuckDB statement of the warnings over the clean bars ``b``: a recursive walk
# along each series, one row per step, carrying the previous price, the armed
# time and the last row's time. ``{rise}`` and ``{fall}`` compare the row's
# price (``r.price``) with the previous one (``s.prev``).
SUSTAINED_TREND_SQL_TEMPLATE = """
, r as (select venue, symbol, ts, price,
               row_number() over (partition by venue, symbol order by ts) as rn from b),
s as (
  select venue, symbol, rn, ts, price as prev,
         case when {first_rise} then ts end as armed,
         ts as last_ts,
         null::timestamptz as f_armed, null::timestamptz as f_deadline, null::timestamptz as f_last
  from r where rn = 1
  union all
  select r.venue, r.symbol, r.rn, r.ts, r.price,
    case
      when s.armed is not null and s.armed + interval 10 minute = r.ts and not ({fall}) then null
      when {fall} then null
      when {rise} and (case when s.armed is not null
                            and (s.armed + interval 10 minute < r.ts
                                 or (s.armed + interval 10 minute = r.ts and not ({fall})))
                            then null else s.armed end) is null then r.ts
      when s.armed is not null
           and (s.armed + interval 10 minute < r.ts
                or (s.armed + interval 10 minute = r.ts and not ({fall}))) then null
      else s.armed
    end,
    r.ts,
    case when s.armed is not null and (s.armed + interval 10 minute < r.ts
         or (s.armed + interval 10 minute = r.ts and not ({fall}))) then s.armed end,
    case when s.armed is not null and (s.armed + interval 10 minute < r.ts
         or (s.armed + interval 10 minute = r.ts and not ({fall}))) then s.armed + interval 10 minute end,
    case when s.armed is not null and (s.armed + interval 10 minute < r.ts
         or (s.armed + interval 10 minute = r.ts and not ({fall})))
         then (case when s.armed + interval 10 minute = r.ts then r.ts else s.last_ts end) end
  from s join r on r.venue = s.venue and r.symbol = s.symbol and r.rn = s.rn + 1
)
select venue, symbol, f_armed as armed_ts, f_deadline as fired_ts, f_last as last_ts
from s where f_armed is not null
"""
SUSTAINED_RISE_SQL = SUSTAINED_TREND_SQL_TEMPLATE.format(
    rise="r.price > s.prev", fall="r.price < s.prev", first_rise="price > 0.0"
)
SUSTAINED_FALL_SQL = SUSTAINED_TREND_SQL_TEMPLATE.format(
    rise="r.price < s.prev", fall="r.price > s.prev", first_rise="price < 0.0"
)

# Complete statements: the clean bars as a recursive query's first part.
SUSTAINED_RISE_ALERTS_SQL = CLEAN_BARS_SQL.replace("with b as", "with recursive b as", 1) + SUSTAINED_RISE_SQL
SUSTAINED_FALL_ALERTS_SQL = CLEAN_BARS_SQL.replace("with b as", "with recursive b as", 1) + SUSTAINED_FALL_SQL
