"""Batch analytic jobs over stored minute bars.

Each function takes a session and the folder holding ``minute_bars`` (and,
where needed, other tables), and returns the job's result. Jobs whose result
is a table others consume (the resolved bars, the dashboard, the late-row side
table) also write it, under ``out`` or a new work folder, and return the
written table. From the command line any job runs and writes its result as
Parquet; keyword parameters (limits, lengths, grains) are passed as
``--param name=value``::

    python -m marketbars.plans.analytics high_price_repeat_matches \
        --tables /data/bars --out /out/matches --param limit=2500
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import alerts, insights, outcomes, patterns, profiles, quality, rollups, trends, venues
from marketbars.operators.bars import PRICE, PRICE_VOLUME, TRADE, current_bars
from marketbars.plans.common import bars_of, output_dir, prepare
from marketbars.sinks.files import write_parquet
from marketbars.sources.tables import read_table

HIGH_PRICE = 2000.0
VERY_HIGH_PRICE = 10000.0
MATCH_CAP = 20


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "minute_bars")


def _written(spark: SparkSession, df: DataFrame, out: str | None, job: str) -> DataFrame:
    path = write_parquet(df, output_dir(spark, out, job))
    return spark.read.schema(df.schema).parquet(path)


# --- resolution ---------------------------------------------------------------

def bar_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one current row per series and minute, empty minutes kept."""
    return _written(spark, current_bars(_raw(spark, tables_dir)), out, "current_bars")


# --- alerts -------------------------------------------------------------------

def threshold_alerts(spark: SparkSession, tables_dir: str, mode: str = "any") -> DataFrame:
    """Clean bars where price, volume or turnover (or with ``mode="all"`` each) reaches its limit, with the measures named."""
    return alerts.threshold_alerts(bars_of(spark, tables_dir, TRADE), mode=mode)


def series_limit_alerts(spark: SparkSession, tables_dir: str, percent: int = 95) -> DataFrame:
    """Bars whose price, volume and turnover all reach the top of the series' own history."""
    return alerts.series_limit_alerts(bars_of(spark, tables_dir, TRADE), percent)


def change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose price, volume or turnover moved at least a limit from the previous bar."""
    return alerts.change_alerts(bars_of(spark, tables_dir, TRADE))


def change_alerts_lookback(spark: SparkSession, tables_dir: str, lookback: int = 3) -> DataFrame:
    """Change alerts against each of the last ``lookback`` values of a measure."""
    return alerts.change_alerts_lookback(bars_of(spark, tables_dir, TRADE), lookback=lookback)


def consecutive_high_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per run of consecutive bars above 10000, at the run's fifth bar."""
    return alerts.consecutive_matches(
        bars_of(spark, tables_dir, TRADE, by_day=True), F.col("price") > F.lit(VERY_HIGH_PRICE), 5
    )


def sustained_rise_alerts(spark: SparkSession, tables_dir: str, interval_minutes: int = 10) -> DataFrame:
    """Warn when a series' price kept rising, with no strict fall, for the interval."""
    return trends.sustained_trend_alerts(bars_of(spark, tables_dir, PRICE, by_day=True), "up", interval_minutes)


def sustained_fall_alerts(spark: SparkSession, tables_dir: str, interval_minutes: int = 10) -> DataFrame:
    """Warn when a series' price kept falling, with no strict rise, for the interval."""
    return trends.sustained_trend_alerts(bars_of(spark, tables_dir, PRICE, by_day=True), "down", interval_minutes)


def high_price_repeat_matches(spark: SparkSession, tables_dir: str, limit: float = HIGH_PRICE) -> DataFrame:
    """Shortest match of six bars above ``limit`` from each qualifying bar, gaps allowed."""
    return alerts.repeated_matches(bars_of(spark, tables_dir, TRADE, by_day=True), F.col("price") > F.lit(limit), 6)


def repeated_matches_all(spark: SparkSession, tables_dir: str, max_len: int = MATCH_CAP) -> DataFrame:
    """Every match of six to ``max_len`` bars above 2000, gaps allowed."""
    return alerts.repeated_matches(
        bars_of(spark, tables_dir, TRADE, by_day=True), F.col("price") > F.lit(HIGH_PRICE), 6, max_len
    )


def followed_by_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar above 2000 with the tenth later bar above 2000 (shortest match)."""
    return alerts.followed_by_matches(bars_of(spark, tables_dir, TRADE, by_day=True), n=10)


def followed_by_matches_all(spark: SparkSession, tables_dir: str, max_len: int = MATCH_CAP) -> DataFrame:
    """Every match of a bar above 2000 followed by ten to ``max_len - 1`` such bars."""
    return alerts.followed_by_matches(bars_of(spark, tables_dir, TRADE, by_day=True), n=10, max_len=max_len)


# --- profiles and trends -----------------------------------------------------

def minute_of_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and volume per minute of the hour, per year and overall."""
    return profiles.calendar_profile(bars_of(spark, tables_dir, PRICE_VOLUME), "minute_of_hour")


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and volume per UTC hour of the day, per year and overall."""
    return profiles.calendar_profile(bars_of(spark, tables_dir, PRICE_VOLUME), "hour_of_day")


def day_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and volume per day of the week (Monday first), per year and overall."""
    return profiles.calendar_profile(bars_of(spark, tables_dir, PRICE_VOLUME), "day_of_week")


def day_of_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and volume per day of the month, per year and overall."""
    return profiles.calendar_profile(bars_of(spark, tables_dir, PRICE_VOLUME), "day_of_month")


def hour_of_day_profile_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day profiles read in UTC+8, UTC-5 and UTC-8."""
    return profiles.hour_of_day_by_zone(bars_of(spark, tables_dir, PRICE_VOLUME))


def calendar_dashboard(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write all four calendar profiles as one table, from one read of the bars."""
    return _written(spark, profiles.calendar_dashboard(bars_of(spark, tables_dir, PRICE_VOLUME)), out, "calendar_dashboard")


def price_volume_trend(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    """Bars, mean price and mean and total volume per series and ``grain`` period."""
    return profiles.measure_trend(bars_of(spark, tables_dir, PRICE_VOLUME), "volume", grain)


def price_turnover_trend(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    """Bars, mean price and mean and total turnover per series and ``grain`` period."""
    return profiles.measure_trend(bars_of(spark, tables_dir, TRADE), "turnover", grain)


def yearly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean volume per bar for each series and year."""
    return profiles.yearly_volume(bars_of(spark, tables_dir, PRICE_VOLUME))


# --- insights ----------------------------------------------------------------

def price_volume_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of mean price and mean volume across the hours of the day."""
    return insights.price_volume_correlation(hour_of_day_profile(spark, tables_dir))


def profile_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of variation of mean volume across the hours of the day."""
    return insights.profile_dispersion(hour_of_day_profile(spark, tables_dir))


def profile_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-of-hour profile with slot-to-slot changes and local volume peaks."""
    return insights.profile_steps(minute_of_hour_profile(spark, tables_dir))


def profile_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two busiest and two quietest hours by mean volume, and the spread."""
    return insights.profile_extremes(hour_of_day_profile(spark, tables_dir))


def volume_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean volume change in the minute after a price rise, fall or standstill."""
    return insights.volume_response(bars_of(spark, tables_dir, PRICE_VOLUME))


def hour_of_day_profile_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean volume per hour of the day and quarter, with each hour's index and rank."""
    return profiles.hour_of_day_by_quarter(bars_of(spark, tables_dir, PRICE_VOLUME))


def price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily candles rebuilt from weighted prices."""
    return rollups.price_candles(bars_of(spark, tables_dir, TRADE, by_day=True))


def hour_timing_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result of trading each year on the cheapest and dearest hour of the year before."""
    bars = bars_of(spark, tables_dir, PRICE_VOLUME)
    return outcomes.hour_timing_backtest(bars, profiles.calendar_profile(bars, "hour_of_day"))


def trend_alert_outcomes(spark: SparkSession, tables_dir: str, minutes: int = 10) -> DataFrame:
    """Whether prices keep moving after sustained-trend warnings, against ordinary bars."""
    bars = bars_of(spark, tables_dir, PRICE)
    rises, falls = (trends.sustained_trend_alerts(bars, way, minutes) for way in ("up", "down"))
    return outcomes.trend_alert_outcomes(bars, rises, falls, minutes)


# --- patterns ----------------------------------------------------------------

def weekday_price_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How price moves over the week once the year's trend is taken out."""
    return patterns.weekday_price_pattern(bars_of(spark, tables_dir, PRICE))


def daily_pattern_breaks(spark: SparkSession, tables_dir: str, most: int = 4) -> DataFrame:
    """The months in which a series' daily volume pattern changed."""
    return patterns.daily_pattern_breaks(bars_of(spark, tables_dir, ["price", "volume"]), most)


def profile_credibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar profiles with intervals around their means."""
    return patterns.profile_credibility(bars_of(spark, tables_dir, ["price", "volume"]))


def venue_price_deviation(spark: SparkSession, tables_dir: str, tolerance_minutes: int = 5) -> DataFrame:
    """How far each venue's prices stray from the symbol's other venues."""
    return venues.venue_price_deviation(bars_of(spark, tables_dir, PRICE), tolerance_minutes)


# --- quality -----------------------------------------------------------------

def turnover_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose turnover is off volume times price, and the worst relative error."""
    return quality.turnover_audit(bars_of(spark, tables_dir, TRADE))


def ohlc_sanity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose open, high, low, close and price contradict each other."""
    return quality.ohlc_sanity_audit(bars_of(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, minutes, empty and missing minutes and time range of each stored series."""
    return quality.series_coverage(_raw(spark, tables_dir))


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of missing or empty minutes between consecutive clean bars."""
    return quality.feed_gaps(bars_of(spark, tables_dir, PRICE, by_day=True))


def late_row_audit(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the rows an hourly streaming rollup (10-minute delay) would drop."""
    return _written(spark, quality.late_rows(_raw(spark, tables_dir), 600, 3600), out, "late_rows")


JOBS = {
    name: fn
    for name, fn in list(globals().items())
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == __name__
    and name not in ("main",)
}


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main() -> None:
    from marketbars.plans.common import job_arguments, session_for

    args = job_arguments(
        "Run one analytic job over stored bars and write its result as Parquet.",
        ("job", {"choices": sorted(JOBS)}),
        ("--param", {"action": "append", "default": [], "help": "keyword parameter name=value"}),
    )
    params = dict(p.split("=", 1) for p in args.param)
    spark = session_for(args, args.job)
    result = JOBS[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    write_parquet(result, output_dir(spark, args.out, args.job))


if __name__ == "__main__":
    main()
