"""Batch analytics against DuckDB statements of the same results.

Each analytic is computed by Spark over the test tables and compared, row for
row, with the result of its DuckDB statement over the same Parquet files.
Truncated prices are compared exactly; other doubles to a relative 1e-9,
since Spark sums exactly and DuckDB in floating point.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from bar_tables import duck_for
from marketbars.operators import outcomes, profiles, ranks, trends
from marketbars.operators.bars import CLEAN_BARS_SQL
from marketbars.plans import analytics

HOUR_PROFILE = ", hp as (" + profiles.HOUR_OF_DAY_PROFILE_SQL + ")"
MINUTE_PROFILE = ", mp as (" + profiles.MINUTE_OF_HOUR_PROFILE_SQL + ")"


def test_change_alerts_lookback_against_brute_force(spark, sf001):
    job = analytics.change_alerts_lookback
    got = job(spark, sf001, lookback=3).collect()
    rows = duck_for(sf001).execute(
        CLEAN_BARS_SQL + " select venue, symbol, ts, price, volume, turnover from b order by ts"
    ).fetchall()
    limits = {"price": 150.0, "volume": 150.0, "turnover": 15000.0}
    history = {}
    expected = []
    for venue, symbol, ts, price, volume, turnover in rows:
        for m, value in (("price", price), ("volume", volume), ("turnover", turnover)):
            if value is None or value != value:
                continue
            past = history.setdefault((venue, symbol, m), [])
            for lag, prev in enumerate(reversed(past[-3:]), start=1):
                if abs(value - prev) >= limits[m]:
                    expected.append((venue, symbol, ts, m, lag, prev, value, value - prev))
            past.append(value)
    assert len(got) > 0
    assert_same_rows(got, expected, exact=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trend_alert_outcomes(spark, scale):
    from bar_tables import data_dir

    tables = data_dir(scale)
    con = duck_for(tables)
    con.execute("create table rises as " + trends.SUSTAINED_RISE_ALERTS_SQL)
    con.execute("create table falls as " + trends.SUSTAINED_FALL_ALERTS_SQL)
    expected = con.execute(CLEAN_BARS_SQL + outcomes.TREND_ALERT_OUTCOMES_SQL).fetchall()
    assert_same_rows(analytics.trend_alert_outcomes(spark, tables).collect(), expected)


def test_median_and_limit_of_a_long_series(spark):
    # 30,001 rows are ranked through a bracket, 4 rows as a whole.
    long = spark.range(30_001).selectExpr("'long' as k", "cast((id * 7919) % 30001 as double) as v")
    rows = long.union(spark.createDataFrame([("short", 1.0), ("short", 1.0), ("short", 2.0), ("short", 9.0)], "k string, v double"))
    assert sorted(map(tuple, ranks.medians(rows, ["k"], "v").collect())) == [("long", 30_001, 15_000.0), ("short", 4, 1.5)]
    limit = ranks.ranked_values(rows, ["k"], "v", 0.95, {"limit": ranks.F.expr("(n * 95 + 99) div 100")})
    assert sorted(map(tuple, limit.collect())) == [("long", 30_001, 28_500.0), ("short", 4, 9.0)]
