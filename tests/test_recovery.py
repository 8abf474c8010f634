"""Results that once depended on defaults, on rounding or on how Spark plans a query."""

from __future__ import annotations

import datetime as dt
import os
from fractions import Fraction

from pyspark.sql import functions as F

from marketbars.functions import exact_mean
from marketbars.operators.rollups import hourly_prices
from marketbars.operators.bars import clean_bars
from marketbars.plans.incremental import read_rollup, refresh_hourly_rollup

BAR = (
    "venue string, symbol string, ts timestamp, open double, high double, low double, close double,"
    " volume double, turnover double, price double, ingest_ts timestamp"
)


def bar(ts, price, arrived):
    return ("V", "S", ts, *[price] * 4, 1.0, price, price, arrived)


def test_a_day_that_loses_its_only_bar_leaves_the_rollup(spark, tmp_path):
    day, other = dt.datetime(2020, 1, 1, 5), dt.datetime(2020, 1, 2, 5)
    first = [bar(day, 3.0, other), bar(other, 4.0, other)]
    later = [*first, bar(day, float("nan"), other + dt.timedelta(hours=1))]
    for rows in (first, later):
        bars = spark.createDataFrame(rows, BAR)
        refresh_hourly_rollup(spark, bars, str(tmp_path / "store"))
        full = hourly_prices(clean_bars(bars))
        assert sorted(read_rollup(spark, str(tmp_path / "store")).collect()) == sorted(full.collect())


def test_means_are_the_nearest_double(spark):
    cases = [[0.0001, 0.0003], [0.1] * 10, [1e9 + 0.1, 1e-6, 7.3], [-2.5, 1.1, 0.3], [43210.12345678, 0.57]]
    rows = [(i, x) for i, values in enumerate(cases) for x in values]
    got = spark.createDataFrame(rows, "i int, x double").groupBy("i").agg(exact_mean("x").alias("m")).orderBy("i").collect()
    assert [r.m for r in got] == [float(sum(map(Fraction, values)) / len(values)) for values in cases]
