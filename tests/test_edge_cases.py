"""Small hand-built bars for the edge cases of each operator.

The four bars below are one-minute bars across an hour,
a day and a week boundary (Sunday 23:57 to Monday 00:00 UTC); the other
inputs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from marketbars.operators import rollups
from marketbars.plans.exports import calendar_parts

UTC = dt.timezone.utc
NAN = float("nan")

# epoch seconds, open, high, low, close, volume, turnover, price
#: Made up for the test: three bars before a Sunday's midnight, one after it.
GOLDEN = [
    (1615161420, 250.5, 252.0, 249.5, 251.0, 2.0, 500.2469, 250.12345),
    (1615161480, 251.0, 252.5, 250.5, 252.0, 4.0, 1006.0, 251.5),
    (1615161540, 252.0, 252.0, 249.0, 249.5, 1.0, 249.87654, 249.87654),
    (1615161600, 249.5, 250.5, 249.5, 250.5, 8.0, 2000.00072, 250.00009),
]


def bars(spark, rows):
    return spark.createDataFrame(
        [
            ("V", "S", dt.datetime.fromtimestamp(e, UTC), *[float(x) for x in (o, h, lo, c, v, t, p)])
            for e, o, h, lo, c, v, t, p in rows
        ],
        "venue string, symbol string, ts timestamp, open double, high double, low double, close double,"
        " volume double, turnover double, price double",
    )


def priced(spark, prices, start=0, step=60, volume=1.0, turnover=1.0):
    return bars(spark, [(start + i * step, p, p, p, p, volume, turnover, p) for i, p in enumerate(prices)])


def minute(e):
    return dt.datetime.fromtimestamp(e, UTC).replace(tzinfo=None)


def test_minute_prices_truncate(spark):
    got = [r.price for r in rollups.minute_prices(bars(spark, GOLDEN)).orderBy("time").collect()]
    assert got == [250.1234, 251.5, 249.8765, 250.0]
    edge = [r.price for r in rollups.minute_prices(priced(spark, [0.57, 300000.0])).orderBy("time").collect()]
    assert edge == [0.5699, 300000.0]


def test_calendar_parts(spark):
    rows = calendar_parts(bars(spark, GOLDEN)).orderBy("ts_ms").collect()
    assert (rows[2].year, rows[2].month, rows[2].day, rows[2].hour, rows[2].minute, rows[2].weekday) == (
        "2021", "03", "07", "23", "59", "周日")
    assert (rows[3].year, rows[3].month, rows[3].day, rows[3].hour, rows[3].minute, rows[3].weekday) == (
        "2021", "03", "08", "00", "00", "周1")


def test_hourly_and_daily_rollups(spark):
    hourly = [tuple(r)[2:] for r in rollups.hourly_prices(bars(spark, GOLDEN)).orderBy("time").collect()]
    assert hourly == [
        ("2021-03-07 23:00", 250.4999, 249.8765, 251.5),
        ("2021-03-08 00:00", 250.0, 250.0, 250.0),
    ]
    daily = [tuple(r)[2:] for r in rollups.daily_prices(bars(spark, GOLDEN)).orderBy("time").collect()]
    assert daily == [
        ("2021-03-07", 250.4999, 249.8765, 251.5),
        ("2021-03-08", 250.0, 250.0, 250.0),
    ]


def test_sliding_ranges(spark):
    rows = rollups.sliding_price_range(bars(spark, GOLDEN)).collect()
    assert len(rows) == 25
    values = sorted((r.min_price, r.max_price, r.ratio) for r in rows)
    assert values.count((249.8765, 251.5, 1.0064)) == 24
    assert values.count((250.0, 250.0, 1.0)) == 1
    zero = rollups.sliding_price_range(priced(spark, [0.0, 5.0])).collect()
    assert all(r.ratio is None for r in zero)


MATCH_PRICES = [2100, 2200, 1900, 2300, 2400, 2500, 2600, 2000, 2700]


def _spans(rows):
    return sorted(
        (int(r.start_ts.replace(tzinfo=UTC).timestamp()) // 60, int(r.end_ts.replace(tzinfo=UTC).timestamp()) // 60, r.n)
        for r in rows
    )
