"""Calendar patterns, range lookups and venue comparison against plain versions and reference SQL."""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
import math
import random
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest
from bar_tables import data_dir, duck_for
from compare import assert_same_rows

from marketbars.operators import patterns, ranges, venues
from marketbars.operators.bars import CLEAN_BARS_SQL
from marketbars.plans import analytics, lookups

START = dt.datetime(2020, 2, 27, 22, 0)
SCHEMA = "venue string, symbol string, ts timestamp, price double, volume double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (lookups.price_range_lookup, ranges.PRICE_RANGE_LOOKUP_SQL),
    (analytics.weekday_price_pattern, patterns.WEEKDAY_PRICE_PATTERN_SQL),
    (analytics.profile_credibility, patterns.PROFILE_CREDIBILITY_SQL),
], ids=["ranges", "weekdays", "credibility"])
def test_jobs_equal_reference_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables).collect(), duck_for(tables).execute(CLEAN_BARS_SQL + sql).fetchall(), rel=1e-7)


def test_ranges_of_any_length_equal_a_search(spark):
    draw = random.Random(2)
    bars = [("V", "S", START + dt.timedelta(minutes=m), float(draw.randint(-2, 30)), 1.0) for m in sorted(draw.sample(range(150_000), 3000))]
    at = lambda: START + dt.timedelta(seconds=60 * draw.randint(-500, 150_000) + draw.choice([0, 0, 30]))
    asked = [(("V", "S"), *sorted((at(), at()))) for _ in range(60)]
    asked += [(("V", "S"), a, a + dt.timedelta(minutes=m)) for _, a, _ in asked[:20] for m in (0, 1, 59, 60, 61, 1440)]
    asked += [(("V", "S"), dt.datetime(2020, 3, 1), dt.datetime(2020, 5, 1)), (("V", "other"), START, at()), (("V", "S"), at(), START), (("V", None), None, at())]
    rows = [(*series, a, b) for series, a, b in asked]
    expected = []
    for venue, symbol, a, b in rows:
        found = [(p, t) for _, _, t, p, _ in bars if symbol == "S" and a <= t < b]
        low, high = min(found, default=None), min(((-p, t) for p, t in found), default=None)
        expected.append((venue, symbol, a, b, len(found), *(low or (None, None)), *((-high[0], high[1]) if high else (None, None)),
                         math.trunc(1e4 * -high[0] / low[0]) / 1e4 if low and low[0] else None))
    questions = spark.createDataFrame(rows, "venue string, symbol string, from_ts timestamp, to_ts timestamp")
    assert_same_rows(ranges.price_ranges(questions, spark.createDataFrame(bars, SCHEMA)).collect(), expected)


def test_quartiles_lie_within_two_percent_of_their_rank(spark, sf001):
    bars = duck_for(sf001).execute(CLEAN_BARS_SQL + " select venue, symbol, ts::date, hour(ts), price, volume from b").fetchall()
    last, values = {}, defaultdict(lambda: ([], []))
    for venue, symbol, day, *_ in bars:
        last[venue, symbol] = max(day, last.get((venue, symbol), day))
    for venue, symbol, day, slot, price, volume in bars:
        for days in (30, 90, 365):
            if (last[venue, symbol] - day).days < days:
                prices, volumes = values[venue, symbol, days, slot]
                prices.append(price)
                volumes += [volume] if volume is not None and not math.isnan(volume) else []
    rows = lookups.hour_of_day_quartiles(spark, sf001).collect()
    assert {tuple(r)[:5] for r in rows} == {(*k, len(p)) for k, (p, _) in values.items()}
    for r in rows:
        for found, of in zip((r[5:8], r[8:11]), values[tuple(r)[:4]]):
            of.sort()
            for q, x in zip((0.25, 0.5, 0.75), found):
                assert (x is None) == (not of)
                if of:
                    assert of[bisect.bisect_left(of, x)] == x
                    assert bisect.bisect_left(of, x) <= (q + 0.02) * len(of) and bisect.bisect_right(of, x) >= (q - 0.02) * len(of)


def test_a_weekly_pattern_is_found_under_a_steep_trend(spark):
    week = [1.0, 1.1, 0.9, 1.0, 1.05, 1.0, 0.95]
    days = [START.replace(hour=5) + dt.timedelta(days=i) for i in range(200)]
    bars = spark.createDataFrame([("V", "S", d, 1.02**i * week[d.weekday()], 1.0) for i, d in enumerate(days)], SCHEMA)
    rows = patterns.weekday_price_pattern(bars).where("year is null").orderBy("slot").collect()
    mean = math.exp(sum(map(math.log, week)) / 7)
    assert [r.pattern for r in rows] == pytest.approx([w / mean for w in week])


def test_cuts_are_the_best_of_all(spark):
    rows = np.random.default_rng(4).random((9, 3))
    error = lambda cut: sum(((rows[a:b] - rows[a:b].mean(axis=0)) ** 2).sum() for a, b in zip((0, *cut), (*cut, 9)))
    for parts, (starts, found) in enumerate(patterns.best_cuts(rows, 4), 1):
        assert found == pytest.approx(min(error(cut) for cut in itertools.combinations(range(1, 9), parts - 1)))
        assert error(starts[1:]) == pytest.approx(found)


def test_planted_changes_of_the_daily_rhythm_are_dated(spark):
    busy = lambda month: 9 if month < 5 else 15 if month < 9 else 21
    bars = [("V", "S", dt.datetime(2021, m, d, h), 1.0, 50.0 if h == busy(m) else 1.0) for m in range(1, 13) for d in (3, 4) for h in range(24)]
    bars += [("V", "T", dt.datetime(2021, 1, 1), 1.0, 0.0), ("V", "U", dt.datetime(2021, 1, 1), 1.0, None)]
    rows = patterns.daily_pattern_breaks(spark.createDataFrame(bars, SCHEMA)).where("parts = 3").orderBy("part").collect()
    assert [(r.first_month.month, r.last_month.month, r.months, r.error) for r in rows] == [(1, 4, 4, 0), (5, 8, 4, 0), (9, 12, 4, 0)]


def test_venues_equal_a_search_for_the_latest_price(spark):
    draw = random.Random(3)
    bars = [(v, s, START + dt.timedelta(minutes=m), draw.choice([0.0, *range(90, 110)]) * 1.0, 1.0)
            for v, s in (("A", "X"), ("B", "X"), ("C", "X"), ("A", "Y"), ("D", "x")) for m in sorted(draw.sample(range(400), 120))]
    good = [b for b in bars if b[3] > 0]
    expected = []
    for venue, symbol in dict.fromkeys(b[:2] for b in good):
        own, found = [b for b in good if b[:2] == (venue, symbol)], []
        for _, _, ts, price, _ in own:
            offers = []
            for other in {b[0] for b in good if b[1] == symbol} - {venue}:
                recent = [(b[2], b[3]) for b in good if b[:2] == (other, symbol) and dt.timedelta() <= ts - b[2] <= dt.timedelta(minutes=5)]
                offers += [max(recent)[1]] if recent else []
            if offers:
                found.append((price / statistics.median(offers) - 1, ts))
        most = min(((-abs(d), t) for d, t in found), default=None)
        expected.append((venue, symbol, len(own), len(found), statistics.median(d for d, _ in found) if found else None, -most[0] if most else None, most and most[1]))
    assert_same_rows(venues.venue_price_deviation(spark.createDataFrame(bars, SCHEMA)).collect(), expected)


def test_a_bar_does_not_carry_the_offers_of_all_venues(spark):
    bars = spark.createDataFrame([(v, "S", START, 1.0) for v in "abc"], "venue string, symbol string, ts timestamp, price double")
    plan = venues.venue_price_deviation(bars)._jdf.queryExecution().optimizedPlan().toString()
    carried = re.findall(r"Generate \w*explode\(offers#\d+\), (.*)", plan)
    assert carried and not any("offers#" in columns for columns in carried), plan
