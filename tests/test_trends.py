"""Sustained-trend warnings against a plain one-series state machine."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bar_tables import data_dir, duck_for
from marketbars.operators.bars import CLEAN_BARS_SQL
from marketbars.operators.trends import sustained_trend_alerts, sustained_trend_plain
from marketbars.plans import analytics

UTC = dt.timezone.utc


def _epoch(x: dt.datetime) -> int:
    if x.tzinfo is None:
        x = x.replace(tzinfo=UTC)
    return int(x.timestamp())


def _frame(spark, rows):
    return spark.createDataFrame(
        [("V", "S", dt.datetime.fromtimestamp(t, UTC), float(p)) for t, p in rows],
        "venue string, symbol string, ts timestamp, price double",
    )


def _run(spark, rows, direction="up", seed=0.0):
    out = sustained_trend_alerts(_frame(spark, rows), direction, 10, seed).collect()
    return sorted((_epoch(r.armed_ts), _epoch(r.fired_ts), _epoch(r.last_ts)) for r in out)


M = 60
EDGE_CASES = [
    ("rise", [(i * M, 100 + i) for i in range(11)], 0.0, [(0, 600, 600)]),
    ("flat", [(i * M, 100) for i in range(11)], 0.0, [(0, 600, 600)]),
    ("flat without seed", [(i * M, 100) for i in range(11)], None, []),
    ("fall at the deadline", [(i * M, 100 + i) for i in range(10)] + [(10 * M, 50)], 0.0, []),
    ("re-arm", [(i * M, 100 + i) for i in range(22)], 0.0, [(0, 600, 600), (660, 1260, 1260)]),
    ("silence", [(0, 100), (30 * M, 90)], 0.0, [(0, 600, 0)]),
    ("input ends", [(i * M, 100 + i) for i in range(6)], 0.0, []),
]


@pytest.mark.parametrize("name,rows,seed,expected", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, name, rows, seed, expected):
    assert _run(spark, rows, "up", seed) == expected


def test_random_series_cross_days(spark):
    rng = random.Random(7)
    for trial in range(6):
        start = 1_600_000_000 - 1_600_000_000 % 86_400 + rng.randint(0, 86_400)
        rows, t, p = [], start, 100.0
        for _ in range(rng.randint(200, 2500)):
            t += 60 * rng.choice([1, 1, 1, 1, 2, 3, 7, 15, 200, 1500])
            p += rng.choice([-1, 0, 0, 1, 1, 1, 1, 2]) if trial % 2 else rng.choice([-1, 0, 1])
            rows.append((t, p))
        for direction in ("up", "down"):
            assert _run(spark, rows, direction) == sorted(
                sustained_trend_plain(rows, direction, 600, 0.0)
            )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("direction", ["up", "down"])
def test_tables_against_state_machine(spark, scale, direction):
    tables = data_dir(scale)
    job = analytics.sustained_rise_alerts if direction == "up" else analytics.sustained_fall_alerts
    got = sorted(
        (r.venue, r.symbol, _epoch(r.armed_ts), _epoch(r.fired_ts), _epoch(r.last_ts))
        for r in job(spark, tables).collect()
    )
    bars = duck_for(tables).execute(CLEAN_BARS_SQL + " select venue, symbol, ts, price from b").fetchall()
    series: dict = {}
    for venue, symbol, ts, price in bars:
        series.setdefault((venue, symbol), []).append((_epoch(ts), price))
    expected = sorted(
        (v, s, *alert)
        for (v, s), rows in series.items()
        for alert in sustained_trend_plain(rows, direction, 600, 0.0)
    )
    assert len(got) > 0
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_against_recursive_sql(spark, scale):
    from compare import assert_same_rows
    from marketbars.operators.trends import SUSTAINED_FALL_ALERTS_SQL, SUSTAINED_RISE_ALERTS_SQL

    tables = data_dir(scale)
    for job, sql in (
        (analytics.sustained_rise_alerts, SUSTAINED_RISE_ALERTS_SQL),
        (analytics.sustained_fall_alerts, SUSTAINED_FALL_ALERTS_SQL),
    ):
        assert_same_rows(job(spark, tables).collect(), duck_for(tables).execute(sql).fetchall(), exact=True)
