"""The stream of sustained-trend warnings holds, after every batch, what the records so far say."""

from __future__ import annotations

import datetime as dt
import random

from marketbars.operators.trends import sustained_trend_plain
from marketbars.streaming.trends import read_warnings, sustained_trend_job

UTC = dt.timezone.utc
START = 1_600_000_000 - 1_600_000_000 % 86_400
SCHEMA = "topic string, topic_partition int, topic_offset long, broker_ts timestamp, key string, value string"


def record(offset: int, symbol: str, epoch: int, price: float):
    """A made-up feed record, as late as its offset says."""
    broker = dt.datetime.fromtimestamp(START + 10 * 86_400 + offset, UTC)
    return "bars.x", 0, offset, broker, symbol, f"{epoch},1,1,1,1,1,1,{price}"


def after_each(spark, folder, batches, direction="up"):
    """Feed the batches one by one; yield the warnings held after each."""
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(str(folder / "in"))
        records = spark.readStream.schema(SCHEMA).parquet(str(folder / "in"))
        sustained_trend_job(records, str(folder / "out"), str(folder / "checkpoint"), direction)
        rows = read_warnings(spark, str(folder / "out")).collect()
        yield sorted((r.symbol, *(int(t.replace(tzinfo=UTC).timestamp()) for t in (r.armed_ts, r.fired_ts, r.last_ts))) for r in rows)


def test_a_late_record_withdraws_and_moves_a_warning(spark, tmp_path):
    minute = lambda i: START + 86_400 - 300 + 60 * i  # midnight lies within the rise
    rise = [record(i, "A", minute(i), 100 + i) for i in range(12) if i != 5]
    late_fall, restated = record(20, "A", minute(5), 1), record(21, "A", minute(5), 104.5)
    more = [record(30 + i, "A", minute(i), 100 + i) for i in range(12, 14)]
    held = after_each(spark, tmp_path, [rise, [late_fall], [restated], more])
    warning = ("A", minute(0), minute(10), minute(10))
    assert next(held) == [warning]  # while the price still rises
    assert next(held) == []
    assert next(held) == [warning]
    assert next(held) == [warning]


def test_warnings_follow_records_in_any_order(spark, tmp_path, direction="down"):
    draw = random.Random(direction)
    records, prices = [], {"A": 100.0, "B": 100.0}
    for symbol in prices:
        t = START
        for _ in range(500):
            t += 60 * draw.choice([1, 1, 1, 2, 9, 40, 900])
            prices[symbol] += draw.choice([-1, 0, 1, 1] if direction == "up" else [1, 0, -1, -1])
            records.append((symbol, t, prices[symbol]))
            if draw.random() < 0.1:
                records.append((symbol, t, prices[symbol] + draw.choice([-3, 3])))
    draw.shuffle(records)
    records = [record(i, *r) for i, r in enumerate(records)]
    cuts = [0, 600, 610, len(records)]
    batches = [records[a:b] for a, b in zip(cuts, cuts[1:])]
    for end, held in zip(cuts[1:], after_each(spark, tmp_path, batches, direction)):
        current = {(r[4], int(r[5].split(",")[0])): float(r[5].split(",")[-1]) for r in records[:end]}
        assert held == sorted(
            (s, *warning) for s in prices
            for warning in sustained_trend_plain([(t, p) for (of, t), p in current.items() if of == s], direction)
        )
