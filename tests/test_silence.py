"""Silence alarms, after every batch, against a plain walk over the records so far. The records are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

from marketbars.streaming.silence import read_alarms, silence_job

START = dt.datetime(2021, 12, 1)
SCHEMA = "topic string, topic_partition int, topic_offset long, broker_ts timestamp, key string, value string"
LIMIT = dt.timedelta(minutes=15)


def plain(records):
    now = max(r[3] for r in records)
    advances = {}
    for ts in sorted({r[3] for r in records}):
        for topic, _, _, at, key, value in records:
            field = value.split(",")[0].strip()
            if at != ts or key is None or not re.fullmatch("[0-9]+", field, re.ASCII):
                continue
            minute = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(field))
            own = advances.setdefault((topic, key), [])
            if minute <= at and (not own or minute > own[-1][1]):
                if own and own[-1][0] == at:
                    own.pop()
                own.append((at, minute))
    for series, own in advances.items():
        for (since, last), after in zip(own, [*(a for a, _ in own[1:]), None]):
            if (after or now) > since + LIMIT:
                yield (*series, since, last, since + LIMIT, after)


def test_silences_are_reported_while_they_last(spark, tmp_path):
    draw = random.Random(8)
    records, at = [], START
    for i in range(400):
        at += dt.timedelta(seconds=draw.choice([0, 20, 60, 60, 300]))
        key = draw.choice(["A", "A", "A", "B", None]) if i % 100 > 50 else draw.choice(["A", "C"])
        epoch = int((at - dt.datetime(1970, 1, 1)).total_seconds()) // 60 * 60 - 60 * draw.choice([0, 0, 1, 30, -5])
        value = draw.choice([f"{epoch},NaN", f" {epoch} ,1", f"{epoch}", "Timestamp,x", f"{epoch}.5,1", "１２,1"])
        records.append(("bars.x", 0, i, at, key, value))
    raised = set()
    for begin, end in ((0, 150), (150, 151), (151, 290), (290, 400)):
        spark.createDataFrame(records[begin:end], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        silence_job(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        held = {tuple(r) for r in read_alarms(spark, str(tmp_path / "out")).collect()}
        # A later record of the same broker time may still raise the last minute of an advance.
        assert held == set(plain(records[:end]))
        raised |= {r for r in held if r[-1] is None}
    assert raised
