"""Feed, hash-store, document and sink jobs against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from bar_tables import data_dir, duck_for
from marketbars.operators.bars import CLEAN_BARS_SQL
from marketbars.operators.rollups import DAILY_PRICES_SQL, HOURLY_PRICES_SQL, MINUTE_PRICES_SQL
from marketbars.plans import connectors
from plain_rules import feed_fields, feed_reason, is_number_text, kv_line, kv_measures

UTC = dt.timezone.utc
SCALES = ["sf0.01", "odd"]


def _rows(tables, sql):
    return duck_for(tables).execute(sql).fetchall()


def _feed(tables):
    return _rows(tables, "select topic, topic_partition, topic_offset, broker_ts, key, value from bar_feed")


@pytest.mark.parametrize("scale", SCALES)
def test_feed_line_validation(spark, scale):
    tables = data_dir(scale)
    expected = [
        (t, p, o, feed_reason(k, v)) for t, p, o, _, k, v in _feed(tables) if feed_reason(k, v)
    ]
    got = connectors.feed_line_validation(spark, tables).collect()
    assert_same_rows(got, expected, exact=True)
    assert {r.reason for r in got} <= {"no_key", "empty", "header", "nan", "field_count", "bad_epoch", "bad_number"}


@pytest.mark.parametrize("scale", SCALES)
def test_feed_summary(spark, scale):
    tables = data_dir(scale)
    agg = defaultdict(lambda: [0, 0, None, None])
    for t, _, _, _, k, v in _feed(tables):
        a = agg[t]
        a[0] += 1
        if feed_reason(k, v) is None:
            a[1] += 1
            e = int(feed_fields(v)[0])
            a[2] = e if a[2] is None else min(a[2], e)
            a[3] = e if a[3] is None else max(a[3], e)
    ts = lambda e: None if e is None else dt.datetime.fromtimestamp(e, UTC).replace(tzinfo=None)
    expected = [(t, a[0], a[1], ts(a[2]), ts(a[3])) for t, a in agg.items()]
    assert_same_rows(connectors.feed_summary(spark, tables).collect(), expected, exact=True)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_replay_audit(spark, scale):
    tables = data_dir(scale)
    recs = sorted(_feed(tables), key=lambda r: (r[0], r[2]))
    counts = defaultdict(lambda: [0, 0, 0])
    seen_exact = defaultdict(set)
    seen_values = defaultdict(set)
    for t, p, o, _, k, v in recs:
        c = counts[t]
        c[0] += 1
        if (p, k, v) in seen_exact[t]:
            c[1] += 1
        seen_exact[t].add((p, k, v))
    for t, p, o, _, k, v in sorted(recs, key=lambda r: (r[0], r[1], r[2])):
        if feed_reason(k, v) is not None:
            continue
        group = (t, p, k, feed_fields(v)[0])
        if seen_values[group] - {v.strip()}:
            counts[t][2] += 1
        seen_values[group].add(v.strip())
    expected = [(t, *c) for t, c in counts.items()]
    assert_same_rows(connectors.feed_replay_audit(spark, tables).collect(), expected, exact=True)


@pytest.mark.parametrize("scale", SCALES)
def test_nan_clean_republish(spark, scale):
    tables = data_dir(scale)
    expected = [(k, v) for *_, k, v in _feed(tables) if "NaN" not in v]
    assert_same_rows(connectors.nan_clean_republish(spark, tables).collect(), expected, exact=True)


@pytest.mark.parametrize("scale", SCALES)
def test_kv_bars_load_and_republish(spark, scale):
    tables = data_dir(scale)
    entries = _rows(tables, "select hash, field, value from kv_bars")
    expected = []
    for h, f, v in entries:
        m = kv_measures(v)
        if m is None or not f.isdigit():
            continue
        _, venue, symbol = h.split(":", 2)
        expected.append((venue, symbol, dt.datetime.fromtimestamp(int(f), UTC).replace(tzinfo=None), *map(float, m)))
    assert_same_rows(connectors.kv_bars_load(spark, tables).collect(), expected, exact=True)
    lines = [(h, f, kv_line(v)) for h, f, v in entries]
    assert_same_rows(connectors.kv_snapshot_republish(spark, tables).collect(), lines, exact=True)


@pytest.mark.parametrize("scale", SCALES)
def test_retype_bar_docs(spark, scale):
    tables = data_dir(scale)
    expected = []
    names = ["open", "high", "low", "close", "volume_base", "volume_quote", "weighted_price"]
    for doc_id, index, source in _rows(tables, "select doc_id, index_name, source from bar_docs"):
        s = json.loads(source)
        ts = s.get("timestamp")
        ts = dt.datetime.fromtimestamp(int(ts) / 1000, UTC).replace(tzinfo=None) if ts and ts.isdigit() else None
        vals = [float(s[n].strip()) if isinstance(s.get(n), str) and is_number_text(s[n].strip()) else None for n in names]
        expected.append((doc_id, index.removeprefix("bars-").upper(), s.get("symbol"), ts, *vals))
    assert_same_rows(connectors.retype_bar_docs(spark, tables).collect(), expected, exact=True)


@pytest.mark.parametrize("scale", SCALES)
def test_live_source_reconciliation(spark, scale):
    tables = data_dir(scale)
    prices = defaultdict(dict)
    best = {}
    for t, p, o, b, k, v in _feed(tables):
        if feed_reason(k, v) is None:
            f = feed_fields(v)
            key = (t.removeprefix("bars.").upper(), k, int(f[0]))
            if key not in best or (b, o) > best[key][0]:
                best[key] = ((b, o), float(f[7]))
    for key, (_, price) in best.items():
        prices[key]["feed"] = price
    for h, f, v in _rows(tables, "select hash, field, value from kv_bars"):
        m = kv_measures(v)
        if m is not None and f.isdigit():
            _, venue, symbol = h.split(":", 2)
            prices[(venue, symbol, int(f))]["kv"] = float(m[6])
    for _, index, source in _rows(tables, "select doc_id, index_name, source from bar_docs"):
        s = json.loads(source)
        wp, ts = s.get("weighted_price"), s.get("timestamp")
        if isinstance(wp, str) and is_number_text(wp.strip()) and ts and ts.isdigit() and int(ts) % 1000 == 0:
            key = (index.removeprefix("bars-").upper(), s.get("symbol"), int(ts) // 1000)
            prices[key]["docs"] = max(prices[key].get("docs", float("-inf")), float(wp))
    expected = []
    for (venue, symbol, e), p in prices.items():
        present = list(p.values())
        expected.append((
            venue, symbol, dt.datetime.fromtimestamp(e, UTC).replace(tzinfo=None),
            "feed" in p, "kv" in p, "docs" in p, p.get("feed"), p.get("kv"), p.get("docs"),
            min(present) == max(present),
        ))
    assert_same_rows(connectors.live_source_reconciliation(spark, tables).collect(), expected, exact=True)


def test_bulk_publish_reads_back_exactly(spark, sf001):
    out = connectors.bars_bulk_publish(spark, sf001).collect()
    bars = _rows(sf001, CLEAN_BARS_SQL + " select venue, symbol, epoch(ts)::bigint, open, high, low, close, volume, turnover, price from b")
    expected = {("bars." + v.lower(), s, e): rest for v, s, e, *rest in bars}
    assert len(out) == len(expected)
    for r in out:
        fields = r.value.split(",")
        assert int(fields[0]) == r.epoch
        want = expected[(r.topic, r.key, r.epoch)]
        for text, value in zip(fields[1:], want):
            if value is None or value != value:
                assert text == "NaN"
            else:
                assert float(text) == value


def test_kv_minute_prices_match_minute_export(spark, sf001):
    got = connectors.kv_minute_prices(spark, sf001).collect()
    expected = _rows(sf001, CLEAN_BARS_SQL + MINUTE_PRICES_SQL)
    assert_same_rows(got, expected, exact=True)


@pytest.mark.parametrize(
    "job,sql",
    [
        (connectors.rollup_search_index, HOURLY_PRICES_SQL),
        (connectors.daily_rollup_search_index, DAILY_PRICES_SQL),
        (connectors.minute_price_search_index, MINUTE_PRICES_SQL),
    ],
)
def test_index_jobs_hold_the_rollups(spark, sf001, job, sql, tmp_path):
    folder = str(tmp_path / "index")
    first = job(spark, sf001, folder=folder).collect()
    again = job(spark, sf001, folder=folder).collect()
    expected = _rows(sf001, CLEAN_BARS_SQL + sql)
    assert_same_rows(first, expected, exact=True)
    assert_same_rows(again, expected, exact=True)


def test_daily_price_upsert(spark, sf001, tmp_path):
    folder = str(tmp_path / "price_history")
    once = connectors.daily_price_upsert(spark, sf001, table_folder=folder).collect()
    twice = connectors.daily_price_upsert(spark, sf001, table_folder=folder).collect()
    assert_same_rows(twice, once, exact=True)
    stored = {(v, s, d): (p, u) for v, s, d, p, u in _rows(sf001, "select * from price_history")}
    new = {(v, s, dt.date.fromisoformat(t)): p for v, s, t, p, _, _ in _rows(sf001, CLEAN_BARS_SQL + DAILY_PRICES_SQL)}
    keys = Counter((r.venue, r.symbol, r.day) for r in once)
    assert max(keys.values()) == 1
    assert set(keys) == set(stored) | set(new)
    for r in once:
        k = (r.venue, r.symbol, r.day)
        if k in new:
            assert r.price == new[k]
        else:
            p, u = stored[k]
            assert (r.price == p or (r.price != r.price and p != p) or (r.price is None and p is None))


def test_kv_minute_prices_rewrite_changes_nothing(spark, sf001, tmp_path):
    folder = str(tmp_path / "hashes")
    once = connectors.kv_minute_prices(spark, sf001, folder=folder).collect()
    twice = connectors.kv_minute_prices(spark, sf001, folder=folder).collect()
    assert_same_rows(twice, once, exact=True)
    assert len({(r.venue, r.symbol, r.field) for r in twice}) == len(twice)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_lag_monitor(spark, scale):
    tables = data_dir(scale)
    groups = defaultdict(list)
    for t, p, o, b, k, v in _feed(tables):
        if feed_reason(k, v) is None:
            hour = b.astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            groups[(t, hour)].append(b.timestamp() - int(feed_fields(v)[0]))
    got = {(r.topic, r.hour): r for r in connectors.feed_lag_monitor(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        r = got[key]
        assert r.records == len(lags)
        assert abs(r.avg_lag_s - sum(lags) / len(lags)) < 1e-6
        assert abs(r.max_lag_s - max(lags)) < 1e-6
        assert min(lags) <= r.p99_lag_s <= max(lags)


def test_compacted_store_reads_the_same(spark, sf001, tmp_path):
    from marketbars.sinks.stores import compact_store, read_store

    folder = str(tmp_path / "hashes")
    connectors.kv_minute_prices(spark, sf001, folder=folder)
    connectors.kv_minute_prices(spark, sf001, folder=folder)
    into = str(tmp_path / "compacted")
    compact_store(spark, folder, ["hash", "field"], into)
    before = read_store(spark, folder, ["hash", "field"]).collect()
    after = read_store(spark, into, ["hash", "field"]).collect()
    assert_same_rows(after, before, exact=True)


def test_an_unchanged_row_without_a_stamp_stays_without_one(spark):
    from marketbars.sinks.tables import merge_frames

    stored = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, None)], "k string, v double, at string")
    updates = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None)], "k string, v double")
    merged = merge_frames(stored, updates, ["k"], ["v"], "at", F.lit("now"))
    assert sorted(map(tuple, merged.collect())) == [("a", 1.0, None), ("b", 3.0, "now"), ("c", None, "now")]
