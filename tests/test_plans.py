"""Physical-plan checks: batch analytics stay in the JVM and read only what they need."""

from __future__ import annotations

import re

import pytest

from bar_tables import data_dir
from marketbars.operators.bars import PRICE
from marketbars.operators.rollups import price_rollup
from marketbars.plans import analytics, connectors, exports
from marketbars.plans.common import bars_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = {
    "change_alerts": analytics.change_alerts,
    "consecutive_high_alerts": analytics.consecutive_high_alerts,
    "high_price_repeat_matches": analytics.high_price_repeat_matches,
    "repeated_matches_all": analytics.repeated_matches_all,
    "followed_by_matches_all": analytics.followed_by_matches_all,
    "calendar_dashboard_profile": analytics.hour_of_day_profile,
    "volume_response": analytics.volume_response,
    "feed_gaps": analytics.feed_gaps,
    "series_coverage": analytics.series_coverage,
    "late_row_audit_rows": lambda s, d: analytics.quality.late_rows(analytics._raw(s, d)),
    "sliding_range_monitor": exports.sliding_range_monitor,
    "feed_replay_audit": connectors.feed_replay_audit,
    "live_source_reconciliation": connectors.live_source_reconciliation,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(JVM_ONLY[name](spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


@pytest.mark.parametrize(
    "job,absent",
    [
        (exports.sliding_range_monitor, ("open", "high", "low", "close", "turnover")),
        (analytics.hour_of_day_profile, ("open", "high", "low", "close", "turnover")),
        (analytics.feed_gaps, ("open", "high", "low", "close", "turnover")),
        (analytics.change_alerts, ("open", "high", "low", "close")),
    ],
)
def test_scan_reads_only_needed_columns(spark, job, absent):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(job(spark, data_dir("sf0.01")))
    schema = [line for line in plan.splitlines() if "minute_bars.parquet" in line]
    assert schema, plan
    read = schema[0].split("ReadSchema:")[1]
    for column in absent:
        assert f"{column}:" not in read, read


def test_sustained_trends_run_without_python(spark):
    plan = _plan(analytics.sustained_rise_alerts(spark, data_dir("sf0.01")))
    assert not re.search("Python|Pandas|Arrow", plan), plan


@pytest.mark.parametrize("grain", ["hour", "day"])
def test_rollups_shuffle_the_bars_once(spark, grain):
    plan = _plan(price_rollup(bars_of(spark, data_dir("sf0.01"), PRICE, by_day=True), grain))
    assert plan.count("Exchange") == 1, plan


@pytest.mark.parametrize("job", [analytics.change_alerts, analytics.feed_gaps, analytics.consecutive_high_alerts])
def test_bars_are_read_once(spark, job):
    found = job(spark, data_dir("sf0.01"))
    found.collect()
    plan = _plan(found).split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1, plan


def test_changes_do_not_shuffle_a_row_for_each_measure(spark):
    plan = _plan(analytics.change_alerts(spark, data_dir("sf0.01")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("measure" in line for line in shuffles), plan


def test_matches_number_the_bars_once(spark):
    plan = _plan(analytics.high_price_repeat_matches(spark, data_dir("sf0.01")))
    assert plan.count("FileScan") == 2, plan  # the bars and their daily counts, which share one scan
