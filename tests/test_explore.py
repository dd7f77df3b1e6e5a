"""The exploration's tables equal those that each operator computes from the whole log."""

from __future__ import annotations

import tempfile

from demandcast.operators import activity, funnel, profile
from demandcast.plans.explore import run_exploration
from demandcast.sources.tables import shop_events
from tests.fixtures import edge_events


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _check(spark, events):
    out = tempfile.mkdtemp(prefix="explore-", dir="/tmp") + "/tables"
    run_exploration(spark, events, out)
    want = {
        "daily_active_users": activity.daily_active_users(events),
        "avg_daily_activity": activity.avg_daily_activity(events),
        "weekly_active_users": activity.weekly_active_users(events),
        "event_type_counts": profile.frequency_table(events, "event_type"),
        "product_event_counts": profile.frequency_table(events, "product_id"),
        "category_event_counts": profile.frequency_table(events, "category_id"),
        "transition_counts": funnel.transition_counts(funnel.label_transitions(events)),
    }
    for name, table in want.items():
        _same(spark.read.parquet(f"{out}/{name}"), table)


def test_exploration_tables(spark, sf001):
    _check(spark, shop_events(spark, sf001))


def test_exploration_tables_with_nulls(spark):
    _check(spark, edge_events(spark))


def test_exploration_of_no_events(spark):
    events = edge_events(spark).limit(0)
    out = tempfile.mkdtemp(prefix="explore-", dir="/tmp") + "/tables"
    assert tuple(run_exploration(spark, events, out).first()) == (0,) * 7
