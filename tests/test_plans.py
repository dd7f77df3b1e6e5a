"""Physical plans of the event-scale jobs: JVM-only, hash aggregation, no single-task windows over events."""

from __future__ import annotations

from demandcast.operators import features, funnel
from demandcast.sources.tables import shop_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _event_windows_are_partitioned(plan: str) -> bool:
    """Every window names partition keys, except windows over one-row-per-partition tables.

    In a window spec, partition keys come first; a spec that starts with an
    ordering has no partition keys and runs in a single task.
    """
    for line in plan.splitlines():
        if "windowspecdefinition(" not in line:
            continue
        first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
        ordered = " ASC" in first or " DESC" in first
        if ordered and not first.startswith(("_part", "_chunk")):
            return False
    return True


def test_weekly_panel_plan(spark, sf001):
    plan = _plan(features.rolling_sums(features.weekly_panel(shop_events(spark, sf001))))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SortAggregate" not in plan
    assert "PushedFilters: [Not(EqualNullSafe(price,0.0))" in plan or "EqualNullSafe(price,0.0)" in plan
    assert _event_windows_are_partitioned(plan)


def test_transition_counts_plan(spark, sf001):
    plan = _plan(funnel.transition_counts(funnel.label_transitions(shop_events(spark, sf001))))
    assert "EvalPython" not in plan
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<event_seq:bigint,event_time:timestamp_ntz,event_type:string,product_id:bigint,user_id:bigint>" in plan
    assert _event_windows_are_partitioned(plan)
