"""Approximate counts against exact ones, and stored-forecast selection on made-up rows."""

from __future__ import annotations

import datetime as dt

from demandcast.operators import activity, profile
from demandcast.plans import forecasting
from demandcast.sources.tables import shop_events
from tests.fixtures import EVENT_SCHEMA


def test_approximate_distinct_users_within_bounds(spark, sf01):
    ev = shop_events(spark, sf01)
    exact = ev.select("user_id").distinct().count()
    approx = activity.approx_distinct_users(ev).first()["distinct_users"]
    assert abs(approx - exact) <= 0.02 * exact
    daily = {r["date"]: r["distinct_users"] for r in activity.daily_active_users(ev).collect()}
    approx_daily = {r["date"]: r["distinct_users"] for r in activity.approx_daily_active_users(ev).collect()}
    assert set(daily) == set(approx_daily)
    assert all(abs(approx_daily[d] - n) <= 0.05 * n for d, n in daily.items())


def test_latest_forecast_per_key_and_tie_break(spark):
    # Made-up forecasts: key 1 re-issued later, key 2 issued twice at the same time.
    t0, t1 = dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 6)
    rows = [
        (1, "r", "linear", 202002, 7, 9, 5.0, 1.0, t0),
        (2, "r", "linear", 202002, 7, 9, 5.0, 3.0, t1),
        (3, "r", "linear", 202002, 8, 9, 5.0, 4.0, t1),
        (4, "r", "linear", 202002, 8, 9, 5.0, 6.0, t1),
    ]
    schema = (
        "forecast_id long, run_id string, model_kind string, year_week int, product_id long, "
        "category_id long, price double, predicted double, made_at timestamp_ntz"
    )
    latest = forecasting.latest_forecasts(spark.createDataFrame(rows, schema))
    got = {r["product_id"]: r["predicted"] for r in latest.collect()}
    assert got == {7: 3.0, 8: 6.0}


def test_duplicates_group_only_rows_that_repeat(spark):
    # equal but for the position, with nulls and a negative zero, which equals zero
    event = (dt.datetime(2020, 1, 5), "view", 7, 9, None, None)
    rows = [(3, *event, 0.0, 1, None, "f"), (2, *event, -0.0, 1, None, "f"), (4, *event, 0.5, 1, None, "f"), (5, *event, None, 1, None, "f")]
    found = profile.duplicate_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert [(r.first_seq, r.product_id, r.user_id, r.copies) for r in found.collect()] == [(2, 7, 1, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
