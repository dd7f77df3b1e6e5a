"""Hand-derived results on the small edge-case event table."""

from __future__ import annotations

import datetime as dt

from demandcast.operators import activity, features, funnel, profile
from tests.fixtures import EDGE_PANEL, EDGE_SPANS, edge_events

PANEL_COLS = [
    "year_week", "product_id", "category_id", "price", "product_popularity", "brand_popularity",
    "session_activity", "Week_Part", "product_brand_mix", "view", "purchase", "remove_from_cart", "cart",
    "view_last_3_weeks", "purchase_last_3_weeks", "remove_from_cart_last_3_weeks", "cart_last_3_weeks",
]


def test_weekly_panel_with_rolling_sums(spark):
    rolled = features.rolling_sums(features.weekly_panel(edge_events(spark)))
    assert rolled.columns == PANEL_COLS
    got = sorted(tuple(r) for r in rolled.collect())
    assert got == sorted(EDGE_PANEL)


def test_labelled_panel_keeps_purchase_rows(spark):
    labelled = features.labelled_panel(edge_events(spark))
    assert labelled.count() == 5
    assert labelled.where("purchase = 0").count() == 0


def test_transition_spans_and_null_rows(spark):
    labelled = funnel.label_transitions(edge_events(spark))
    spans = sorted(tuple(r) for r in funnel.transition_spans(labelled).collect())
    assert spans == sorted(EDGE_SPANS)
    counts = funnel.transition_counts(labelled)
    nulls = counts.where("session_transition IS NULL").collect()
    assert len(nulls) == 5
    assert all(r["num_sessions"] == 0 for r in nulls)


def test_tied_timestamps_follow_load_order(spark):
    labelled = {r["event_seq"]: r for r in funnel.label_transitions(edge_events(spark)).collect()}
    assert labelled[2]["prev_event_type"] == "view"
    assert labelled[3]["prev_event_type"] == "cart"
    assert labelled[3]["session_transition"] == "cart_to_purchase/remove"
    # The journey crosses sessions: event 6 (cart, session s3) follows event 4 (view, session s2).
    assert labelled[6]["session_transition"] == "view_to_cart"


def test_exploration_results(spark):
    ev = edge_events(spark)
    counts = profile.overall_counts(ev).first()
    assert (counts["distinct_users"], counts["distinct_products"]) == (3, 3)
    nulls = profile.null_profile(ev, ["brand", "price", "user_session"]).first()
    assert (nulls["brand"], nulls["price"], nulls["user_session"]) == (4, 1, 2)
    types = {r["event_type"]: r["count"] for r in profile.frequency_table(ev, "event_type").collect()}
    assert types == {"purchase": 5, "view": 5, "cart": 3, "remove_from_cart": 1}
    daily = {r["date"]: r["distinct_users"] for r in activity.daily_active_users(ev).collect()}
    assert daily[dt.date(2019, 12, 2)] == 2 and daily[dt.date(2019, 12, 7)] == 1
    avg = {r["date"]: r["avg_daily_user_session"] for r in activity.avg_daily_activity(ev).collect()}
    assert avg[dt.date(2019, 12, 2)] == 3.0 and avg[dt.date(2019, 12, 7)] == 0.0
    weekly = {r["week"]: r["distinct_users"] for r in activity.weekly_active_users(ev).collect()}
    assert weekly["2019-12-30/2020-01-05"] == 2


def test_lookups_skip_null_keys(spark):
    kept = features.drop_zero_price(edge_events(spark))
    assert kept.count() == 13
    brands = {r["brand"]: r["brand_popularity"] for r in features.brand_popularity(kept).collect()}
    assert brands == {"acme": 9, "bolt": 1}
    ids = sorted(tuple(r) for r in features.product_brand_ids(kept).collect())
    assert ids == [(1, "acme", 0), (3, "bolt", 1)]
    sessions = {r["user_session"]: r["session_activity"] for r in features.session_activity(kept).collect()}
    assert sessions["s1"] == 4 and None not in sessions
