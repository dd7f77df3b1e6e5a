"""Funnel jobs: previous events, transition labels, counts and spans, funnel rates and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import funnel
from demandcast.sources.tables import shop_events


def previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: the type of the same user's previous event on the same product."""
    labelled = funnel.label_transitions(shop_events(spark, data_dir))
    return labelled.select("event_seq", "prev_event_type")


JOURNEY_LAG_SQL = """
SELECT *, lag(event_type) OVER (PARTITION BY user_id, product_id ORDER BY event_time, event_seq) AS prev_event_type
FROM shop_events
"""

LABELLED_SQL = f"""
SELECT *, CASE WHEN prev_event_type = 'view' AND event_type = 'cart' THEN 'view_to_cart'
               WHEN prev_event_type = 'cart' AND event_type IN ('purchase', 'remove_from_cart')
               THEN 'cart_to_purchase/remove' END AS session_transition
FROM ({JOURNEY_LAG_SQL}) p
"""

PREVIOUS_EVENT_SQL = f"SELECT event_seq, prev_event_type FROM ({JOURNEY_LAG_SQL}) p"


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: view_to_cart, cart_to_purchase/remove or null, from its journey's previous event."""
    labelled = funnel.label_transitions(shop_events(spark, data_dir))
    return labelled.select("event_seq", "session_transition")


LABEL_TRANSITIONS_SQL = f"SELECT event_seq, session_transition FROM ({LABELLED_SQL}) l"


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled events per user, product and label; the null label keeps a zero row."""
    return funnel.transition_counts(funnel.label_transitions(shop_events(spark, data_dir)))


TRANSITION_COUNTS_SQL = f"""
SELECT user_id, product_id, session_transition, CAST(count(session_transition) AS BIGINT) AS num_sessions
FROM ({LABELLED_SQL}) l GROUP BY 1, 2, 3
"""


def view_to_cart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view_to_cart rows of the transition counts."""
    return funnel.filter_transition(transition_counts(spark, data_dir))


VIEW_TO_CART_COUNTS_SQL = f"SELECT * FROM ({TRANSITION_COUNTS_SQL}) c WHERE session_transition = 'view_to_cart'"


def transition_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, product and non-null label: count and first and last date."""
    return funnel.transition_spans(funnel.label_transitions(shop_events(spark, data_dir)))


TRANSITION_SPANS_SQL = f"""
SELECT user_id, product_id, session_transition, CAST(count(*) AS BIGINT) AS num_sessions,
       min(CAST(event_time AS DATE)) AS start_date, max(CAST(event_time AS DATE)) AS end_date
FROM ({LABELLED_SQL}) l WHERE session_transition IS NOT NULL GROUP BY 1, 2, 3
"""


def product_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: counts by event type and carts and purchases per view."""
    return funnel.product_funnel_rates(shop_events(spark, data_dir))


PRODUCT_FUNNEL_RATES_SQL = """
SELECT product_id, views, carts, removals, purchases,
       CASE WHEN views > 0 THEN CAST(carts AS DOUBLE) / views END AS cart_rate,
       CASE WHEN views > 0 THEN CAST(purchases AS DOUBLE) / views END AS purchase_rate
FROM (SELECT product_id,
             CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
             CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
             CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS removals,
             CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
      FROM shop_events GROUP BY product_id) c
"""


def weekly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week: events by type, distinct viewers and buyers, and funnel transitions."""
    return funnel.weekly_funnel(funnel.label_transitions(shop_events(spark, data_dir)))


WEEKLY_FUNNEL_SQL = f"""
SELECT CAST(isoyear(CAST(event_time AS DATE)) * 100 + week(CAST(event_time AS DATE)) AS INTEGER) AS year_week,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS removals,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS BIGINT) AS viewers,
       CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE session_transition = 'view_to_cart') AS BIGINT) AS view_to_cart,
       CAST(count(*) FILTER (WHERE session_transition = 'cart_to_purchase/remove') AS BIGINT) AS cart_to_purchase_remove
FROM ({LABELLED_SQL}) l GROUP BY 1
"""


def session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: events, distinct users and products, time span and deepest funnel stage."""
    return funnel.session_depth(shop_events(spark, data_dir))


SESSION_DEPTH_SQL = """
SELECT user_session, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, min(event_time) AS first_time,
       max(event_time) AS last_time,
       CAST(max(CASE event_type WHEN 'purchase' THEN 3 WHEN 'cart' THEN 2 WHEN 'view' THEN 1 ELSE 0 END) AS INTEGER) AS depth
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
"""
