"""Small event tables built by the tests, with hand-derived answers.

The rows are made up for the tests: they cover null prices and brands, tied
timestamps, the ISO year boundary, two prices in one week and a category id
that a double cannot hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = (
    "event_seq long, event_time timestamp_ntz, event_type string, product_id long, category_id long, "
    "category_code string, brand string, price double, user_id long, user_session string, src_file string"
)

T = dt.datetime

EDGE_ROWS = [
    (1, T(2019, 12, 2, 10, 0, 0), "view", 1, 10, None, "acme", 5.0, 100, "s1", "2019-Dec.csv"),
    (2, T(2019, 12, 2, 10, 1, 0), "cart", 1, 10, None, "acme", 5.0, 100, "s1", "2019-Dec.csv"),
    (3, T(2019, 12, 2, 10, 1, 0), "purchase", 1, 10, None, "acme", 5.0, 100, "s1", "2019-Dec.csv"),
    (4, T(2019, 12, 13, 9, 0, 0), "view", 1, 10, None, None, 5.0, 101, "s2", "2019-Dec.csv"),
    (5, T(2019, 12, 14, 9, 0, 0), "purchase", 1, 10, None, "acme", 5.0, 100, None, "2019-Dec.csv"),
    (6, T(2019, 12, 29, 23, 59, 59), "cart", 1, 10, None, "acme", 5.0, 101, "s3", "2019-Dec.csv"),
    (7, T(2019, 12, 30, 0, 0, 0), "remove_from_cart", 1, 10, None, "acme", 4.0, 101, "s3", "2019-Dec.csv"),
    (8, T(2019, 12, 31, 8, 0, 0), "purchase", 1, 10, None, "acme", 5.0, 100, "s4", "2019-Dec.csv"),
    (9, T(2020, 1, 6, 8, 0, 0), "view", 1, 10, None, "acme", 5.0, 100, "s5", "2020-Jan.csv"),
    (10, T(2020, 3, 2, 8, 0, 0), "cart", 1, 10, None, "acme", 5.0, 100, "s6", "2020-Feb.csv"),
    (11, T(2019, 12, 2, 10, 2, 0), "view", 2, 20, None, None, 0.0, 100, "s1", "2019-Dec.csv"),
    (12, T(2019, 12, 2, 10, 3, 0), "view", 2, 20, None, None, None, 100, "s1", "2019-Dec.csv"),
    (13, T(2019, 12, 7, 12, 0, 0), "purchase", 2, 20, None, None, -1.0, 102, None, "2019-Dec.csv"),
    (14, T(2019, 12, 2, 11, 0, 0), "purchase", 3, 9007199254740993, None, "bolt", 2.5, 102, "s7", "2019-Dec.csv"),
]

# Expected weekly panel with rolling sums: year_week, product_id, category_id, price, product_popularity,
# brand_popularity, session_activity, Week_Part, product_brand_mix, view, purchase, remove_from_cart, cart,
# and the four sums over the row and up to three earlier rows of its series.
EDGE_PANEL = [
    (201949, 1, 10, 5.0, 10, 9, 12, 0, 0, 1, 1, 0, 1, 1, 1, 0, 1),
    (201950, 1, 10, 5.0, 10, 9, 1, 0, -1, 1, 1, 0, 0, 2, 2, 0, 1),
    (201952, 1, 10, 5.0, 10, 9, 2, 1, 0, 0, 0, 0, 1, 2, 2, 0, 2),
    (202001, 1, 10, 4.0, 10, 9, 2, 0, 0, 0, 0, 1, 0, 2, 2, 1, 2),
    (202001, 1, 10, 5.0, 10, 9, 1, 0, 0, 0, 1, 0, 0, 1, 2, 1, 1),
    (202002, 1, 10, 5.0, 10, 9, 1, 0, 0, 1, 0, 0, 0, 1, 1, 1, 1),
    (202010, 1, 10, 5.0, 10, 9, 1, 0, 0, 0, 0, 0, 1, 1, 1, 1, 1),
    (201949, 2, 20, -1.0, 2, 0, 0, 1, -1, 0, 1, 0, 0, 0, 1, 0, 0),
    (201949, 3, 9007199254740993, 2.5, 1, 1, 1, 0, 1, 0, 1, 0, 0, 0, 1, 0, 0),
]

# Expected labelled transitions: user_id, product_id, label, count, first date, last date.
EDGE_SPANS = [
    (100, 1, "view_to_cart", 2, dt.date(2019, 12, 2), dt.date(2020, 3, 2)),
    (100, 1, "cart_to_purchase/remove", 1, dt.date(2019, 12, 2), dt.date(2019, 12, 2)),
    (101, 1, "view_to_cart", 1, dt.date(2019, 12, 29), dt.date(2019, 12, 29)),
    (101, 1, "cart_to_purchase/remove", 1, dt.date(2019, 12, 30), dt.date(2019, 12, 30)),
]


def edge_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EDGE_ROWS, EVENT_SCHEMA)
