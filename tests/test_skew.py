"""Operators built to split hot keys give the same answers as their one-task forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from demandcast.operators import features, funnel


def test_previous_event_with_one_hot_journey(spark):
    # A made-up log where one (user, product) journey holds most rows and spans every chunk.
    base = dt.datetime(2020, 1, 1)
    types = ["view", "cart", "purchase", "remove_from_cart"]
    rows = []
    for i in range(3000):
        user, product = (1, 1) if i % 4 else (2 + i % 17, i % 5)
        rows.append((i, base + dt.timedelta(seconds=i // 3), types[(i * 7) % 4], user, product))
    ev = spark.createDataFrame(rows, "event_seq long, event_time timestamp_ntz, event_type string, user_id long, product_id long")
    w = Window.partitionBy("user_id", "product_id").orderBy("event_time", "event_seq")
    want = ev.select("event_seq", F.lag("event_type").over(w).alias("prev_event_type"))
    chunked = funnel.chunked_previous(ev, partitions=16).select("event_seq", "prev_event_type")
    split = funnel.previous_in_journey(ev, partitions=16, hot_rows=500).select("event_seq", "prev_event_type")
    for got in (chunked, split):
        assert got.count() == 3000
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_journeys_take_the_split_path(spark):
    ev = spark.range(2000).selectExpr(
        "id as event_seq", "timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 7) as event_time",
        "case when id % 3 = 0 then 'view' else 'cart' end as event_type",
        "case when id % 2 = 0 then 1 else id end as user_id", "cast(1 as bigint) as product_id",
    )
    labelled = funnel.label_transitions(ev, partitions=8, hot_rows=100)
    plain = funnel.label_transitions(ev, partitions=8)
    assert labelled.exceptAll(plain).count() == 0 and plain.exceptAll(labelled).count() == 0


def test_hot_journey_without_a_user(spark):
    # Made-up events: most lack a user, and together form one journey over every chunk.
    ev = spark.range(3000).selectExpr(
        "id as event_seq", "timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) as event_time",
        "case when id % 3 = 0 then 'view' else 'cart' end as event_type",
        "case when id % 5 = 0 then id end as user_id", "cast(1 as bigint) as product_id",
    )
    assert len(funnel.hot_journeys(ev, hot_rows=100)) == 1
    labelled = funnel.label_transitions(ev, partitions=8, hot_rows=100)
    plain = funnel.label_transitions(ev, partitions=8)
    assert labelled.exceptAll(plain).count() == 0 and plain.exceptAll(labelled).count() == 0


def test_ordinary_journeys_are_shuffled_once(spark):
    ev = spark.range(100).selectExpr("id as event_seq", "id as event_time", "'view' as event_type", "id % 7 as user_id", "id % 3 as product_id")
    counts = funnel.transition_counts(funnel.label_transitions(ev))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_dense_index_matches_row_number(spark):
    keys = spark.range(5000).selectExpr("id % 997 as product_id", "concat('b', cast(id % 13 as string)) as brand")
    got = features.dense_index(keys, ["product_id", "brand"], "ix", partitions=7)
    distinct = keys.distinct()
    want = distinct.select(
        "product_id", "brand", (F.row_number().over(Window.orderBy("product_id", "brand")) - 1).cast("bigint").alias("ix")
    )
    assert got.count() == distinct.count()
    assert got.exceptAll(want).count() == 0
