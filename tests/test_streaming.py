"""Streaming jobs over files landed by the test equal the batch operators, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from demandcast.operators import activity, features, funnel
from demandcast.streaming import jobs
from tests.fixtures import EVENT_SCHEMA, edge_events


def _land(df, folder, k):
    df.coalesce(1).write.parquet(f"{folder}/part{k:03d}")


def _late_events(spark):
    # The edge table plus a late event (arriving last) that sits between two earlier ones.
    late = (99, dt.datetime(2019, 12, 2, 10, 0, 30), "cart", 1, 10, None, "acme", 5.0, 100, "s1", "2020-Feb.csv")
    return edge_events(spark).unionByName(spark.createDataFrame([late], EVENT_SCHEMA))


def _run_twice(spark, events, job):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = f"{work}/landing"
    ordered = events.orderBy("event_seq").collect()
    first, rest = ordered[:8], ordered[8:]
    _land(spark.createDataFrame(first, events.schema), landing, 0)
    job(jobs.file_stream(spark, f"{landing}/*", events.schema, files_per_batch=1), f"{work}/out", f"{work}/ckpt")
    _land(spark.createDataFrame(rest[:4], events.schema), landing, 1)
    _land(spark.createDataFrame(rest[4:], events.schema), landing, 2)
    return job(jobs.file_stream(spark, f"{landing}/*", events.schema, files_per_batch=1), f"{work}/out", f"{work}/ckpt")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_stream_transition_counts_relabel_late_events(spark):
    events = _late_events(spark)
    got = _run_twice(spark, events, jobs.transition_counts_stream)
    _same(got, funnel.transition_counts(funnel.label_transitions(events)))


def test_stream_daily_users(spark):
    # the second of two runs starts from the first one's stored state
    events = _late_events(spark)
    _same(_run_twice(spark, events, jobs.daily_users_stream), activity.daily_active_users(events))


def test_stream_weekly_counts(spark):
    events = _late_events(spark)
    got = _run_twice(spark, events, jobs.weekly_counts_stream)
    _same(got, features.weekly_counts(events))
    assert got.where(F.col("price").isNull() | (F.col("price") == 0)).count() == 0


def test_state_is_kept_on_disk(spark):
    events = _late_events(spark)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _land(events, f"{work}/landing", 0)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    jobs.daily_users_stream(jobs.file_stream(spark, f"{work}/landing/*", events.schema), f"{work}/out", f"{work}/ckpt")
    with open(f"{work}/ckpt/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def _batches_of_small_files(spark, job):
    events = _late_events(spark)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for k in range(3):
        _land(events.where(F.col("event_seq") % 3 == k), f"{work}/landing", k)
    job(jobs.file_stream(spark, f"{work}/landing/*", events.schema), f"{work}/out", f"{work}/ckpt")
    return len([name for name in os.listdir(f"{work}/ckpt/offsets") if name.isdigit()])


def test_small_files_share_a_batch_of_daily_users(spark):
    assert _batches_of_small_files(spark, jobs.daily_users_stream) == 1


def test_small_files_share_a_batch_of_transition_counts(spark):
    assert _batches_of_small_files(spark, jobs.transition_counts_stream) == 1


def test_small_files_share_a_batch_of_weekly_event_counts(spark):
    assert _batches_of_small_files(spark, jobs.weekly_counts_stream) == 1


def test_weekly_counts_keep_no_row_of_state_per_key(spark):
    events = _late_events(spark)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _land(events, f"{work}/landing", 0)
    got = jobs.weekly_counts_stream(jobs.file_stream(spark, f"{work}/landing/*", events.schema), f"{work}/out", f"{work}/ckpt")
    _same(got, features.weekly_counts(events))
    assert not os.path.exists(f"{work}/ckpt/state")


def test_a_batch_of_transition_counts_handles_only_its_own_events(spark):
    # the journey of user 100 on product 1 goes on in the second batch
    events = edge_events(spark).where("user_id = 100 and product_id = 1")
    step = jobs.JourneyRuns(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    for batch_id, part in enumerate(("event_seq <= 1", "event_seq > 1")):
        step(events.where(part).select(*jobs.JOURNEY_COLUMNS), batch_id)
    runs = {r.batch_id: (r.first.event_seq, r.last.event_seq, r.to_cart, r.from_cart) for r in step.runs.read().collect()}
    assert runs == {0: (1, 1, 0, 0), 1: (2, 10, 1, 1)}
    _same(step.result(), funnel.transition_counts(funnel.label_transitions(events)))
