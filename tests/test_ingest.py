"""Validation rules, quarantine reasons, resumable loads and CSV round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from demandcast.plans import ingest as jobs
from demandcast.sources import csv, ingest
from demandcast.sources.tables import event_lines

LINE_SCHEMA = (
    "src_file string, line_no long, event_time string, event_type string, product_id string, category_id string, "
    "category_code string, brand string, price string, user_id string, user_session string"
)

# Made-up raw lines for the test: one valid and one for each way a field can fail.
LINES = [
    ("f.csv", 2, "2019-10-01 00:00:01 UTC", " View ", " 42 ", "7", "", "acme ", "1.50", "9", "s"),
    ("f.csv", 3, "event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"),
    ("f.csv", 4, "2019-10-01 00:00:01", "wishlist", "42", "7", None, None, "1", "9", None),
    ("f.csv", 5, "2019-10-01 00:00:01", "cart", "42.0", "7", None, None, "1", "9", None),
    ("f.csv", 6, "2019-10-01 00:00:01", "cart", "42", "99999999999999999999", None, None, "1", "9", None),
    ("f.csv", 7, "2019-10-01 00:00:01", "cart", "42", "7", None, None, "1,50", "9", None),
    ("f.csv", 8, "2019-10-01 00:00:01", "cart", "42", "7", None, None, "", "n/a", None),
    ("f.csv", 9, "2019-10-01 00:00:01", "purchase", "-42", "7", None, None, None, "9", None),
]


def test_validation_and_reasons(spark):
    validated = ingest.validate_lines(spark.createDataFrame(LINES, LINE_SCHEMA))
    reasons = {r["line_no"]: r["reason"] for r in ingest.quarantine(validated).collect()}
    assert reasons == {3: "event_time", 4: "event_type", 5: "product_id", 6: "category_id", 7: "price", 8: "user_id"}
    typed = {r["line_no"]: r for r in ingest.typed_events(validated).collect()}
    assert set(typed) == {2, 9}
    assert typed[2]["event_type"] == "view" and typed[2]["product_id"] == 42 and typed[2]["price"] == 1.5
    assert typed[2]["brand"] == "acme " and typed[2]["category_code"] is None
    assert typed[9]["price"] is None and typed[9]["product_id"] == -42


class Stop(Exception):
    pass


def test_restart_after_stop_mid_file(spark, sf001):
    store = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    lines = event_lines(spark, sf001)
    names = sorted(r[0] for r in lines.select("src_file").distinct().collect())

    def stop_on_second(name):
        if name == names[1]:
            raise Stop()

    with pytest.raises(Stop):
        jobs.incremental_ingest(spark, lines, store, before_commit=stop_on_second)
    assert jobs.read_committed(spark, store, "typed").select("src_file").distinct().count() == 1
    jobs.incremental_ingest(spark, lines, store, max_files=1)
    jobs.incremental_ingest(spark, lines, store)
    assert jobs.incremental_ingest(spark, lines, store) == 0

    final = jobs.read_committed(spark, store, "typed")
    expected = ingest.typed_events(ingest.validate_lines(lines))
    assert final.count() == expected.count()
    assert final.select("src_file", "line_no").distinct().count() == final.count()
    assert final.exceptAll(expected.select(*final.columns)).count() == 0
    quarantined = jobs.read_committed(spark, store, "quarantine")
    assert quarantined.count() == ingest.quarantine(ingest.validate_lines(lines)).count()


def test_csv_round_trip(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "files")
    lines = event_lines(spark, sf001)
    csv.write_event_csv(lines, folder)
    back = csv.read_event_lines(spark, folder)
    typed_back = ingest.typed_events(ingest.validate_lines(back.withColumn("line_no", F.lit(0).cast("long"))))
    typed = ingest.typed_events(ingest.validate_lines(lines))
    cols = [c for c in typed.columns if c not in ("line_no", "src_file")]
    assert typed_back.select(*cols).exceptAll(typed.select(*cols)).count() == 0
    assert typed.select(*cols).exceptAll(typed_back.select(*cols)).count() == 0


def test_repeated_batch_is_a_no_op(spark, sf001):
    store = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    from demandcast.sources.tables import shop_events

    events = shop_events(spark, sf001)
    assert jobs.upsert_file(spark, events, store, "2019-Oct.csv")
    before = sorted(tuple(r) for r in jobs.current_counts(spark, store).collect())
    assert not jobs.upsert_file(spark, events, store, "2019-Oct.csv")
    assert sorted(tuple(r) for r in jobs.current_counts(spark, store).collect()) == before


def test_read_events_from_csv(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "files")
    lines = event_lines(spark, sf001)
    csv.write_event_csv(lines, folder)
    typed = csv.read_events(spark, folder)
    expected = ingest.typed_events(ingest.validate_lines(lines))
    assert typed.count() == expected.count()
    assert "line_no" not in typed.columns and dict(typed.dtypes)["event_time"] == "timestamp_ntz"


def test_each_file_names_its_own_fields(spark, tmp_path):
    # made-up lines of two files whose headers differ in order and in columns
    (tmp_path / "a.csv").write_text("product_id,category_id,brand\n1,20,x\n")
    (tmp_path / "b.csv").write_text("category_id,product_id\n40,3\n")
    got = csv.read_event_lines(spark, str(tmp_path)).select("src_file", "product_id", "category_id", "brand").collect()
    assert sorted(map(tuple, got)) == [("a.csv", "1", "20", "x"), ("b.csv", "3", "40", None)]


def test_every_value_comes_back(spark, tmp_path):
    # made-up values with all that CSV could break, in files whose columns differ
    odd = [" a ", 'say "hi"', "x,y", "back\\slash\\", "two\nlines", "Ärger", '"', "", None, "\\", 'a\\"b', "r\r\nn"]
    rows = [(i, f"2020-01-0{1 + i % 9} 00:00:01", brand, 0.1 * i) for i, brand in enumerate(odd)]
    for name, columns in (("a", ["event_seq", "event_time", "brand", "price"]), ("b", ["price", "extra", "brand", "event_seq"])):
        part = spark.createDataFrame(rows, "event_seq long, event_time string, brand string, price double").withColumn("extra", F.lit("e"))
        part = part.withColumn("event_seq", F.col("event_seq") + (100 if name == "b" else 0))
        part.select(*columns).repartition(3).write.options(header=True, **csv.FORMAT).csv(str(tmp_path / name))
    got = {r.event_seq: r for r in csv.load_event_log(spark, str(tmp_path)).collect()}
    assert len(got) == 2 * len(odd)
    for i, when, brand, price in rows:
        for r in (got[i], got[100 + i]):
            assert (r.brand, r.price, r.user_id) == (brand or None, price, None)
        assert str(got[i].event_time) == when and got[100 + i].event_time is None


def test_validation_strips_each_field_once(spark):
    validated = ingest.validate_lines(spark.createDataFrame(LINES, LINE_SCHEMA).repartition(2))
    plan = validated._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("coalesce(price") == 1 and plan.count("coalesce(event_time") == 1


def test_many_small_files_are_written_together(spark):
    # made-up lines: the same valid and invalid ones in each of 30 files
    lines = spark.createDataFrame([(f"{k:02d}.csv", *line[1:]) for k in range(30) for line in LINES], LINE_SCHEMA)
    store = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    assert jobs.incremental_ingest(spark, lines, store, max_files=10) == 10
    assert jobs.incremental_ingest(spark, lines, store) == 20
    assert len([name for name in os.listdir(f"{store}/typed") if name.startswith("attempt=")]) == 2
    assert jobs.read_committed(spark, store, "typed").count() == 60
    assert jobs.read_committed(spark, store, "quarantine").count() == 180
