"""Column functions on hand-picked values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demandcast.functions import dates
from demandcast.operators import prepare


def test_iso_year_week(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 12, 29),), (dt.date(2019, 12, 30),), (dt.date(2020, 2, 29),), (dt.date(2021, 1, 3),)], "d date"
    )
    got = [r[0] for r in df.select(dates.year_week("d")).collect()]
    assert got == [201952, 202001, 202009, 202053]


def test_pad_week_key(spark):
    df = spark.createDataFrame([("20201",), ("20209",), ("201952",)], "k string")
    assert [r[0] for r in df.select(dates.pad_week_key("k")).collect()] == ["202001", "202009", "201952"]


def test_week_label_and_index(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 31),)], "d date")
    assert df.select(dates.week_label("d")).first()[0] == "2019-12-30/2020-01-05"
    weeks = spark.createDataFrame([(201952,), (202001,), (202053,), (202101,)], "w int")
    idx = [r[0] for r in weeks.select(dates.week_index("w")).collect()]
    assert idx[1] - idx[0] == 1 and idx[3] - idx[2] == 1


def test_parse_event_time(spark):
    # Made-up raw time texts for the test, valid and invalid.
    texts = [
        " 2019-10-01 13:38:48 UTC ", "2019-10-01 13:38:48", "2019-11-31 00:00:00", "2019-10-01 24:00:00",
        "2019-10-01 23:59:60", "2019-10-01T13:38:48Z", "event_time", "", None, "2019-10-01 13:38:48  UTC",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dates.parse_event_time("t")).collect()]
    assert got[:2] == [dt.datetime(2019, 10, 1, 13, 38, 48)] * 2
    assert all(v is None for v in got[2:])


def test_min_max_scaling(spark):
    fit = spark.createDataFrame([([1.0, 5.0], 1.0), ([3.0, 5.0], 3.0), ([5.0, 5.0], 5.0)], "features array<double>, label double")
    stats = prepare.scaler_stats(fit, features=("a", "b"), label="y")
    new = spark.createDataFrame([([7.0, 7.0], 7.0)], "features array<double>, label double")
    scaled = prepare.scale(fit.unionByName(new), stats).collect()
    assert [r["features"][0] for r in scaled] == [0.0, 0.5, 1.0, 1.5]
    assert [r["features"][1] for r in scaled] == [0.0, 0.0, 0.0, 2.0]
    back = prepare.scale(fit, stats).select(prepare.unscale("label", F.lit(1.0), F.lit(5.0)).alias("y")).collect()
    assert [r["y"] for r in back] == [1.0, 3.0, 5.0]


def test_random_split_depends_on_key_only(spark):
    rows = spark.range(2000).selectExpr(
        "cast(201940 + id % 13 as int) as year_week", "id as product_id", "id * 7 as category_id", "id / 100.0 as price"
    )
    a = prepare.random_split(rows).where("is_test").select("product_id")
    b = prepare.random_split(rows.repartition(7).orderBy("price")).where("is_test").select("product_id")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    share = a.count() / 2000
    assert abs(share - 0.1) < 0.01 + 3 / math.sqrt(2000)


def test_week_part_label_and_mapping(spark):
    from demandcast.operators.features import cast_label, fill_nulls, in_time_order, map_values

    df = spark.createDataFrame(
        [(dt.datetime(2019, 12, 13, 9), 1.0), (dt.datetime(2019, 12, 14, 9), None), (dt.datetime(2019, 12, 15, 9), 2.0)],
        "t timestamp_ntz, purchase double",
    )
    labelled = df.withColumn("Week_Part", dates.week_part_label("t"))
    assert [r["Week_Part"] for r in labelled.collect()] == ["Weekday", "Weekend", "Weekend"]
    mapped = map_values(labelled, "Week_Part", {"Weekday": 0, "Weekend": 1})
    assert [r["Week_Part"] for r in mapped.collect()] == [0, 1, 1]
    assert map_values(labelled, "Week_Part", {"Weekday": 0}).where("Week_Part IS NULL").count() == 2
    filled = cast_label(fill_nulls(mapped, 0, ["purchase"]))
    assert [r["purchase"] for r in in_time_order(filled, "t").collect()] == [1, 0, 2]


def test_union_periods_keeps_duplicates(spark):
    from demandcast.sources.csv import union_periods

    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "s string, id long")
    c = spark.createDataFrame([(1,)], "id long")
    rows = sorted(((r["id"], r["s"]) for r in union_periods(a, b, c).collect()), key=lambda t: (t[0], t[1] or ""))
    assert rows == [(1, None), (1, "x"), (1, "x"), (2, "y")]
