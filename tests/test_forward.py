"""Forward forecasts: equal to a plain least-squares solution, and free of the forecast week's own purchases."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from demandcast.operators import features as feat
from demandcast.plans import forward, reports
from demandcast.sources.tables import shop_events


def _solve(train, rows):
    """Predictions of ordinary least squares with an intercept, columns scaled for precision."""
    x = train[list(forward.FORWARD_FEATURES)].to_numpy(float)
    lo, width = x.min(0), np.where(np.ptp(x, axis=0) == 0, 1, np.ptp(x, axis=0))
    wide = lambda m: np.column_stack([(m - lo) / width, np.ones(len(m))])
    weights = np.linalg.lstsq(wide(x), train["purchase"].to_numpy(float), rcond=None)[0]
    return wide(rows[list(forward.FORWARD_FEATURES)].to_numpy(float)) @ weights


def test_backtest_equals_least_squares(spark, sf001):
    rows = forward.forward_rows(feat.weekly_counts(shop_events(spark, sf001))).toPandas()
    train, test = rows[rows.year_week <= 201952], rows[rows.year_week > 201952]
    units = np.maximum(_solve(train, test), 0)
    predicted = np.where(units % 1 > 0.75, np.ceil(units), np.floor(units))
    got = forward.leak_free_backtest(spark, sf001).first()
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert abs(got.mae - np.abs(test.purchase - predicted).mean()) < 1e-6
    assert abs(got.mse - ((test.purchase - predicted) ** 2).mean()) < 1e-6


def test_next_week_has_every_series_and_the_week_after_the_log(spark, sf001):
    got = forward.forecast_next_week(spark, sf001).toPandas().sort_values(["product_id", "category_id"])
    weekly = forward.forward_rows(feat.weekly_counts(shop_events(spark, sf001))).toPandas()
    assert set(got.year_week) == {202010}
    assert len(got) == len(weekly[["product_id", "category_id"]].drop_duplicates())
    rows = forward.next_week_rows(shop_events(spark, sf001)).toPandas().sort_values(["product_id", "category_id"])
    assert np.abs(_solve(weekly, rows) - got.predicted_units.to_numpy()).max() < 1e-6


def test_prior_weeks_by_hand_and_without_the_week_itself(spark):
    # one series: weeks 52, 1 (two prices) and 5, with 4, 1 + 2 and 7 purchases
    rows = [(201952, 1, 1, 2.0, 4), (202001, 1, 1, 2.0, 1), (202001, 1, 1, 3.0, 2), (202005, 1, 1, 2.0, 7), (202004, 1, 1, 2.0, 0)]
    schema = "year_week int, product_id long, category_id long, price double, purchase long"

    def prior(rows):
        found = feat.with_prior_weeks(spark.createDataFrame(rows, schema), ("purchase",)).collect()
        return {(r.year_week, r.price): r.purchase_prior_3_weeks for r in found}

    assert prior(rows) == {(201952, 2.0): 0, (202001, 2.0): 4, (202001, 3.0): 4, (202004, 2.0): 3, (202005, 2.0): 0}
    more = [(*r[:4], r[4] + 100) if r[0] == 202005 else r for r in rows]
    assert prior(more) == prior(rows)


def test_heavy_products_from_summaries(spark, sf001):
    events = shop_events(spark, sf001)
    n = events.count()
    true = {r[0]: r[1] for r in events.groupBy("product_id").agg(F.count("*")).collect()}
    got = {r.product_id: r["count"] for r in reports.approx_top_products_sketch(spark, sf001).collect()}
    assert {p for p, c in true.items() if c > 0.005 * n} <= set(got)
    assert all(abs(true[p] - c) <= 0.001 * n and true[p] >= 0.004 * n for p, c in got.items())
