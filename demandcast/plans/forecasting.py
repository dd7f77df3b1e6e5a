"""Forecasting with saved models, rounding, and scoring of stored and naive forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.config import FEATURES, PANEL_KEYS, SERIES_KEYS, TEST_FILES
from demandcast.functions.demand import round_demand as round_demand_expr
from demandcast.functions.metrics import metric_columns
from demandcast.operators import features as feat
from demandcast.operators import saved_models
from demandcast.operators.network import load_network
from demandcast.plans.panel import PANEL_CTES, PRICED_CTE, panel_ctes
from demandcast.session import materialize, new_output_dir, path_exists
from demandcast.sources.tables import forest_nodes, model_terms, shop_events, weekly_forecasts


def round_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored forecast: the prediction and its whole purchase count."""
    f = weekly_forecasts(spark, data_dir)
    return f.select("forecast_id", "predicted", round_demand_expr("predicted").alias("rounded"))


def round_demand_sql(v: str) -> str:
    """SQL expression of the demand rounding rule applied to column v."""
    x = f"greatest({v}, 0.0)"
    return (
        f"CAST(CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL WHEN {x} - floor({x}) > 0.75 THEN ceil({x}) "
        f"ELSE floor({x}) END AS BIGINT)"
    )


ROUND_DEMAND_SQL = f"SELECT forecast_id, predicted, {round_demand_sql('predicted')} AS rounded FROM weekly_forecasts"


def forecast_panel(events: DataFrame) -> DataFrame:
    """Feature steps repeated on new events: weekly panel and rolling sums, zero-purchase rows kept."""
    return feat.rolling_sums(feat.weekly_panel(events))


def read_bundle_lookups(spark: SparkSession, bundle: str) -> dict[str, DataFrame]:
    """The lookup tables a training job saved beside its model."""
    names = ("product_popularity", "brand_popularity", "product_brand_ids")
    return {n: spark.read.parquet(f"{bundle}/lookups/{n}") for n in names}


def forecast_with_bundle(spark: SparkSession, bundle: str, events: DataFrame) -> DataFrame:
    """Forecast new events with a saved training bundle: its lookups, scaler ranges and model.

    The feature steps are repeated on ``events`` with the saved lookup tables
    (unseen products and brands get popularity 0 and id -1, session activity is
    recounted). A bundle with ``configuration`` is a recurrent network, one with
    ``nodes`` a forest (unrounded forecasts), any other a linear model.
    """
    panel = materialize(feat.rolling_sums(feat.weekly_panel(events, read_bundle_lookups(spark, bundle))))
    terms = spark.read.parquet(f"{bundle}/terms")
    if path_exists(spark, f"{bundle}/configuration"):
        return saved_models.forecast_network(panel, terms, *load_network(spark, bundle))
    if path_exists(spark, f"{bundle}/nodes"):
        return saved_models.forecast_forest(panel, terms, spark.read.parquet(f"{bundle}/nodes"))
    return saved_models.forecast_linear(panel, terms)


def _new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_events(spark, data_dir).where(F.col("src_file").isin(*TEST_FILES))


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = new_output_dir(spark, job)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def forecast_with_saved_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved linear models, rebuild features on the 2020 files, write the forecasts."""
    panel = materialize(forecast_panel(_new_events(spark, data_dir)))
    forecasts = saved_models.forecast_linear(panel, model_terms(spark, data_dir))
    return _write_and_read(spark, forecasts, "forecasts_linear")


def forecast_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved forests, rebuild features on the 2020 files, write the unrounded forecasts."""
    panel = materialize(forecast_panel(_new_events(spark, data_dir)))
    forecasts = saved_models.forecast_forest(panel, model_terms(spark, data_dir), forest_nodes(spark, data_dir))
    return _write_and_read(spark, forecasts, "forecasts_forest")


def _model_row_sql(kind: str) -> str:
    cols = []
    for f in FEATURES:
        for part in ("lo", "hi", "coefficient"):
            cols.append(f"max(CASE WHEN term = '{f}' THEN {part} END) AS {part}_{f}")
    cols.append("max(CASE WHEN term = 'intercept' THEN coefficient END) AS intercept")
    cols.append("max(CASE WHEN role = 'label' THEN lo END) AS lo_label")
    cols.append("max(CASE WHEN role = 'label' THEN hi END) AS hi_label")
    return (
        f"SELECT model_id, {', '.join(cols)} FROM (SELECT DISTINCT * FROM model_terms WHERE model_kind = '{kind}') t "
        "GROUP BY model_id"
    )


def _span_sql(lo: str, hi: str) -> str:
    return f"(CASE WHEN {hi} = {lo} THEN 1.0 ELSE {hi} - {lo} END)"


def _scaled_sql(f: str) -> str:
    return f"((CAST(r.{f} AS DOUBLE) - m.lo_{f}) / {_span_sql(f'm.lo_{f}', f'm.hi_{f}')})"


NEW_EVENTS_SQL = "(SELECT * FROM shop_events WHERE src_file IN ('2020-Jan.csv', '2020-Feb.csv'))"

_RAW_SQL = "m.intercept" + "".join(f" + m.coefficient_{f} * {_scaled_sql(f)}" for f in FEATURES)

FORECAST_WITH_SAVED_LINEAR_SQL = f"""WITH {panel_ctes(NEW_EVENTS_SQL)},
m AS ({_model_row_sql('linear')}),
f AS (SELECT m.model_id, r.year_week, r.product_id, r.category_id, r.price,
             ({_RAW_SQL}) * {_span_sql('m.lo_label', 'm.hi_label')} + m.lo_label AS predicted_units
      FROM rolled r CROSS JOIN m)
SELECT model_id, year_week, product_id, category_id, price, predicted_units,
       {round_demand_sql('predicted_units')} AS predicted
FROM f"""

_FEATURE_OF_NODE_SQL = "CASE nd.feature " + " ".join(f"WHEN '{f}' THEN w.s_{f}" for f in FEATURES) + " END"

FORECAST_WITH_SAVED_FOREST_SQL = f"""WITH RECURSIVE {panel_ctes(NEW_EVENTS_SQL)},
m AS ({_model_row_sql('forest')}),
n AS (SELECT DISTINCT * FROM forest_nodes),
x AS (SELECT m.model_id, r.year_week, r.product_id, r.category_id, r.price, m.lo_label, m.hi_label,
             {', '.join(f'{_scaled_sql(f)} AS s_{f}' for f in FEATURES)}
      FROM rolled r CROSS JOIN m),
walk AS (
  SELECT x.*, t.tree, 0 AS node FROM x JOIN (SELECT DISTINCT model_id, tree FROM n) t ON t.model_id = x.model_id
  UNION ALL
  SELECT w.* EXCLUDE (node),
         CASE WHEN {_FEATURE_OF_NODE_SQL} <= nd.threshold THEN nd.left_node ELSE nd.right_node END AS node
  FROM walk w JOIN n nd ON nd.model_id = w.model_id AND nd.tree = w.tree AND nd.node = w.node
  WHERE nd.feature IS NOT NULL),
leaves AS (
  SELECT w.model_id, w.year_week, w.product_id, w.category_id, w.price, avg(leaf.value) AS s
  FROM walk w JOIN n leaf ON leaf.model_id = w.model_id AND leaf.tree = w.tree AND leaf.node = w.node
  WHERE leaf.feature IS NULL
  GROUP BY w.model_id, w.year_week, w.product_id, w.category_id, w.price)
SELECT x.model_id, x.year_week, x.product_id, x.category_id, x.price,
       l.s * {_span_sql('x.lo_label', 'x.hi_label')} + x.lo_label AS predicted
FROM x LEFT JOIN leaves l ON l.model_id = x.model_id AND l.year_week = x.year_week AND l.product_id = x.product_id
                          AND l.category_id = x.category_id AND l.price = x.price"""


# ---------------------------------------------------------------- scoring


def weekly_actuals(events: DataFrame) -> DataFrame:
    """Purchases per (year_week, product, category, exact price) of priced events."""
    return feat.weekly_counts(events).select(*PANEL_KEYS, F.col("purchase").alias("actual"))


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per (run_id, key), the forecast with the latest made_at, ties to the larger forecast_id.

    A max_by aggregation rather than a window, so re-issued keys combine map-side.
    """
    pick = F.max_by(F.struct("predicted", "model_kind"), F.struct("made_at", "forecast_id"))
    return (
        forecasts.groupBy("run_id", *PANEL_KEYS)
        .agg(pick.alias("_f"))
        .select("run_id", *PANEL_KEYS, F.col("_f.predicted").alias("predicted"), F.col("_f.model_kind").alias("model_kind"))
    )


def score_forecasts(forecasts: DataFrame, events: DataFrame) -> DataFrame:
    """Per run: number scored and the five metrics of the latest forecasts against actual purchases."""
    latest = latest_forecasts(forecasts)
    p = F.col("predicted")
    scored = (
        latest.where(p.isNotNull() & ~F.isnan(p))
        .join(weekly_actuals(events), list(PANEL_KEYS), "inner")
        .where(F.col("actual") != 0)
        .select("run_id", F.col("actual").cast("double").alias("y"), p.alias("p"))
    )
    runs = forecasts.groupBy("run_id").agg(F.max("model_kind").alias("model_kind"))
    metrics = scored.groupBy("run_id").agg(*metric_columns("y", "p"))
    return runs.join(metrics, "run_id", "left").select(
        "run_id",
        "model_kind",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        "mae",
        "mse",
        "mape",
        "maape",
        "r2",
    )


def evaluate_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored forecast run: rows scored and the five metrics against actual purchases."""
    return score_forecasts(weekly_forecasts(spark, data_dir), shop_events(spark, data_dir))


def metrics_sql(y: str = "y", p: str = "p") -> str:
    """SQL select list of n_scored and the five metrics of columns y and p."""
    r = f"abs(({y} - {p}) / ({y} + 1e-10))"
    return (
        f"CAST(count({y}) AS BIGINT) AS n_scored, avg(abs({y} - {p})) AS mae, avg(({y} - {p}) * ({y} - {p})) AS mse, "
        f"avg({r}) * 100.0 AS mape, avg(atan({r})) AS maape, "
        f"1.0 - avg(({y} - {p}) * ({y} - {p})) / nullif(var_pop({y}), 0) AS r2"
    )


EVALUATE_STORED_FORECASTS_SQL = f"""WITH {PRICED_CTE},
act AS (SELECT year_week, product_id, category_id, price, count(*) FILTER (WHERE event_type = 'purchase') AS y
        FROM pr GROUP BY 1, 2, 3, 4),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, year_week, product_id, category_id, price
                                                       ORDER BY made_at DESC, forecast_id DESC) AS rn
                          FROM weekly_forecasts) q WHERE rn = 1),
scored AS (SELECT l.run_id, CAST(a.y AS DOUBLE) AS y, l.predicted AS p
           FROM latest l JOIN act a USING (year_week, product_id, category_id, price)
           WHERE l.predicted IS NOT NULL AND NOT isnan(l.predicted) AND a.y <> 0),
runs AS (SELECT run_id, max(model_kind) AS model_kind FROM weekly_forecasts GROUP BY run_id)
SELECT runs.run_id, runs.model_kind, {metrics_sql('s.y', 's.p')}
FROM runs LEFT JOIN scored s ON s.run_id = runs.run_id GROUP BY runs.run_id, runs.model_kind"""


def naive_metrics(weekly: DataFrame) -> DataFrame:
    """Score each purchase row against the previous row of its series (which may have 0 purchases)."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year_week", "price")
    prev = weekly.select("purchase", F.lag("purchase").over(w).alias("_prev"))
    scored = prev.where((F.col("purchase") != 0) & F.col("_prev").isNotNull()).select(
        F.col("purchase").cast("double").alias("y"), F.col("_prev").cast("double").alias("p")
    )
    return scored.agg(*metric_columns("y", "p"))


def naive_last_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of predicting each purchase row by the previous row of its series."""
    return naive_metrics(feat.weekly_counts(shop_events(spark, data_dir)))


NAIVE_LAST_WEEK_METRICS_SQL = f"""WITH {PANEL_CTES},
s AS (SELECT CAST(purchase AS DOUBLE) AS y,
             CAST(lag(purchase) OVER (PARTITION BY product_id, category_id ORDER BY year_week, price) AS DOUBLE) AS p
      FROM rolled)
SELECT {metrics_sql()} FROM s WHERE y <> 0 AND p IS NOT NULL"""


def forecast_bias(forecasts: DataFrame, events: DataFrame) -> DataFrame:
    """Per run and forecast week: rows scored, mean signed error (forecast minus actual) and mean actual.

    Same selection as ``score_forecasts``: the latest forecast per key, a
    usable prediction and a non-zero actual.
    """
    latest = latest_forecasts(forecasts)
    p = F.col("predicted")
    scored = (
        latest.where(p.isNotNull() & ~F.isnan(p))
        .join(weekly_actuals(events), list(PANEL_KEYS), "inner")
        .where(F.col("actual") != 0)
    )
    return scored.groupBy("run_id", "year_week").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(p - F.col("actual")).alias("mean_error"),
        F.avg(F.col("actual").cast("double")).alias("mean_actual"),
    )


def forecast_bias_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored forecast run and week: rows scored, mean signed error and mean actual."""
    return forecast_bias(weekly_forecasts(spark, data_dir), shop_events(spark, data_dir))


FORECAST_BIAS_BY_WEEK_SQL = f"""WITH {PRICED_CTE},
act AS (SELECT year_week, product_id, category_id, price, count(*) FILTER (WHERE event_type = 'purchase') AS y
        FROM pr GROUP BY 1, 2, 3, 4),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, year_week, product_id, category_id, price
                                                       ORDER BY made_at DESC, forecast_id DESC) AS rn
                          FROM weekly_forecasts) q WHERE rn = 1)
SELECT l.run_id, l.year_week, CAST(count(*) AS BIGINT) AS n_scored, avg(l.predicted - a.y) AS mean_error,
       avg(CAST(a.y AS DOUBLE)) AS mean_actual
FROM latest l JOIN act a USING (year_week, product_id, category_id, price)
WHERE l.predicted IS NOT NULL AND NOT isnan(l.predicted) AND a.y <> 0
GROUP BY l.run_id, l.year_week"""
