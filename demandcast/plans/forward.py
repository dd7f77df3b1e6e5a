"""Forward forecasts: a linear model whose features are all known before the forecast week.

Each row of the weekly panel is described by its product, category, price and
week and by the series' event counts over the three calendar weeks before it.
Rows without purchases stay, since a forecast cannot know them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import PANEL_KEYS, SERIES_KEYS
from demandcast.functions.dates import event_date, week_index, year_week
from demandcast.functions.metrics import metric_columns
from demandcast.operators import features as feat
from demandcast.operators import models, prepare, saved_models
from demandcast.session import materialize, new_output_dir
from demandcast.sources.tables import shop_events

PRIOR = tuple(f"{c}_prior_3_weeks" for c in feat.ROLLED)
FORWARD_FEATURES = ("product_id", "category_id", "price", "year_week", *PRIOR)
LAST_TRAINING_WEEK = 201952


def forward_rows(weekly: DataFrame) -> DataFrame:
    """Weekly counts with the features known before each week, and the week's purchases."""
    return feat.with_prior_weeks(weekly).select(*PANEL_KEYS, *PRIOR, "purchase")


def fit_forward(rows: DataFrame, out: str, model_id: str = "forward") -> DataFrame:
    """Fit least squares on all ``rows`` and save it with its feature order; returns the saved terms."""
    inputs = materialize(prepare.assemble(rows, FORWARD_FEATURES), "forward_input")
    stats = materialize(prepare.scaler_stats(inputs, FORWARD_FEATURES), "forward_scaler")
    model = models.fit_linear(prepare.scale(inputs, stats))
    model.write().save(f"{out}/model")
    models.linear_terms(model, stats, model_id, FORWARD_FEATURES).write.parquet(f"{out}/terms")
    return rows.sparkSession.read.parquet(f"{out}/terms")


def leak_free_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the weeks of 2019 and score those of 2020, with features known before each week."""
    out = new_output_dir(spark, "leak_free_backtest")
    rows = materialize(forward_rows(feat.weekly_counts(shop_events(spark, data_dir))), "forward_rows")
    train, test = (rows.where(c) for c in (F.col("year_week") <= LAST_TRAINING_WEEK, F.col("year_week") > LAST_TRAINING_WEEK))
    terms = fit_forward(train, out)
    forecasts = saved_models.forecast_linear(test, terms, FORWARD_FEATURES)
    forecasts.join(test.select(*PANEL_KEYS, "purchase"), list(PANEL_KEYS)).write.parquet(f"{out}/predictions")

    y, p = F.col("purchase").cast("double"), F.col("predicted").cast("double")
    n, mae, mse, _, _, r2 = metric_columns(y, p)
    _, _, _, mape, maape, _ = metric_columns(F.when(y != 0, y), p)
    scored = spark.read.parquet(f"{out}/predictions").agg(n.alias("n_test"), mae, mse, mape, maape, r2)
    return scored.select(F.lit(train.count()).cast("bigint").alias("n_train"), "*")


def next_week_rows(events: DataFrame) -> DataFrame:
    """One row per product and category for the week after the log: its latest price and recent counts."""
    latest = F.max(F.struct("event_time", "event_seq")).alias("_latest")
    counts = [F.count_if(F.col("event_type") == t).alias(t) for t in feat.ROLLED]
    weekly = feat.priced(events).withColumn("year_week", year_week(event_date("event_time")))
    weekly = weekly.groupBy(*PANEL_KEYS).agg(*counts, latest).withColumn("_wk", week_index("year_week"))
    weekly = materialize(weekly, "latest_weeks")
    ahead = F.broadcast(weekly.agg((F.max("_wk") + 1).alias("_next")))
    recent = F.col("_wk") >= F.col("_next") - 3
    monday = F.date_add(F.lit("1970-01-05").cast("date"), (F.col("_next") * 7).cast("int"))
    sums = [F.coalesce(F.sum(F.when(recent, F.col(c))), F.lit(0)).alias(name) for c, name in zip(feat.ROLLED, PRIOR)]
    rows = weekly.crossJoin(ahead).groupBy(*SERIES_KEYS, "_next").agg(F.max_by("price", "_latest").alias("price"), *sums)
    return rows.select(year_week(monday).cast("int").alias("year_week"), *SERIES_KEYS, "price", *PRIOR)


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every product's purchases in the week after the log ends; writes model and forecasts."""
    out = new_output_dir(spark, "next_week")
    events = shop_events(spark, data_dir)
    terms = fit_forward(forward_rows(feat.weekly_counts(events)), out)
    forecasts = saved_models.forecast_linear(next_week_rows(events), terms, FORWARD_FEATURES)
    forecasts.drop("model_id").write.parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")
