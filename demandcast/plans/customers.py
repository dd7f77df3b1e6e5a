"""Customer jobs: retention by cohort, carts left open and products bought again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import event_date, week_monday
from demandcast.session import materialize
from demandcast.sources.tables import shop_events


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per week of first activity and calendar week since: the cohort's users and those active.

    Weeks up to the last one of the log appear even without active users. Events
    reduce to distinct (user, week) pairs first, so a busy user weighs one row a week.
    """
    weeks = events.where(F.col("user_id").isNotNull()).select("user_id", week_monday(event_date("event_time")).alias("_week"))
    first = F.min("_week").over(Window.partitionBy("user_id")).alias("cohort_week")
    active = weeks.distinct().select("user_id", "_week", first).groupBy("cohort_week", "_week")
    active = materialize(active.agg(F.count(F.lit(1)).alias("active_users")), "cohort_weeks")

    users = active.where(F.col("_week") == F.col("cohort_week")).select("cohort_week", F.col("active_users").alias("users"))
    last = active.agg(F.max("_week").alias("_last"))
    every = F.explode(F.sequence("cohort_week", "_last", F.expr("INTERVAL 7 DAYS"))).alias("_week")
    grid = users.crossJoin(F.broadcast(last)).select("cohort_week", "users", every)
    found = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_week", "_week"], "left").select(
        "cohort_week",
        (F.datediff("_week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "users",
        found.alias("active_users"),
        (found / F.col("users")).alias("retention"),
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week users first appear in and week since: how many of them are active, and their share."""
    return retention_cohorts(shop_events(spark, data_dir))


_MONDAY_SQL = "CAST(date_trunc('week', event_time) AS DATE)"

USER_RETENTION_COHORTS_SQL = f"""WITH uw AS (SELECT DISTINCT user_id, {_MONDAY_SQL} AS w FROM shop_events),
c AS (SELECT user_id, min(w) AS cohort_week FROM uw GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS users FROM c GROUP BY 1),
weeks AS (SELECT CAST(unnest(generate_series((SELECT min(w) FROM uw), (SELECT max(w) FROM uw), INTERVAL 7 DAY)) AS DATE) AS w),
a AS (SELECT cohort_week, w, count(*) AS active FROM uw JOIN c USING (user_id) GROUP BY 1, 2)
SELECT n.cohort_week, CAST((weeks.w - n.cohort_week) // 7 AS INTEGER) AS weeks_later, CAST(users AS BIGINT) AS users,
       CAST(coalesce(active, 0) AS BIGINT) AS active_users, coalesce(active, 0) / users AS retention
FROM n JOIN weeks ON weeks.w >= n.cohort_week LEFT JOIN a ON a.cohort_week = n.cohort_week AND a.w = weeks.w"""


def latest_in_cart(events: DataFrame) -> DataFrame:
    """User-product pairs whose latest cart, removal or purchase event is a cart event."""
    steps = events.where(F.col("event_type").isin("cart", "remove_from_cart", "purchase"))
    latest = F.max_by(F.struct("event_type", "event_time", "price"), F.struct("event_time", "event_seq"))
    pairs = steps.groupBy("user_id", "product_id").agg(latest.alias("_e")).where(F.col("_e.event_type") == "cart")
    return pairs.select("user_id", "product_id", F.col("_e.event_time").alias("cart_time"), F.col("_e.price").alias("price"))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that users put in the cart and neither bought nor removed since, for reminders."""
    return latest_in_cart(shop_events(spark, data_dir))


OPEN_CARTS_SQL = """SELECT user_id, product_id, event_time AS cart_time, price
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, event_seq DESC) AS rn
      FROM shop_events WHERE event_type IN ('cart', 'remove_from_cart', 'purchase')) q
WHERE rn = 1 AND event_type = 'cart'"""


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Per product: its buyers, those who bought it in two or more weeks, and their share."""
    week = week_monday(event_date("event_time"))
    buyers = events.where(F.col("event_type") == "purchase").groupBy("product_id", "user_id")
    buyers = buyers.agg(F.min(week).alias("_first"), F.max(week).alias("_last"))
    again = F.count_if(F.col("_first") < F.col("_last"))
    return buyers.groupBy("product_id").agg(
        F.count("user_id").alias("buyers"), again.alias("repeat_buyers"), F.try_divide(again, F.count("user_id")).alias("repeat_rate")
    )


def repeat_buyer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the share of its buyers who purchase it in two or more ISO weeks."""
    return repeat_buyers(shop_events(spark, data_dir))


REPEAT_BUYER_RATE_SQL = f"""WITH b AS (SELECT product_id, user_id, count(DISTINCT {_MONDAY_SQL}) AS weeks
           FROM shop_events WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT product_id, CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE weeks >= 2) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE weeks >= 2) / count(*) AS repeat_rate
FROM b GROUP BY 1"""
