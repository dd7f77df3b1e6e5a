"""Exploration reports over the whole event log, with no price filter.

Each job reads ``shop_events`` and returns one report table. The ``*_SQL``
constants state the same results in plain SQL over the tables by name; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions import dates
from demandcast.functions.dates import event_date, year_week
from demandcast.operators import activity, profile
from demandcast.session import new_output_dir
from demandcast.sources.tables import EVENT_COLUMNS, shop_events


def overall_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, and exact distinct users and products (null counts as a value)."""
    return profile.overall_counts(shop_events(spark, data_dir))


OVERALL_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_users,
       CAST(count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_products
FROM shop_events
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every event column."""
    return profile.null_profile(shop_events(spark, data_dir))


NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) - count({c}) AS BIGINT) AS {c}" for c in EVENT_COLUMNS
) + " FROM shop_events"


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null users per calendar date of event_time."""
    return activity.daily_active_users(shop_events(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_time AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users
FROM shop_events GROUP BY 1
"""


def avg_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the mean over active users of their events that carry a session."""
    return activity.avg_daily_activity(shop_events(spark, data_dir))


AVG_DAILY_ACTIVITY_SQL = """
SELECT date, CAST(avg(n) AS DOUBLE) AS avg_daily_user_session
FROM (SELECT CAST(event_time AS DATE) AS date, user_id, count(user_session) AS n
      FROM shop_events GROUP BY 1, 2) t
GROUP BY date
"""


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null users per Monday-to-Sunday week label."""
    return activity.weekly_active_users(shop_events(spark, data_dir))


WEEK_LABEL_SQL = (
    "strftime(CAST(event_time AS DATE) - CAST(isodow(CAST(event_time AS DATE)) - 1 AS INTEGER), '%Y-%m-%d') || '/' || "
    "strftime(CAST(event_time AS DATE) - CAST(isodow(CAST(event_time AS DATE)) - 1 AS INTEGER) + 6, '%Y-%m-%d')"
)

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT {WEEK_LABEL_SQL} AS week, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users
FROM shop_events GROUP BY 1
"""


def latest_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most recent days of the daily active users report."""
    return profile.latest(daily_active_users(spark, data_dir), "date", 20)


LATEST_DAILY_USERS_SQL = f"SELECT * FROM ({DAILY_ACTIVE_USERS_SQL}) d ORDER BY date DESC LIMIT 20"


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event type, null as its own value."""
    return profile.frequency_table(shop_events(spark, data_dir), "event_type")


EVENT_TYPE_COUNTS_SQL = "SELECT event_type, CAST(count(*) AS BIGINT) AS count FROM shop_events GROUP BY 1"


def product_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per product id, any type, no price filter."""
    return profile.frequency_table(shop_events(spark, data_dir), "product_id")


PRODUCT_EVENT_COUNTS_SQL = "SELECT product_id, CAST(count(*) AS BIGINT) AS count FROM shop_events GROUP BY 1"


def category_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per category id, any type, no price filter."""
    return profile.frequency_table(shop_events(spark, data_dir), "category_id")


CATEGORY_EVENT_COUNTS_SQL = "SELECT category_id, CAST(count(*) AS BIGINT) AS count FROM shop_events GROUP BY 1"


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the most events, ranked, ties to the smaller product_id."""
    counts = profile.frequency_table(shop_events(spark, data_dir), "product_id")
    return profile.top_k(counts, "count", ["product_id"], 20, rank_col="rank").select("rank", "product_id", "count")


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, product_id) AS INTEGER) AS rank, product_id, count
FROM ({PRODUCT_EVENT_COUNTS_SQL}) c ORDER BY count DESC, product_id LIMIT 20
"""


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most active products.

    Counting is a hash aggregation with map-side combining, so each task sends
    one partial count per product it saw; the result is exact, which is within
    any error bound, and costs no more than a sketch because the key space is
    the product catalogue.
    """
    counts = profile.frequency_table(shop_events(spark, data_dir), "product_id")
    return profile.top_k(counts, "count", ["product_id"], 20).select("product_id", "count")


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users in the whole log (relative error about 0.5%)."""
    return activity.approx_distinct_users(shop_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per calendar date (relative error about 1%)."""
    return activity.approx_daily_active_users(shop_events(spark, data_dir))


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per Monday-to-Sunday week."""
    return activity.approx_weekly_active_users(shop_events(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five events with the smallest event_seq."""
    return profile.preview(shop_events(spark, data_dir), "event_seq", 5)


PREVIEW_EVENTS_SQL = "SELECT * FROM shop_events ORDER BY event_seq LIMIT 5"


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of events equal in every column but event_seq, with their first seq and size."""
    return profile.duplicate_events(shop_events(spark, data_dir))


DUPLICATE_EVENTS_REPORT_SQL = """
SELECT CAST(min(event_seq) AS BIGINT) AS first_seq, event_time, product_id, user_id, CAST(count(*) AS BIGINT) AS copies
FROM shop_events
GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, src_file
HAVING count(*) >= 2
"""


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows, rows dated before the file's month, earliest such time."""
    return profile.late_arrivals(shop_events(spark, data_dir))


LATE_ARRIVALS_REPORT_SQL = """
WITH f AS (
  SELECT *, make_timestamp(CAST(substr(src_file, 1, 4) AS BIGINT),
             CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                substr(src_file, 6, 3)) AS BIGINT), 1, 0, 0, 0) AS month_start
  FROM shop_events)
SELECT src_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE event_time < month_start) AS BIGINT) AS late_rows,
       min(event_time) FILTER (WHERE event_time < month_start) AS earliest_late_time
FROM f GROUP BY src_file
"""


# ---------------------------------------------------------------- per-event derived columns


def event_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, a 0/1 column for each of the four event types."""
    from demandcast.operators.features import one_hot

    ev = shop_events(spark, data_dir).select("event_seq", "event_type")
    return one_hot(ev).select("event_seq", "view", "cart", "remove_from_cart", "purchase")


EVENT_TYPE_FLAGS_SQL = """
SELECT event_seq,
       CAST(coalesce(event_type = 'view', false) AS INTEGER) AS view,
       CAST(coalesce(event_type = 'cart', false) AS INTEGER) AS cart,
       CAST(coalesce(event_type = 'remove_from_cart', false) AS INTEGER) AS remove_from_cart,
       CAST(coalesce(event_type = 'purchase', false) AS INTEGER) AS purchase
FROM shop_events
"""


def week_part_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: 0 on Monday to Friday, 1 at the weekend."""
    ev = shop_events(spark, data_dir)
    return ev.select("event_seq", dates.week_part("event_time").alias("Week_Part"))


WEEK_PART_FLAGS_SQL = """
SELECT event_seq, CAST(CASE WHEN isodow(CAST(event_time AS DATE)) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS Week_Part
FROM shop_events
"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: date, day of month, month, year, clock time and weekday name."""
    ev = shop_events(spark, data_dir)
    parts = dates.calendar_parts("event_time")
    return ev.select("event_seq", *[v.alias(k) for k, v in parts.items()])


CALENDAR_PARTS_SQL = """
SELECT event_seq, CAST(event_time AS DATE) AS date,
       CAST(day(event_time) AS VARCHAR) AS single_date, CAST(month(event_time) AS VARCHAR) AS month,
       strftime(event_time, '%Y') AS year, strftime(event_time, '%H:%M:%S') AS time,
       strftime(event_time, '%a') AS day_of_week
FROM shop_events
"""


def _event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_events(spark, data_dir).select(dates.event_date("event_time").alias("date")).distinct()


def iso_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: ISO year, ISO week and the integer key year * 100 + week."""
    d = _event_dates(spark, data_dir)
    return d.select(
        "date",
        dates.iso_year("date").alias("iso_year"),
        dates.iso_week("date").alias("iso_week"),
        dates.year_week("date").alias("year_week"),
    )


ISO_YEAR_WEEK_SQL = """
SELECT date, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
       CAST(isoyear(date) * 100 + week(date) AS INTEGER) AS year_week
FROM (SELECT DISTINCT CAST(event_time AS DATE) AS date FROM shop_events) d
"""


def pad_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: the unpadded week key text and its six-character repaired form."""
    d = _event_dates(spark, data_dir).withColumn("raw_key", dates.unpadded_week_key("date"))
    return d.select("date", "raw_key", dates.pad_week_key("raw_key").alias("year_week"))


PAD_YEAR_WEEK_SQL = """
SELECT date, raw_key, substr(raw_key, 1, 4) || lpad(substr(raw_key, 5, 2), 2, '0') AS year_week
FROM (SELECT date, CAST(isoyear(date) AS VARCHAR) || CAST(week(date) AS VARCHAR) AS raw_key
      FROM (SELECT DISTINCT CAST(event_time AS DATE) AS date FROM shop_events) d) k
"""


def week_range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: its Monday-to-Sunday week as yyyy-MM-dd/yyyy-MM-dd."""
    d = _event_dates(spark, data_dir)
    return d.select("date", dates.week_label("date").alias("week"))


WEEK_RANGE_LABELS_SQL = """
SELECT date, strftime(date - CAST(isodow(date) - 1 AS INTEGER), '%Y-%m-%d') || '/' ||
             strftime(date - CAST(isodow(date) - 1 AS INTEGER) + 6, '%Y-%m-%d') AS week
FROM (SELECT DISTINCT CAST(event_time AS DATE) AS date FROM shop_events) d
"""


def drop_sessionless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that carry a session id (empty text counts as a session)."""
    from demandcast.operators.features import drop_sessionless as keep_sessions

    return keep_sessions(shop_events(spark, data_dir)).select("event_seq", "user_session")


DROP_SESSIONLESS_SQL = "SELECT event_seq, user_session FROM shop_events WHERE user_session IS NOT NULL"


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: train for the 2019 files, test for the 2020 files (by file, not by time)."""
    from demandcast.operators.prepare import time_split as split_by_file

    return split_by_file(shop_events(spark, data_dir)).select("event_seq", "split")


TIME_SPLIT_SQL = """
SELECT event_seq, CASE WHEN src_file IN ('2019-Oct.csv', '2019-Nov.csv', '2019-Dec.csv') THEN 'train'
                       WHEN src_file IN ('2020-Jan.csv', '2020-Feb.csv') THEN 'test' END AS split
FROM shop_events
"""


def explore_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration job: writes the activity, frequency and funnel tables, returns the profile row."""
    from demandcast.plans.explore import run_exploration

    return run_exploration(spark, shop_events(spark, data_dir))


EXPLORE_EVENTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products,
       CAST(count(*) - count(brand) AS BIGINT) AS null_brand,
       CAST(count(*) - count(price) AS BIGINT) AS null_price,
       CAST(count(*) - count(user_session) AS BIGINT) AS null_user_session,
       CAST(count(*) - count(category_code) AS BIGINT) AS null_category_code
FROM shop_events
"""


def panel_coverage(events: DataFrame) -> DataFrame:
    """Per ISO week: all events and purchases, those with a price other than 0, and their shares."""
    bought = F.col("event_type").eqNullSafe("purchase")
    priced = F.coalesce(F.col("price") != 0.0, F.lit(False))
    weeks = events.groupBy(year_week(event_date("event_time")).cast("int").alias("year_week")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(bought).alias("purchases"),
        F.count_if(priced).alias("panel_events"),
        F.count_if(priced & bought).alias("panel_purchases"),
    )
    return weeks.select(
        "*",
        F.try_divide("panel_events", "events").alias("event_share"),
        F.try_divide("panel_purchases", "purchases").alias("purchase_share"),
    )


def panel_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week, the share of events and of purchases that the price rules let into the weekly panel."""
    return panel_coverage(shop_events(spark, data_dir))


PANEL_COVERAGE_REPORT_SQL = """WITH w AS (
  SELECT CAST(isoyear(event_time) * 100 + week(event_time) AS INTEGER) AS year_week,
         event_type = 'purchase' AS bought, coalesce(price <> 0, false) AS priced FROM shop_events)
SELECT year_week, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE priced) AS BIGINT) AS panel_events,
       CAST(count(*) FILTER (WHERE priced AND bought) AS BIGINT) AS panel_purchases,
       count(*) FILTER (WHERE priced) / count(*) AS event_share,
       count(*) FILTER (WHERE priced AND bought) / nullif(count(*) FILTER (WHERE bought), 0) AS purchase_share
FROM w GROUP BY year_week"""


# A product above this share of all events is a heavy hitter.
HEAVY_SHARE = 0.005
# Values that a frequency summary tracks: its error stays below 0.05% of the events it has seen.
TRACKED = 10_000


def heavy_products(events: DataFrame, folder: str) -> DataFrame:
    """Products with more than HEAVY_SHARE of all events and their estimated counts.

    Writes one frequency summary of bounded size per monthly file to ``folder``, then merges the
    stored summaries.
    """
    summary = F.expr(f"approx_top_k_accumulate(product_id, {TRACKED})").alias("summary")
    events.groupBy("src_file").agg(summary, F.count(F.lit(1)).alias("events")).write.parquet(folder)
    merged = events.sparkSession.read.parquet(folder).agg(
        F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"), F.sum("events").alias("events")
    )
    most = int(1 / HEAVY_SHARE) * 2  # more products than can hold such a share
    found = merged.select("events", F.expr(f"explode(approx_top_k_estimate(summary, {most}))").alias("_top"))
    found = found.where(F.col("_top.count") > HEAVY_SHARE * F.col("events"))
    return found.select(F.col("_top.item").alias("product_id"), F.col("_top.count").alias("count"))


def approx_top_products_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than 0.5% of all events, from mergeable summaries of bounded size."""
    return heavy_products(shop_events(spark, data_dir), new_output_dir(spark, "product_summaries"))


def brand_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands written in several spellings (case or outer white space) and their event counts."""
    return profile.brand_variants(shop_events(spark, data_dir))


BRAND_VARIANTS_SQL = """
SELECT brand_key, CAST(count(*) AS BIGINT) AS spellings, list_sort(list(brand)) AS variants,
       CAST(sum(n) AS BIGINT) AS events
FROM (SELECT lower(regexp_replace(brand, '^\\s+|\\s+$', '', 'g')) AS brand_key, brand, count(*) AS n
      FROM shop_events WHERE brand IS NOT NULL GROUP BY 1, 2) s
GROUP BY brand_key HAVING count(*) >= 2
"""
