"""Feature jobs: lookups, the weekly product panel, history features and model input.

The ``*_SQL`` constants state the same results in plain SQL over the tables
by name; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import FEATURES, PANEL_KEYS
from demandcast.operators import features as feat
from demandcast.operators import prepare
from demandcast.session import materialize, new_output_dir
from demandcast.sources.tables import shop_events


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.drop_zero_price(shop_events(spark, data_dir))


def drop_zero_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose price is not exactly 0; null and negative prices stay."""
    return _kept(spark, data_dir).select("event_seq", "price")


DROP_ZERO_PRICE_SQL = "SELECT event_seq, price FROM shop_events WHERE price IS DISTINCT FROM 0.0"


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events per product over the whole log."""
    return feat.product_popularity(_kept(spark, data_dir))


def brand_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events (price not 0) per non-null brand, brands compared as exact text."""
    return feat.brand_popularity(_kept(spark, data_dir))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events with a product per non-null session over the whole log."""
    return feat.session_activity(_kept(spark, data_dir))


def product_brand_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based ids of the distinct (product, brand) pairs of kept events, in sorted order."""
    return feat.product_brand_ids(_kept(spark, data_dir))


def lookup_ctes(source: str = "shop_events") -> str:
    """SQL common table expressions of the kept events and their four lookups, over ``source``."""
    return f"""kept AS (SELECT * FROM {source} WHERE price IS DISTINCT FROM 0.0),
pp AS (SELECT product_id, CAST(count(*) AS BIGINT) AS product_popularity FROM kept GROUP BY product_id),
bp AS (SELECT brand, CAST(count(*) AS BIGINT) AS brand_popularity FROM kept WHERE brand IS NOT NULL GROUP BY brand),
sa AS (SELECT user_session, CAST(count(product_id) AS BIGINT) AS session_activity
       FROM kept WHERE user_session IS NOT NULL GROUP BY user_session),
mix AS (SELECT product_id, brand, CAST(row_number() OVER (ORDER BY product_id, brand) - 1 AS BIGINT) AS product_brand_mix
        FROM (SELECT DISTINCT product_id, brand FROM kept WHERE brand IS NOT NULL) d)"""


LOOKUP_CTES = lookup_ctes()

PRODUCT_POPULARITY_SQL = f"WITH {LOOKUP_CTES} SELECT * FROM pp"
BRAND_POPULARITY_SQL = f"WITH {LOOKUP_CTES} SELECT * FROM bp"
SESSION_ACTIVITY_SQL = f"WITH {LOOKUP_CTES} SELECT * FROM sa"
PRODUCT_BRAND_IDS_SQL = f"WITH {LOOKUP_CTES} SELECT * FROM mix"

YEAR_WEEK_SQL = "CAST(isoyear(CAST(event_time AS DATE)) * 100 + week(CAST(event_time AS DATE)) AS INTEGER)"

def panel_ctes(source: str = "shop_events") -> str:
    """SQL common table expressions up to the weekly panel (``panel``), its rolling sums
    (``rolled``) and the labelled rows (``labelled``), over the events in ``source``."""
    return f"""{lookup_ctes(source)},
ev AS (
  SELECT k.event_seq, k.event_type, k.product_id, k.category_id, k.price,
         pp.product_popularity, bp.brand_popularity,
         coalesce(sa.session_activity, 0) AS session_activity,
         coalesce(mix.product_brand_mix, -1) AS product_brand_mix,
         {YEAR_WEEK_SQL.replace('event_time', 'k.event_time')} AS year_week,
         CASE WHEN isodow(CAST(k.event_time AS DATE)) >= 6 THEN 1 ELSE 0 END AS weekend
  FROM kept k
  LEFT JOIN pp ON pp.product_id = k.product_id
  LEFT JOIN bp ON bp.brand = k.brand
  LEFT JOIN sa ON sa.user_session = k.user_session
  LEFT JOIN mix ON mix.product_id = k.product_id AND mix.brand = k.brand
  WHERE k.price IS NOT NULL),
panel AS (
  SELECT year_week, product_id, category_id, price,
         CAST(coalesce(arg_min(product_popularity, event_seq) FILTER (WHERE product_popularity IS NOT NULL), 0) AS BIGINT) AS product_popularity,
         CAST(coalesce(arg_min(brand_popularity, event_seq) FILTER (WHERE brand_popularity IS NOT NULL), 0) AS BIGINT) AS brand_popularity,
         CAST(sum(session_activity) AS BIGINT) AS session_activity,
         CAST(CASE WHEN 2 * sum(weekend) > count(*) THEN 1 ELSE 0 END AS INTEGER) AS Week_Part,
         CAST(coalesce(arg_min(product_brand_mix, event_seq) FILTER (WHERE product_brand_mix IS NOT NULL), 0) AS BIGINT) AS product_brand_mix,
         CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase,
         CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS remove_from_cart,
         CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart
  FROM ev GROUP BY year_week, product_id, category_id, price),
rolled AS (
  SELECT *,
         CAST(sum(view) OVER w AS BIGINT) AS view_last_3_weeks,
         CAST(sum(purchase) OVER w AS BIGINT) AS purchase_last_3_weeks,
         CAST(sum(remove_from_cart) OVER w AS BIGINT) AS remove_from_cart_last_3_weeks,
         CAST(sum(cart) OVER w AS BIGINT) AS cart_last_3_weeks
  FROM panel
  WINDOW w AS (PARTITION BY product_id, category_id ORDER BY year_week, price ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)),
labelled AS (SELECT * FROM rolled WHERE purchase <> 0)"""


PANEL_CTES = panel_ctes()


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ISO week, product, category and price with lookups, week part and event counts."""
    return feat.weekly_panel(shop_events(spark, data_dir))


WEEKLY_PANEL_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"


def rolling_event_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel with each count summed over the row and up to three earlier series rows."""
    return feat.rolling_sums(feat.weekly_panel(shop_events(spark, data_dir)))


ROLLING_EVENT_SUMS_SQL = f"WITH {PANEL_CTES} SELECT * FROM rolled"


def panel_rows_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly panel rows per ISO week."""
    return feat.rows_per_week(feat.weekly_counts(shop_events(spark, data_dir)))


PANEL_ROWS_PER_WEEK_SQL = f"WITH {PANEL_CTES} SELECT year_week, CAST(count(*) AS BIGINT) AS rows FROM panel GROUP BY 1"


def prior_week_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly panel row: its series' event counts over the three calendar weeks before."""
    return feat.prior_week_sums(feat.weekly_counts(shop_events(spark, data_dir)))


WEEK_INDEX_SQL = (
    "datediff('day', DATE '1970-01-05', "
    "make_date(CAST(year_week // 100 AS BIGINT), 1, 4) - CAST(isodow(make_date(CAST(year_week // 100 AS BIGINT), 1, 4)) - 1 AS INTEGER)"
    " + CAST((year_week % 100 - 1) * 7 AS INTEGER)) // 7"
)

PRIOR_WEEK_SUMS_SQL = f"""WITH {PANEL_CTES},
sw AS (SELECT product_id, category_id, year_week, {WEEK_INDEX_SQL} AS wk,
              sum(view) AS view, sum(purchase) AS purchase, sum(remove_from_cart) AS remove_from_cart, sum(cart) AS cart
       FROM panel GROUP BY 1, 2, 3),
pr AS (SELECT product_id, category_id, year_week,
              CAST(coalesce(sum(view) OVER w, 0) AS BIGINT) AS view_prior_3_weeks,
              CAST(coalesce(sum(purchase) OVER w, 0) AS BIGINT) AS purchase_prior_3_weeks,
              CAST(coalesce(sum(remove_from_cart) OVER w, 0) AS BIGINT) AS remove_from_cart_prior_3_weeks,
              CAST(coalesce(sum(cart) OVER w, 0) AS BIGINT) AS cart_prior_3_weeks
       FROM sw WINDOW w AS (PARTITION BY product_id, category_id ORDER BY wk RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT p.year_week, p.product_id, p.category_id, p.price,
       pr.view_prior_3_weeks, pr.purchase_prior_3_weeks, pr.remove_from_cart_prior_3_weeks, pr.cart_prior_3_weeks
FROM panel p JOIN pr USING (product_id, category_id, year_week)"""


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled panel of the whole log (rolling sums, then purchase rows only)."""
    return feat.labelled_panel(shop_events(spark, data_dir))


def build_model_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature job: build the labelled weekly panel, write it, and return the written table."""
    out = new_output_dir(spark, "model_panel")
    labelled_panel(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


BUILD_MODEL_PANEL_SQL = f"WITH {PANEL_CTES} SELECT * FROM labelled"


# ---------------------------------------------------------------- model input


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled panel row: the 13 model features in order and the purchase label."""
    return prepare.assemble(labelled_panel(spark, data_dir))


FEATURE_LIST_SQL = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + "]"

MODEL_INPUT_ROWS_SQL = f"""WITH {PANEL_CTES}
SELECT year_week, product_id, category_id, price, {FEATURE_LIST_SQL} AS features, CAST(purchase AS DOUBLE) AS label
FROM labelled"""


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each model feature and of the label, one row per term."""
    return prepare.scaler_stats(model_input_rows(spark, data_dir))


SCALER_STATS_SQL = f"WITH {PANEL_CTES} " + " UNION ALL ".join(
    [
        f"SELECT '{c}' AS term, 'feature' AS role, CAST({i} AS INTEGER) AS position, "
        f"CAST(min(CAST({c} AS DOUBLE)) AS DOUBLE) AS lo, CAST(max(CAST({c} AS DOUBLE)) AS DOUBLE) AS hi FROM labelled"
        for i, c in enumerate(FEATURES)
    ]
    + [
        "SELECT 'purchase' AS term, 'label' AS role, CAST(NULL AS INTEGER) AS position, "
        "CAST(min(CAST(purchase AS DOUBLE)) AS DOUBLE) AS lo, CAST(max(CAST(purchase AS DOUBLE)) AS DOUBLE) AS hi FROM labelled"
    ]
)


def scaled_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows scaled into the unit range with the minimum and maximum of all rows."""
    rows = materialize(model_input_rows(spark, data_dir))
    return prepare.scale(rows, prepare.scaler_stats(rows))


def _scaled_expr(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"(({x} - s.lo_{c}) / CASE WHEN s.hi_{c} = s.lo_{c} THEN 1.0 ELSE s.hi_{c} - s.lo_{c} END)"


_STATS_ROW_SQL = "SELECT " + ", ".join(
    f"min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}" for c in (*FEATURES, "purchase")
) + " FROM labelled"

SCALED_MODEL_INPUT_SQL = f"""WITH {PANEL_CTES}, s AS ({_STATS_ROW_SQL})
SELECT year_week, product_id, category_id, price,
       [{", ".join(_scaled_expr(c) for c in FEATURES)}] AS features, {_scaled_expr("purchase")} AS label
FROM labelled CROSS JOIN s"""


def sequence_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled model rows as sequences of one time step (1 x 13) for the recurrent network."""
    return prepare.to_sequences(scaled_model_input(spark, data_dir))


SEQUENCE_TENSORS_SQL = f"""WITH {PANEL_CTES}, s AS ({_STATS_ROW_SQL})
SELECT year_week, product_id, category_id, price,
       [[{", ".join(_scaled_expr(c) for c in FEATURES)}]] AS sequence, {_scaled_expr("purchase")} AS label
FROM labelled CROSS JOIN s"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded key-hash split of the labelled panel: about 10% test rows."""
    panel = labelled_panel(spark, data_dir).select(*PANEL_KEYS)
    return prepare.random_split(panel).select(*PANEL_KEYS, "is_test")


HOLDOUT_SPLIT_SQL = f"""WITH {PANEL_CTES}
SELECT year_week, product_id, category_id, price,
       CAST(('0x' || substr(md5(concat_ws('|', '42', year_week, product_id, category_id, CAST(round(price * 100) AS BIGINT))), 1, 8))::BIGINT AS DOUBLE) / 4294967296.0 < 0.1 AS is_test
FROM labelled"""


# ---------------------------------------------------------------- weekly reports of priced events


def two_price_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product weeks of priced events sold at two or more prices."""
    return feat.two_price_weeks(shop_events(spark, data_dir))


PRICED_CTE = f"pr AS (SELECT *, {YEAR_WEEK_SQL} AS year_week FROM shop_events WHERE price IS NOT NULL AND price <> 0.0)"

TWO_PRICE_WEEKS_SQL = f"""WITH {PRICED_CTE}
SELECT year_week, product_id, category_id, CAST(count(DISTINCT price) AS BIGINT) AS n_prices,
       min(price) AS min_price, max(price) AS max_price, CAST(count(*) AS BIGINT) AS events
FROM pr GROUP BY 1, 2, 3 HAVING count(DISTINCT price) >= 2"""


def weekly_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week and category of priced events: purchases, views and products bought."""
    return feat.weekly_category_demand(shop_events(spark, data_dir))


WEEKLY_CATEGORY_DEMAND_SQL = f"""WITH {PRICED_CTE}
SELECT year_week, category_id,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(count(DISTINCT product_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS products_bought
FROM pr GROUP BY 1, 2"""


def brand_weekly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week and brand of priced events (null brands as one group): purchases and views."""
    return feat.brand_weekly_purchases(shop_events(spark, data_dir))


BRAND_WEEKLY_PURCHASES_SQL = f"""WITH {PRICED_CTE}
SELECT year_week, brand,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views
FROM pr GROUP BY 1, 2"""


WEEKLY_COUNTS_SQL = f"""WITH {PRICED_CTE}
SELECT year_week, product_id, category_id, price,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS remove_from_cart,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase
FROM pr GROUP BY 1, 2, 3, 4"""


