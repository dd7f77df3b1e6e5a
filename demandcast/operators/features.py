"""Event filters, lookup features and the weekly product panel.

The panel has one row per (year_week, product_id, category_id, price) of kept
events with a price. Lookups that depend only on a product or a brand are
joined after the weekly aggregation, on the panel, which is small; only the
session size, which depends on whole sessions, is joined to events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import EVENT_TYPES, PANEL_KEYS, SERIES_KEYS
from demandcast.functions.dates import event_date, week_index, week_part, year_week
from demandcast.session import materialize


# ---------------------------------------------------------------- filters


def drop_zero_price(events: DataFrame) -> DataFrame:
    """Remove price == 0 (0.0 and -0.0); null and negative prices stay."""
    return events.where(~F.col("price").eqNullSafe(F.lit(0.0)))


def priced(events: DataFrame) -> DataFrame:
    """Events with a non-null price other than 0."""
    return events.where(F.col("price").isNotNull() & (F.col("price") != 0.0))


def drop_sessionless(events: DataFrame) -> DataFrame:
    """Keep events whose user_session is not null; empty text stays."""
    return events.where(F.col("user_session").isNotNull())


def one_hot(df: DataFrame, col: str = "event_type", values: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Add a 0/1 int column per value: 1 when ``col`` equals it exactly; null or other values give zeros."""
    return df.select("*", *[F.col(col).eqNullSafe(v).cast("int").alias(v) for v in values])


def map_values(df: DataFrame, col: str, mapping: dict, out: str | None = None) -> DataFrame:
    """Replace ``col`` (or add ``out``) by looking each value up in ``mapping``; unmapped values give null."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(F.col(col) == k, F.lit(v)) if expr is None else expr.when(F.col(col) == k, F.lit(v))
    return df.withColumn(out or col, expr if expr is not None else F.lit(None))


def fill_nulls(df: DataFrame, value: int | float = 0, cols: list[str] | None = None) -> DataFrame:
    """Fill nulls of numeric columns (or of ``cols``) with ``value``."""
    return df.na.fill(value, subset=cols) if cols else df.na.fill(value)


def cast_label(df: DataFrame, col: str = "purchase", to: str = "bigint") -> DataFrame:
    """Cast the label column to whole numbers."""
    return df.withColumn(col, F.col(col).cast(to))


def in_time_order(df: DataFrame, col: str = "year_week", *tie_break: str) -> DataFrame:
    """Sort output rows by week (and tie-break columns), ascending; windows sort for themselves."""
    return df.orderBy(F.col(col).asc(), *[F.col(c).asc() for c in tie_break])


def keep_purchased(panel: DataFrame) -> DataFrame:
    """Panel rows with at least one purchase."""
    return panel.where(F.col("purchase") != 0)


# ---------------------------------------------------------------- lookups


def product_brand_counts(kept: DataFrame) -> DataFrame:
    """Kept events per (product_id, brand), null brand included.

    Product popularity, brand popularity and the product-brand ids all derive
    from this one aggregate, whose size is bounded by the catalogue.
    """
    return kept.groupBy("product_id", "brand").agg(F.count(F.lit(1)).alias("n"))


def product_popularity(kept: DataFrame, pair_counts: DataFrame | None = None) -> DataFrame:
    """Kept events per product over the whole log."""
    pc = pair_counts if pair_counts is not None else product_brand_counts(kept)
    return pc.groupBy("product_id").agg(F.sum("n").cast("bigint").alias("product_popularity"))


def brand_popularity(kept: DataFrame, pair_counts: DataFrame | None = None) -> DataFrame:
    """Kept events per non-null brand, brands compared as exact text."""
    pc = pair_counts if pair_counts is not None else product_brand_counts(kept)
    return (
        pc.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.sum("n").cast("bigint").alias("brand_popularity"))
    )


def session_activity(kept: DataFrame) -> DataFrame:
    """Per non-null session: its kept events with a non-null product_id."""
    return (
        kept.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(F.count("product_id").alias("session_activity"))
    )


def dense_index(keys: DataFrame, order: list[str], out: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct rows of ``keys`` 0..n-1 in ``order`` without one-task windows.

    The keys are range-partitioned and sorted; in the same pass every row
    records its partition and its position within it, and the result is
    stored, so the numbering no longer depends on how it is read. Each row's
    number is its position plus the sizes of all earlier partitions; the size
    table has one row per partition, so it is broadcast.
    """
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.select(*order).distinct().repartitionByRange(n, *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    positioned = ranged.withColumn("_part", part).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33)
    )
    with_pos = materialize(positioned, "dense_index")
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return with_pos.join(F.broadcast(offsets.select("_part", "_offset")), "_part").select(
        *order, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out)
    )


def product_brand_ids(kept: DataFrame, pair_counts: DataFrame | None = None) -> DataFrame:
    """Dense 0-based id of each non-null (product_id, brand), sorted by product then brand code points."""
    pc = pair_counts if pair_counts is not None else product_brand_counts(kept)
    pairs = pc.where(F.col("brand").isNotNull()).select("product_id", "brand")
    return dense_index(pairs, ["product_id", "brand"], "product_brand_mix")


# ---------------------------------------------------------------- panel


def _count_type(t: str) -> Column:
    return F.count_if(F.col("event_type") == t).cast("bigint")


# Largest lookup table, in rows, that is broadcast to the event scan; beyond it the join shuffles.
BROADCAST_ROWS = 2_000_000

# Join keys over which sessionless events are spread in the session-size join.
SESSIONLESS_SALTS = 1024


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised lookup table for broadcast when its row count is at most ``max_rows``."""
    return F.broadcast(table) if table.count() <= max_rows else table


def weekly_panel(events: DataFrame, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per ISO week, product, category and price of kept, priced events.

    Columns: the four keys; product_popularity, brand_popularity and
    product_brand_mix of the group's first event (by event_seq) that has one
    (0 if none; the mix is -1 for a null brand); session_activity summed over
    the group's events; Week_Part 1 when more events fall at the weekend than
    on weekdays; and the count of each event type.

    Plan: each event takes its product-brand id and brand popularity (map-side
    joins with the catalogue-sized tables when their row counts allow) and its
    session's size (a shuffle join, since sessions grow with the log;
    sessionless events are salted so they do not gather in one task). The weekly aggregation then carries only
    fixed-width values, so it stays a hash aggregation with map-side
    combining; product popularity is joined to the aggregated panel.

    ``lookups`` may supply saved ``product_popularity``, ``brand_popularity``
    and ``product_brand_ids`` tables (as written by a training job) instead of
    computing them from ``events``; unseen products and brands then get
    popularity 0 and id -1 (a group takes the first brand popularity that
    exists). Session activity always comes from ``events``.
    """
    kept = drop_zero_price(events)
    if lookups is None:
        pairs = materialize(product_brand_counts(kept), "product_brand_counts")
        mix = product_brand_ids(kept, pairs)
        prod = product_popularity(kept, pairs)
        brands = brand_popularity(kept, pairs)
    else:
        mix = lookups["product_brand_ids"]
        prod = lookups["product_popularity"]
        brands = lookups["brand_popularity"]
    sizes = session_activity(kept)

    base = (
        kept.where(F.col("price").isNotNull())
        .select(
            "event_seq",
            "event_type",
            "product_id",
            "category_id",
            "price",
            "brand",
            "user_session",
            year_week(event_date("event_time")).alias("year_week"),
            week_part("event_time").alias("_weekend"),
        )
        .join(broadcast_if_small(mix), ["product_id", "brand"], "left")
        .join(broadcast_if_small(brands), "brand", "left")
    )
    # One left join on (session key, has-session): sessionless events carry a salt from their
    # event_seq instead of a shared null key, so they spread over many tasks and never match.
    salt = F.concat(F.lit("~"), F.pmod(F.col("event_seq"), F.lit(SESSIONLESS_SALTS)).cast("string"))
    keyed = base.withColumn("_has_session", F.col("user_session").isNotNull()).withColumn(
        "_session_key", F.coalesce(F.col("user_session"), salt)
    )
    sized = sizes.select(
        F.col("user_session").alias("_session_key"), F.lit(True).alias("_has_session"), "session_activity"
    )
    joined = keyed.join(sized, ["_session_key", "_has_session"], "left").withColumn(
        "session_activity", F.coalesce(F.col("session_activity"), F.lit(0)).cast("bigint")
    )

    seq = F.col("event_seq")
    mix_id = F.col("product_brand_mix")
    grouped = joined.groupBy(*PANEL_KEYS).agg(
        F.min_by("brand_popularity", F.when(F.col("brand_popularity").isNotNull(), seq)).alias("brand_popularity"),
        F.min_by(F.coalesce(mix_id, F.lit(-1)), seq).alias("_lead_mix"),
        F.sum("session_activity").cast("bigint").alias("session_activity"),
        F.sum("_weekend").alias("_weekend_n"),
        F.count(F.lit(1)).alias("_n"),
        *[_count_type(t).alias(t) for t in ("view", "purchase", "remove_from_cart", "cart")],
    )

    panel = grouped.join(prod, "product_id", "left")
    return panel.select(
        F.col("year_week").cast("int"),
        "product_id",
        "category_id",
        "price",
        F.coalesce("product_popularity", F.lit(0)).cast("bigint").alias("product_popularity"),
        F.coalesce("brand_popularity", F.lit(0)).cast("bigint").alias("brand_popularity"),
        "session_activity",
        F.when(F.col("_weekend_n") * 2 > F.col("_n"), 1).otherwise(0).cast("int").alias("Week_Part"),
        F.col("_lead_mix").cast("bigint").alias("product_brand_mix"),
        "view",
        "purchase",
        "remove_from_cart",
        "cart",
    )


ROLLED = ("view", "purchase", "remove_from_cart", "cart")


def rolling_sums(panel: DataFrame, cols: tuple[str, ...] = ROLLED, size: int = 4) -> DataFrame:
    """Add ``<c>_last_3_weeks``: the row's value plus up to ``size - 1`` earlier rows of its series.

    A series is one (product_id, category_id) ordered by year_week then price.
    Rows are counted, not calendar weeks, and the current row is included, so
    ``purchase_last_3_weeks`` contains the row's own label. Use
    ``prior_week_sums`` for history features without that leak.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year_week", "price").rowsBetween(-(size - 1), 0)
    return panel.select("*", *[F.sum(c).over(w).cast("bigint").alias(f"{c}_last_3_weeks") for c in cols])


def with_prior_weeks(panel: DataFrame, cols: tuple[str, ...] = ROLLED, weeks: int = 3) -> DataFrame:
    """Add ``<c>_prior_3_weeks``: each count of the row's series over the ``weeks`` calendar weeks before it.

    All prices of the series count; the current week is excluded; weeks with no
    rows add nothing. One range window over a consecutive week index.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("_wk").rangeBetween(-weeks, -1)
    sums = [F.coalesce(F.sum(c).over(w), F.lit(0)).cast("bigint").alias(f"{c}_prior_3_weeks") for c in cols]
    return panel.withColumn("_wk", week_index("year_week")).select("*", *sums).drop("_wk")


def prior_week_sums(panel: DataFrame, cols: tuple[str, ...] = ROLLED, weeks: int = 3) -> DataFrame:
    """The panel's keys with the history features of ``with_prior_weeks``."""
    return with_prior_weeks(panel, cols, weeks).select(*PANEL_KEYS, *[f"{c}_prior_3_weeks" for c in cols])


def labelled_panel(events: DataFrame) -> DataFrame:
    """The training panel: weekly panel, rolling sums, then only rows with purchases."""
    return keep_purchased(rolling_sums(weekly_panel(events)))


def rows_per_week(panel: DataFrame) -> DataFrame:
    return panel.groupBy("year_week").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- weekly reports


def _priced_with_week(events: DataFrame) -> DataFrame:
    return priced(events).withColumn("year_week", year_week(event_date("event_time")))


def two_price_weeks(events: DataFrame) -> DataFrame:
    """Product weeks of priced events with at least two distinct prices."""
    return (
        _priced_with_week(events)
        .groupBy("year_week", "product_id", "category_id")
        .agg(
            F.count_distinct("price").alias("n_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.col("n_prices") >= 2)
    )


def weekly_category_demand(events: DataFrame) -> DataFrame:
    """Per week and category of priced events: purchases, views and distinct products bought."""
    t = F.col("event_type")
    return (
        _priced_with_week(events)
        .groupBy("year_week", "category_id")
        .agg(
            _count_type("purchase").alias("purchases"),
            _count_type("view").alias("views"),
            F.count_distinct(F.when(t == "purchase", F.col("product_id"))).alias("products_bought"),
        )
    )


def brand_weekly_purchases(events: DataFrame) -> DataFrame:
    """Per week and brand of priced events (null brands as one group): purchases and views."""
    return (
        _priced_with_week(events)
        .groupBy("year_week", "brand")
        .agg(_count_type("purchase").alias("purchases"), _count_type("view").alias("views"))
    )


def weekly_counts(events: DataFrame) -> DataFrame:
    """Per (year_week, product, category, price) of priced events: the count of each event type."""
    return (
        _priced_with_week(events)
        .groupBy(*PANEL_KEYS)
        .agg(*[_count_type(t).alias(t) for t in EVENT_TYPES])
    )
