"""View -> cart -> purchase funnel over user-product journeys.

A journey is one (user_id, product_id); its events are ordered by event_time
and then event_seq, so tied times follow load order. Journeys may cross
sessions.

The previous event of a journey is a lag over that order. A plain window
partitioned by (user_id, product_id) would put a hot journey (a crawler on a
best-selling product) into one task. ``previous_in_journey`` therefore looks
for hot journeys first, with frequency summaries that are merged instead of
shuffling every journey, and splits the log:

* ordinary journeys take the plain window: one shuffle;
* hot journeys go through ``chunked_previous``: range partitioning on the full
  order (user, product, time, seq), whose sampled bounds give every chunk about
  the same number of rows whatever the skew. The lag runs per (chunk, journey),
  and the one journey that continues across each chunk boundary takes its
  predecessor from the previous chunk's last row; that boundary table has one
  row per chunk, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import CART_TO_PURCHASE_REMOVE, JOURNEY_KEYS, JOURNEY_ORDER, VIEW_TO_CART
from demandcast.functions.dates import event_date, year_week
from demandcast.session import materialize


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Rows of one journey that a single task may window; larger journeys are split.
HOT_JOURNEY_ROWS = 5_000_000

# Journeys that a frequency summary tracks. It finds every journey with more than 0.003% of all
# events; a smaller one is no larger than the share of an ordinary task.
TRACKED_JOURNEYS = 100_000

# First merges of the tasks' summaries, so that one task merges at most this many.
SUMMARY_GROUPS = 256


def hot_journeys(events: DataFrame, keys: tuple[str, ...] = JOURNEY_KEYS, hot_rows: int = HOT_JOURNEY_ROWS) -> list[int]:
    """Key hashes of journeys with more than ``hot_rows`` events, at most TRACKED_JOURNEYS of them.

    Reads only the key columns and moves one summary of bounded size per task. Counts are
    estimates that are never too low for the journeys found. Callers only choose a plan by
    them, so neither an estimate nor a shared hash changes a result.
    """
    hashed = events.select(F.xxhash64(*keys).alias("_journey"), F.pmod(F.spark_partition_id(), F.lit(SUMMARY_GROUPS)).alias("_group"))
    parts = hashed.groupBy("_group").agg(F.expr(f"approx_top_k_accumulate(_journey, {TRACKED_JOURNEYS})").alias("_summary"))
    # one group, but none without events: an empty set of summaries can't be merged
    merged = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(_summary, {TRACKED_JOURNEYS})").alias("_summary"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(_summary, {TRACKED_JOURNEYS})")).alias("_top"))
    return [r[0] for r in top.where(F.col("_top.count") > hot_rows).select("_top.item").collect()]


def previous_in_journey(
    events: DataFrame,
    value: str = "event_type",
    out: str = "prev_event_type",
    keys: tuple[str, ...] = JOURNEY_KEYS,
    order: tuple[str, ...] = JOURNEY_ORDER,
    partitions: int | None = None,
    hot_rows: int = HOT_JOURNEY_ROWS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous event in the same journey, null for the first."""
    cols = [*events.columns, out]
    w = Window.partitionBy(*keys).orderBy(*order)
    hot = hot_journeys(events, keys, hot_rows)
    if not hot:
        return events.withColumn(out, F.lag(value).over(w)).select(*cols)
    marked = F.broadcast(events.sparkSession.createDataFrame([(h,) for h in hot], "_hot bigint"))
    is_hot = F.xxhash64(*[events[k] for k in keys]) == marked["_hot"]
    plain = events.join(marked, is_hot, "left_anti").withColumn(out, F.lag(value).over(w))
    split = chunked_previous(events.join(marked, is_hot, "left_semi"), value, out, keys, order, partitions)
    return plain.select(*cols).unionByName(split.select(*cols))


def chunked_previous(
    events: DataFrame,
    value: str = "event_type",
    out: str = "prev_event_type",
    keys: tuple[str, ...] = JOURNEY_KEYS,
    order: tuple[str, ...] = JOURNEY_ORDER,
    partitions: int | None = None,
) -> DataFrame:
    """The journey lag on range partitions of the full order, for journeys of any size."""
    n = _partitions(events, partitions)
    # stored once: ranges come from a sample, so computing them twice could cut the journeys differently
    chunked = materialize(events.repartitionByRange(n, *keys, *order).withColumn("_chunk", F.spark_partition_id()), "journey_chunks")

    w = Window.partitionBy("_chunk", *keys).orderBy(*order)
    local = chunked.withColumn("_prev", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)

    bounds = chunked.groupBy("_chunk").agg(
        F.min(F.struct(*keys, *order)).alias("_head"),
        F.max(F.struct(*keys, *order, F.col(value).alias("_v"))).alias("_tail"),
    )
    prev_tail = F.lag("_tail").over(Window.orderBy("_chunk"))

    def journey(row: str) -> Column:
        return F.struct(*[F.col(row)[k].alias(k) for k in keys])

    # null keys form journeys too, so keys are compared null-safe
    carry = (
        bounds.withColumn("_prev_tail", prev_tail)
        .where(F.col("_prev_tail").isNotNull() & journey("_head").eqNullSafe(journey("_prev_tail")))
        .select("_chunk", journey("_head").alias("_continued"), F.col("_prev_tail")["_v"].alias("_carry"))
    )
    joined = local.join(F.broadcast(carry), "_chunk", "left")
    continues = F.struct(*keys).eqNullSafe(F.col("_continued"))
    prev = F.when(~F.col("_first"), F.col("_prev")).when(continues, F.col("_carry"))
    return joined.withColumn(out, prev).select(*events.columns, out)


def transition_label(prev: str | Column = "prev_event_type", cur: str | Column = "event_type") -> Column:
    """view then cart -> view_to_cart; cart then purchase or removal -> cart_to_purchase/remove; else null."""
    p = F.col(prev) if isinstance(prev, str) else prev
    c = F.col(cur) if isinstance(cur, str) else cur
    return F.when((p == "view") & (c == "cart"), F.lit(VIEW_TO_CART)).when(
        (p == "cart") & c.isin("purchase", "remove_from_cart"), F.lit(CART_TO_PURCHASE_REMOVE)
    )


def label_transitions(
    events: DataFrame, partitions: int | None = None, hot_rows: int = HOT_JOURNEY_ROWS
) -> DataFrame:
    """Events with ``prev_event_type`` and ``session_transition``."""
    cols = ["event_seq", "event_time", "event_type", "user_id", "product_id"]
    with_prev = previous_in_journey(events.select(*cols), partitions=partitions, hot_rows=hot_rows)
    return with_prev.withColumn("session_transition", transition_label())


def transition_counts(labelled: DataFrame) -> DataFrame:
    """Labelled events per (user, product, label); the null label is its own group with count 0."""
    return labelled.groupBy("user_id", "product_id", "session_transition").agg(
        F.count("session_transition").alias("num_sessions")
    )


def journey_runs(labelled: DataFrame) -> DataFrame:
    """Per journey: its ``first`` and ``last`` event in ``labelled`` and its number of transitions of each label."""
    event = F.struct(*JOURNEY_ORDER, "event_type")
    return labelled.groupBy(*JOURNEY_KEYS).agg(
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        F.count_if(F.col("session_transition") == VIEW_TO_CART).alias("to_cart"),
        F.count_if(F.col("session_transition") == CART_TO_PURCHASE_REMOVE).alias("from_cart"),
    )


def join_runs(runs: DataFrame) -> DataFrame:
    """Per journey: the transitions inside and between its runs, and whether runs ``overlap``, which makes them wrong."""
    earlier = Window.partitionBy(*JOURNEY_KEYS).orderBy("first.event_time", "first.event_seq").rowsBetween(Window.unboundedPreceding, -1)
    joined = runs.withColumn("_before", F.max("last").over(earlier))
    between = transition_label(F.col("_before.event_type"), F.col("first.event_type"))
    begins, ended = (F.struct(*[F.col(f"{e}.{c}").alias(c) for c in JOURNEY_ORDER]) for e in ("first", "_before"))
    return joined.groupBy(*JOURNEY_KEYS).agg(
        (F.sum("to_cart") + F.count_if(between == VIEW_TO_CART)).alias("to_cart"),
        (F.sum("from_cart") + F.count_if(between == CART_TO_PURCHASE_REMOVE)).alias("from_cart"),
        F.bool_or(F.col("_before").isNotNull() & (begins <= ended)).alias("overlap"),
    )


def run_counts(journeys: DataFrame) -> DataFrame:
    """The rows of ``transition_counts`` from joined runs. The first event of every journey has no label."""
    found = [(F.lit(None).cast("string"), F.lit(0).cast("bigint")), (F.lit(VIEW_TO_CART), F.col("to_cart")), (F.lit(CART_TO_PURCHASE_REMOVE), F.col("from_cart"))]
    rows = F.array(*[F.struct(label.alias("session_transition"), n.alias("num_sessions")) for label, n in found])
    return journeys.select(*JOURNEY_KEYS, F.inline(rows)).where("session_transition is null or num_sessions > 0")


def filter_transition(counts: DataFrame, label: str = VIEW_TO_CART) -> DataFrame:
    return counts.where(F.col("session_transition") == label)


def transition_spans(labelled: DataFrame) -> DataFrame:
    """Per (user, product, label): count and first and last date of the labelled (later) events."""
    d = event_date("event_time")
    return (
        labelled.where(F.col("session_transition").isNotNull())
        .groupBy("user_id", "product_id", "session_transition")
        .agg(
            F.count(F.lit(1)).alias("num_sessions"),
            F.min(d).alias("start_date"),
            F.max(d).alias("end_date"),
        )
    )


def _count_type(t: str) -> Column:
    return F.count_if(F.col("event_type") == t).cast("bigint")


def product_funnel_rates(events: DataFrame) -> DataFrame:
    """Per product: counts of each event type, carts per view and purchases per view (null without views)."""
    counts = events.groupBy("product_id").agg(
        _count_type("view").alias("views"),
        _count_type("cart").alias("carts"),
        _count_type("remove_from_cart").alias("removals"),
        _count_type("purchase").alias("purchases"),
    )
    views = F.col("views").cast("double")
    return counts.withColumn(
        "cart_rate", F.when(F.col("views") > 0, F.col("carts").cast("double") / views)
    ).withColumn("purchase_rate", F.when(F.col("views") > 0, F.col("purchases").cast("double") / views))


def weekly_funnel(labelled: DataFrame) -> DataFrame:
    """Per ISO week: events by type, distinct viewers and buyers, and labelled transitions.

    ``labelled`` is the output of ``label_transitions``; a transition counts in
    the week of its later event.
    """
    t = F.col("event_type")
    label = F.col("session_transition")
    return labelled.groupBy(year_week(event_date("event_time")).alias("year_week")).agg(
        _count_type("view").alias("views"),
        _count_type("cart").alias("carts"),
        _count_type("remove_from_cart").alias("removals"),
        _count_type("purchase").alias("purchases"),
        F.count_distinct(F.when(t == "view", F.col("user_id"))).alias("viewers"),
        F.count_distinct(F.when(t == "purchase", F.col("user_id"))).alias("buyers"),
        F.count_if(label == VIEW_TO_CART).cast("bigint").alias("view_to_cart"),
        F.count_if(label == CART_TO_PURCHASE_REMOVE).cast("bigint").alias("cart_to_purchase_remove"),
    )


def session_depth(events: DataFrame) -> DataFrame:
    """Per non-null session: events, distinct users and products, time span and deepest stage.

    Depth is 3 with a purchase, else 2 with a cart, else 1 with a view, else 0.
    """
    t = F.col("event_type")
    stage = F.when(t == "purchase", 3).when(t == "cart", 2).when(t == "view", 1).otherwise(0)
    return (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("product_id").alias("products"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.max(stage).cast("int").alias("depth"),
        )
    )
