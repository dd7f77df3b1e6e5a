"""The exploration job: one profile row plus the activity, frequency and funnel tables.

All tables but the transitions come from one stored set of counts: per (date, user), per product,
per category and per event type. They are counted in one scan of the log, and are far smaller than it.
The transitions need the events in order, and read the log's journey columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.dates import event_date, week_label
from demandcast.operators import funnel
from demandcast.session import materialize, new_output_dir

PROFILED = ("brand", "price", "user_session", "category_code")

# Groupings of the shared counts, by the name of each part.
PARTS = {"user_day": ["date", "user_id"], "product": ["product_id"], "category": ["category_id"], "event_type": ["event_type"]}


def shared_counts(events: DataFrame) -> DataFrame:
    """Events and nulls of the profiled columns per key, for each grouping of PARTS, told apart by ``part``."""
    keys = [k for part in PARTS.values() for k in part]
    rows = events.select(
        event_date("event_time").alias("date"), *keys[1:], *[F.col(c).isNull().cast("int").alias(f"null_{c}") for c in PROFILED]
    )
    # grouping_id has a 0 bit for each key that a grouping uses, the first key highest
    names = {sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in part): name for name, part in PARTS.items()}
    part = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.grouping_id().cast("int")]
    return rows.groupingSets([[F.col(k) for k in part] for part in PARTS.values()], *keys).agg(
        part.alias("part"), F.count(F.lit(1)).alias("count"), *[F.sum(f"null_{c}").alias(f"null_{c}") for c in PROFILED]
    )


def exploration_profile(counts: DataFrame) -> DataFrame:
    """Total rows, exact distinct users and products, and null counts of four columns, from the shared counts."""
    by_type = F.col("part") == "event_type"

    def total(c: str):
        return F.coalesce(F.sum(F.when(by_type, F.col(c))), F.lit(0)).cast("bigint")

    return counts.agg(
        total("count").alias("total_rows"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count("product_id").alias("distinct_products"),
        *[total(f"null_{c}").alias(f"null_{c}") for c in PROFILED],
    )


def exploration_tables(events: DataFrame, counts: DataFrame) -> dict[str, DataFrame]:
    """Side tables of the exploration, by name; ``counts`` are the shared counts of ``events``."""
    user_days = counts.where(F.col("part") == "user_day")
    by_date = user_days.groupBy("date")
    with_session = F.col("count") - F.col("null_user_session")

    def frequencies(part: str) -> DataFrame:
        return counts.where(F.col("part") == part).select(*PARTS[part], "count")

    return {
        "daily_active_users": by_date.agg(F.count("user_id").alias("distinct_users")),
        "avg_daily_activity": by_date.agg(F.avg(with_session).alias("avg_daily_user_session")),
        "weekly_active_users": user_days.groupBy(week_label("date").alias("week")).agg(F.count_distinct("user_id").alias("distinct_users")),
        "event_type_counts": frequencies("event_type"),
        "product_event_counts": frequencies("product"),
        "category_event_counts": frequencies("category"),
        "transition_counts": funnel.transition_counts(funnel.label_transitions(events)),
    }


def run_exploration(spark: SparkSession, events: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write every side table and the profile below ``out_dir``; return the stored profile."""
    out = out_dir or new_output_dir(spark, "explore_events")
    counts = materialize(shared_counts(events), "exploration_counts")
    for name, table in exploration_tables(events, counts).items():
        table.write.mode("errorifexists").parquet(f"{out}/{name}")
    exploration_profile(counts).write.mode("errorifexists").parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")
