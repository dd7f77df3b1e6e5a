"""Active users and activity per day and per Monday-to-Sunday week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import event_date, week_label


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct non-null users per calendar date."""
    return events.groupBy(event_date("event_time").alias("date")).agg(
        F.count_distinct("user_id").alias("distinct_users")
    )


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct non-null users per Monday-to-Sunday week label."""
    return events.groupBy(week_label(event_date("event_time")).alias("week")).agg(
        F.count_distinct("user_id").alias("distinct_users")
    )


def avg_daily_activity(events: DataFrame) -> DataFrame:
    """Per date, the mean over active users of their events that carry a session.

    Events are counted, not distinct sessions, and a user whose events all lack
    a session adds 0. Two aggregations: per (date, user), then per date.
    """
    per_user = events.groupBy(event_date("event_time").alias("date"), "user_id").agg(
        F.count("user_session").alias("n")
    )
    return per_user.groupBy("date").agg(F.avg("n").cast("double").alias("avg_daily_user_session"))


def approx_distinct_users(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users; ``rsd`` is the relative standard error."""
    return events.agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("distinct_users"))


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per-date HyperLogLog++ estimate of distinct users; one small sketch per date."""
    return events.groupBy(event_date("event_time").alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("distinct_users")
    )


def approx_weekly_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per-week HyperLogLog++ estimate of distinct users."""
    return events.groupBy(week_label(event_date("event_time")).alias("week")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("distinct_users")
    )
