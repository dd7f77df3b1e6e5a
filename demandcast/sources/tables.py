"""Parquet tables of a data folder.

Every table lives at ``<data_dir>/<name>.parquet``. Readers select columns by
name so that extra columns in the files are ignored and Spark prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_COLUMNS = (
    "event_seq",
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
    "src_file",
)

LINE_COLUMNS = (
    "src_file",
    "line_no",
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log, one row per user action."""
    return read_table(spark, data_dir, "shop_events").select(*EVENT_COLUMNS)


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CSV lines as text, one row per file line after the header."""
    return read_table(spark, data_dir, "event_lines").select(*LINE_COLUMNS)


def weekly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_forecasts")


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_terms")


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forest_nodes")
