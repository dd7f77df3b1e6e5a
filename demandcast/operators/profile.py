"""Profiles of the event log: sizes, null counts, frequency tables, previews and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import materialize


def overall_counts(events: DataFrame) -> DataFrame:
    """Row count and exact distinct users and products; a null counts as one value."""

    def distinct_with_null(c: str):
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")

    return events.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null("user_id").alias("distinct_users"),
        distinct_with_null("product_id").alias("distinct_products"),
    )


def null_profile(df: DataFrame, cols: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Number of null values per column, in one pass. NaN and empty text are not null."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(prefix + c) for c in cols])


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value of ``col`` (null is its own value), as ``<col>, count``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, by: str, keys: list[str], k: int = 20, rank_col: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties to the smaller keys; optionally ranked 1..k."""
    order = [F.col(by).desc()] + [F.col(c).asc() for c in keys]
    top = counts.orderBy(*order).limit(k)
    if rank_col:
        # At most k rows reach this window, so a single partition is fine.
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top


def latest(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the latest ``col``."""
    return df.orderBy(F.col(col).desc()).limit(k)


def preview(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    return df.orderBy(F.col(order).asc()).limit(n)


def duplicate_events(events: DataFrame, position: str = "event_seq") -> DataFrame:
    """Groups of rows equal in every column except the load position (nulls match nulls).

    One row per group of two or more: the smallest position, the group's time,
    product and user, and the number of copies. Most rows occur once, so the rows
    are first counted by a hash of 8 bytes, which keeps the tables of that count
    small; only rows whose hash repeats are grouped by their full content. Both
    groupings combine rows before they move, so a hot group costs one row per task.
    """
    others = [c for c in events.columns if c != position]
    content = F.xxhash64(*others)
    counted = events.groupBy(content.alias("_content")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = materialize(counted.where(F.col("_rows") >= 2).select("_content"), "repeated_rows")
    return (
        events.join(repeated, content == F.col("_content"), "left_semi")
        .groupBy(*others)
        .agg(F.min(position).alias("first_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_seq", "event_time", "product_id", "user_id", "copies")
    )


# Month abbreviations of the monthly file names, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def file_month_start(name: str | F.Column) -> F.Column:
    """First instant of the month named by a file ``yyyy-Mon.csv``; null when the name does not fit."""
    n = F.col(name) if isinstance(name, str) else name
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])
    year = F.regexp_extract(n, r"^([0-9]{4})-", 1)
    month = months[F.regexp_extract(n, r"^[0-9]{4}-([A-Za-z]{3})", 1)]
    return F.try_make_timestamp_ntz(
        F.when(year != "", year.cast("int")), month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows dated before the file's month, and the earliest such time."""
    start = file_month_start("src_file")
    late = F.col("event_time") < start
    return events.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.min(F.when(late, F.col("event_time"))).alias("earliest_late_time"),
    )


def brand_variants(events: DataFrame) -> DataFrame:
    """Brands typed several ways: per brand folded to lower case without outer spaces, its variants.

    One row per folded name with two or more distinct spellings: the number of
    spellings, the spellings themselves (sorted) and the events they carry.
    The report shows which brand keys the popularity features keep apart.
    """
    folded = F.lower(F.regexp_replace(F.col("brand"), r"^\s+|\s+$", ""))
    per_spelling = (
        events.where(F.col("brand").isNotNull())
        .groupBy(folded.alias("brand_key"), "brand")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy("brand_key")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sort_array(F.collect_list("brand")).alias("variants"),
            F.sum("n").cast("bigint").alias("events"),
        )
        .where(F.col("spellings") >= 2)
    )
