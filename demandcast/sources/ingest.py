"""Validation of raw event lines into typed events and a quarantine.

A line is valid when, after removing white space around each field (a null
field counts as empty):

* event_time is a real calendar time ``yyyy-MM-dd HH:mm:ss``, optionally
  followed by one space and ``UTC``;
* event_type, lower-cased, is view, cart, remove_from_cart or purchase;
* product_id, category_id and user_id are an optional minus sign and digits
  within the signed 64-bit range;
* price is empty, or an optional minus sign, digits and optionally a point and digits.

Invalid lines are quarantined with the first failing field, in the order
event_time, event_type, product_id, category_id, price, user_id. Every rule is
a column expression, so validation is one narrow map over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import EVENT_TYPES
from demandcast.functions.dates import parse_event_time, strip_space

INTEGER_TEXT = r"^-?[0-9]+$"
PRICE_TEXT = r"^(-?[0-9]+(\.[0-9]+)?)?$"

TYPED_COLUMNS = (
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

# Fields checked, in the order that decides a line's quarantine reason.
CHECKED_FIELDS = ("event_time", "event_type", "product_id", "category_id", "price", "user_id")


def _int64(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parsed_fields(lines: DataFrame) -> DataFrame:
    """Add ``_ok_<field>`` flags and parsed ``_v_<field>`` values for every checked field.

    Each field is stripped, then parsed, then flagged in a step of its own, so no work on it is repeated.
    """
    stripped = lines.select("*", *[strip_space(k).alias(f"_t_{k}") for k in CHECKED_FIELDS])
    text = {k: F.col(f"_t_{k}") for k in CHECKED_FIELDS}
    etype, price = F.lower(text["event_type"]), text["price"]
    values = {
        "event_time": parse_event_time(text["event_time"]),
        "event_type": F.when(etype.isin(*EVENT_TYPES), etype),
        "product_id": _int64(text["product_id"]),
        "category_id": _int64(text["category_id"]),
        "user_id": _int64(text["user_id"]),
        "price": F.when(price.rlike(PRICE_TEXT) & (price != ""), price.try_cast("double")),
    }
    parsed = stripped.select(*lines.columns, *[values[k].alias(f"_v_{k}") for k in CHECKED_FIELDS], price.rlike(PRICE_TEXT).alias("_ok_price"))
    return parsed.select("*", *[F.col(f"_v_{k}").isNotNull().alias(f"_ok_{k}") for k in CHECKED_FIELDS if k != "price"])


def _reason() -> Column:
    expr = None
    for k in CHECKED_FIELDS:
        cond = ~F.col(f"_ok_{k}")
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr


def _empty_as_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``_reason`` (null when valid) and the typed values."""
    checked = parsed_fields(lines).withColumn("_reason", _reason())
    return checked.select(
        "src_file",
        "line_no",
        F.col("_v_event_time").alias("event_time"),
        F.col("_v_event_type").alias("event_type"),
        F.col("_v_product_id").alias("product_id"),
        F.col("_v_category_id").alias("category_id"),
        _empty_as_null("category_code").alias("category_code"),
        _empty_as_null("brand").alias("brand"),
        F.col("_v_price").alias("price"),
        F.col("_v_user_id").alias("user_id"),
        _empty_as_null("user_session").alias("user_session"),
        F.col("_reason").alias("reason"),
    )


def typed_events(validated: DataFrame) -> DataFrame:
    """Valid lines as typed events; lines with equal content stay separate rows."""
    return validated.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantine(validated: DataFrame) -> DataFrame:
    """Invalid lines with the name of their first failing field."""
    return validated.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason")


def parsed_event_times(lines: DataFrame) -> DataFrame:
    return lines.select("src_file", "line_no", parse_event_time("event_time").alias("event_time"))
