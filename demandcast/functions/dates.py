"""Calendar expressions on event times.

Event times are wall-clock times with no zone, so every expression here works
on the stored value directly; no session time zone shift applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strictly written event time: yyyy-MM-dd HH:mm:ss, optionally " UTC".
EVENT_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]( UTC)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def iso_year(d: str | Column) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week of the year (1-53); weeks start on Monday."""
    return F.weekofyear(_col(d)).cast("int")


def year_week(d: str | Column) -> Column:
    """Integer week key ISO year * 100 + ISO week; sorts in time order (2019-12-30 -> 202001)."""
    return (iso_year(d) * 100 + iso_week(d)).cast("int")


def unpadded_week_key(d: str | Column) -> Column:
    """ISO year followed by the week without a leading zero, as text (2019-12-30 -> "20201")."""
    return F.concat(iso_year(d).cast("string"), iso_week(d).cast("string"))


def pad_week_key(key: str | Column) -> Column:
    """Repair an unpadded week key: "20201" -> "202001"; six-character keys stay."""
    k = _col(key)
    return F.concat(F.substring(k, 1, 4), F.lpad(F.substring(k, 5, 2), 2, "0"))


def week_monday(d: str | Column) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def week_label(d: str | Column) -> Column:
    """Monday-to-Sunday week as text, ``yyyy-MM-dd/yyyy-MM-dd``; null date gives null."""
    monday = week_monday(d)
    return F.concat(
        F.date_format(monday, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")
    )


def week_part(ts: str | Column) -> Column:
    """0 for Monday to Friday, 1 for Saturday and Sunday."""
    return F.when(F.weekday(event_date(ts)) >= 5, F.lit(1)).otherwise(F.lit(0)).cast("int")


def week_part_label(ts: str | Column) -> Column:
    """"Weekday" for Monday to Friday, "Weekend" for Saturday and Sunday."""
    return F.when(F.weekday(event_date(ts)) >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def week_index(year_week_key: str | Column) -> Column:
    """Consecutive week number of an ISO week key, so that 202001 directly follows 201952.

    The Monday of ISO week w of year y is the Monday on or before 4 January of y
    plus (w - 1) weeks; the index counts weeks since Monday 1970-01-05.
    """
    k = _col(year_week_key)
    y = (k / 100).cast("int")
    w = k % 100
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    monday = F.date_add(week_monday(jan4), ((w - 1) * 7).cast("int"))
    return F.floor(F.datediff(monday, F.lit("1970-01-05").cast("date")) / 7).cast("int")


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Date, day of month, month, year, clock time and weekday name of a timestamp."""
    t = _col(ts)
    return {
        "date": event_date(t),
        "single_date": F.date_format(t, "d"),
        "month": F.date_format(t, "M"),
        "year": F.date_format(t, "yyyy"),
        "time": F.date_format(t, "HH:mm:ss"),
        "day_of_week": F.date_format(t, "E"),
    }


def strip_space(text: str | Column) -> Column:
    """Remove white space at both ends; a null field counts as empty text."""
    return F.btrim(F.coalesce(_col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))


def parse_event_time(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional `` UTC`` into a zone-less timestamp.

    Surrounding white space is ignored. Other layouts, impossible dates and times
    (2019-11-31, 24:00:00) and empty text give null.
    """
    t = strip_space(text)
    parsed = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        F.substring(t, 18, 2).cast("decimal(16,6)"),
    )
    return F.when(t.rlike(EVENT_TIME_LAYOUT), parsed)
