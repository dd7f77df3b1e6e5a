"""Joins with a side that is often, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few short columns that are sent to every executor at most.
SMALL = 1_000_000


def sized(stored: DataFrame) -> DataFrame:
    """``stored``, a written table, marked for a broadcast if it has at most SMALL rows."""
    return F.broadcast(stored) if stored.count() <= SMALL else stored
