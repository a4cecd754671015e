"""Helpers for monthly periods. Their cardinality is low, so they are safe to collect to a list."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_periods(df: DataFrame) -> list[date]:
    """Return the distinct periods in ``df``, in ascending order."""
    return df.agg(F.array_sort(F.collect_set("period"))).first()[0]


def explode_periods(periods: Sequence[date]) -> Column:
    """Return a ``period`` column that explodes each row into one row per period."""
    return F.explode(F.lit(list(periods)).cast("array<date>")).alias("period")
