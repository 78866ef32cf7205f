"""Rows at an extreme value, keeping ties, without an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_at_min(df: DataFrame, measure: str) -> DataFrame:
    """All rows whose ``measure`` equals its minimum (a scalar subquery, not a window)."""
    lowest = df.select(F.min(measure)).scalar()
    return df.where(F.col(measure) == lowest)


def first_by(df: DataFrame, *order) -> DataFrame:
    """The single first row in the given order (a top-1, not a full sort)."""
    return df.orderBy(*order).limit(1)
