"""Reconciliation of key columns between a fact table and a reference table.

Each function takes single-column DataFrames of keys (repeats and nulls allowed) and
returns one ``name`` column. Join forms never match nulls; set forms treat null as
equal to null, as SQL ``INTERSECT`` / ``EXCEPT`` do. Facts are reduced to distinct
keys first (a partial aggregation on every task), so the large side never shuffles
whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(df: DataFrame, name: str = "name") -> DataFrame:
    first = df.columns[0]
    return df.select(F.col(first).alias(name))


def _sorted(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("name").asc_nulls_first())


def keys_matched(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct non-null keys present on both sides (semi join), sorted."""
    lk = _keys(left).where(F.col("name").isNotNull()).distinct()
    rk = _keys(right, "r").where(F.col("r").isNotNull()).distinct()
    return _sorted(lk.join(rk, F.col("name") == F.col("r"), "left_semi"))


def keys_intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set intersection of the distinct keys; null equals null."""
    return _sorted(_keys(left).intersect(_keys(right)))


def keys_unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct left keys with no equal right key (anti join; a null never matches)."""
    lk = _keys(left).distinct()
    rk = _keys(right, "r").where(F.col("r").isNotNull()).distinct()
    return _sorted(lk.join(rk, F.col("name") == F.col("r"), "left_anti"))


def keys_except(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set difference of the distinct keys (``EXCEPT DISTINCT``); null equals null."""
    return _sorted(_keys(left).subtract(_keys(right)))


def keys_unmatched_outer(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left keys whose rows found no partner in a null-safe left outer join.

    Tested through a marker column of the right side, not the key itself, so a null
    key that did find a null partner is not mistaken for a missing one.
    """
    lk = _keys(left).distinct()
    rk = _keys(right, "r").distinct().withColumn("_matched", F.lit(True))
    joined = lk.join(rk, lk["name"].eqNullSafe(rk["r"]), "left")
    return _sorted(joined.where(F.col("_matched").isNull()).select("name").distinct())


def keys_unmatched_right_outer(left: DataFrame, right: DataFrame) -> DataFrame:
    """Right keys whose rows found no partner in a null-safe right outer join."""
    lk = _keys(left, "l").distinct().withColumn("_matched", F.lit(True))
    rk = _keys(right).distinct()
    joined = lk.join(rk, lk["l"].eqNullSafe(rk["name"]), "right")
    return _sorted(joined.where(F.col("_matched").isNull()).select("name").distinct())


def reconciliation_report(left: DataFrame, right: DataFrame,
                          left_label: str = "in_readings", right_label: str = "in_reference",
                          left_count: str = "reading_rows", right_count: str = "reference_rows") -> DataFrame:
    """One row per non-null key on either side with presence flags and row counts."""
    lc = (_keys(left).where(F.col("name").isNotNull())
          .groupBy("name").agg(F.count(F.lit(1)).alias(left_count)))
    rc = (_keys(right).where(F.col("name").isNotNull())
          .groupBy("name").agg(F.count(F.lit(1)).alias(right_count)))
    joined = lc.join(rc, "name", "full")
    return _sorted(joined.select(
        "name",
        F.col(left_count).isNotNull().alias(left_label),
        F.col(right_count).isNotNull().alias(right_label),
        F.coalesce(F.col(left_count), F.lit(0)).cast("bigint").alias(left_count),
        F.coalesce(F.col(right_count), F.lit(0)).cast("bigint").alias(right_count)))
