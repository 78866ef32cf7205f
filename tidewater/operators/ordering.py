"""Total orders and consecutive row numbers without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_dir


def stored_sort(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` in a global order, stored once in the checkpoint folder, with ``_pid`` (the
    range a row lies in) and ``_pos`` (its position there).

    A sort may cut its ranges differently each time it runs, so whatever combines two
    readings of the ranges must read one stored copy.
    """
    work_dir(df.sparkSession)
    # monotonically_increasing_id = (partition id << 33) + position in the partition
    return (df.orderBy(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
            .checkpoint())


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no") -> DataFrame:
    """Add 1-based consecutive numbers in the given total order.

    Each range of the stored sort numbers its own rows; a table with one row per range
    adds the offsets. Unlike ``row_number()`` over an unpartitioned window, no task ever
    holds more than its own range of rows.
    """
    placed = stored_sort(df, order)
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # one row per range: bounded by the number of partitions, not by the data
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_offset"))
