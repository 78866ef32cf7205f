"""Values carried from earlier rows of the same key (as-of lookups and running sums)
without putting a whole key in one task.

Events and lookups are unioned and sorted once by (key, order); the sort
range-partitions the rows, so a hot key is spread over several ranges. Each range is
scanned on its own, and a summary with one row per range carries the value of a key
that continues from earlier ranges. Lookups see only events strictly before them; an
event with the same order as a lookup is not seen by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordering import stored_sort


def carry_before(events: DataFrame, lookups: DataFrame, how: str = "last") -> DataFrame:
    """For every lookup row (key, order, lookup_id), the last event value (``how="last"``)
    or the sum of event values (``how="sum"``) among events (key, order, value) of the
    same key with a smaller order. Returns (lookup_id, carried)."""
    if how not in ("last", "sum"):
        raise ValueError(how)
    value_type = events.schema["value"].dataType
    union = (events.select("key", "order", F.lit(1).alias("_ev"), "value",
                           F.lit(None).cast(lookups.schema["lookup_id"].dataType).alias("lookup_id"))
             .unionByName(lookups.select("key", "order", F.lit(0).alias("_ev"),
                                         F.lit(None).cast(value_type).alias("value"), "lookup_id")))
    tagged = stored_sort(union, ["key", "order", "_ev"])

    def carried(window):
        return F.last("value", ignorenulls=True).over(window) if how == "last" else F.sum("value").over(window)

    before = Window.partitionBy("_pid", "key").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", carried(before)).where(F.col("_ev") == 0)
    # what each range hands on: the value of its last key there; what it needs: that of its first key
    ends = tagged.groupBy("_pid").agg(F.min_by("key", "_pos").alias("_first"), F.max_by("key", "_pos").alias("_last"))
    last_key = tagged.join(F.broadcast(ends), "_pid").where(F.col("key").eqNullSafe(F.col("_last")))
    handed = last_key.groupBy("_pid", "key").agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("_pos"))).alias("value") if how == "last"
        else F.sum("value").alias("value"))
    steps = (handed.select("_pid", "key", F.lit(1).alias("_gives"), "value")
             .unionByName(ends.select("_pid", F.col("_first").alias("key"), F.lit(0).alias("_gives"),
                                      F.lit(None).cast(handed.schema["value"].dataType).alias("value"))))
    earlier = Window.partitionBy("key").orderBy("_pid", "_gives").rowsBetween(Window.unboundedPreceding, -1)
    carry = (steps.withColumn("_carry", carried(earlier)).where(F.col("_gives") == 0)
             .select(F.col("_pid").alias("_cpid"), F.col("key").alias("_ckey"), "_carry"))
    # one row per range: bounded by the number of partitions, not by the data
    found = local.join(F.broadcast(carry), (F.col("_pid") == F.col("_cpid")) & (F.col("key") == F.col("_ckey")), "left")
    if how == "last":
        value = F.coalesce(F.col("_local"), F.col("_carry"))
    else:
        value = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return found.select("lookup_id", value.alias("carried"))
