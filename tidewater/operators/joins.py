"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def splittable(side: DataFrame) -> DataFrame:
    """``side`` with its rows dealt out evenly, for a join whose other side has hot keys.

    Spark splits a hot key over several tasks only where both sides were shuffled for the
    join itself. A side that was grouped by the join key would be reused as it lies; dealt
    out anew, it is shuffled again for the join, which costs one pass over this smaller side.
    """
    return side.hint("rebalance")
