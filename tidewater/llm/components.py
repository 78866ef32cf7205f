"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import splittable
from tidewater.session import work_dir


def _to_least(pairs: DataFrame) -> DataFrame:
    """Pairs (u, v) with the least of u and its partners as ``least``. Minima are combined
    before the shuffle, and the join has one row per u on one side, so a node with very
    many partners is never held in one place."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(splittable(least.select("u", F.least("u", "least").alias("least"))), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its least node.

    Alternates two steps until nothing changes: every node links its larger partners, then
    its smaller ones and itself, to the least node it knows. The number of rounds grows
    with the logarithm of the number of nodes. Edges from a node to itself and repeated
    edges change nothing; edges with a null end are ignored; no edges give no rows.
    """
    work_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = _to_least(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        larger = both.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        down = _to_least(larger)
        links = (down.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(down.select("u", F.col("least").alias("v"))).where("u <> v").distinct().checkpoint())
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
