"""Walks over parent-child edge tables of unknown depth.

The walk is breadth-first: one join per level between the current frontier and the
edge table, which is hash-partitioned on (scope, parent) and checkpointed once, so
each level shuffles only the frontier. Every level is written as Parquet under the
shared work folder, which cuts lineage and survives executor loss.
The loop ends when a level is empty; a node is never expanded below itself, so cyclic
edges in bad input cannot loop forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_output_dir


def walk_from_roots(nodes: DataFrame, links: DataFrame, scope: str, root_path: str = "/",
                    partitions: int | None = None) -> DataFrame:
    """Paths of every node reachable from a root.

    ``nodes``: (scope, id, type, name) of the roots to start from.
    ``links``: (scope, parent, id, type, name), one row per edge with the child's
    attributes. Returns (scope, id, type, name, path, parent_path, depth, ancestors)
    where ``ancestors`` lists the ids from the root down to the parent. A node reached
    along several routes keeps the shallowest, then smallest, path.
    """
    spark = nodes.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    linked = links.repartition(parts, scope, "parent").checkpoint()
    levels_dir = new_output_dir(spark, "tree_walk")

    def store(df: DataFrame, depth: int) -> DataFrame:
        path = f"{levels_dir}/level={depth}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    level = store(nodes.select(scope, "id", "type", "name",
                               F.lit(root_path).alias("path"), F.lit(None).cast("string").alias("parent_path"),
                               F.lit(0).alias("depth"), F.array().cast("array<bigint>").alias("ancestors")), 0)
    depth = 0
    while True:
        step = level.alias("p").join(
            linked.alias("c"),
            (F.col(f"p.{scope}") == F.col(f"c.{scope}")) & (F.col("p.id") == F.col("c.parent")))
        ancestors = F.concat(F.col("p.ancestors"), F.array(F.col("p.id")))
        child_path = F.when(F.col("p.path") == root_path, F.concat(F.lit(root_path), F.col("c.name"))) \
            .otherwise(F.concat(F.col("p.path"), F.lit("/"), F.col("c.name")))
        nxt = (step.where(~F.array_contains(ancestors, F.col("c.id")))
               .select(F.col(f"p.{scope}").alias(scope), F.col("c.id").alias("id"), F.col("c.type").alias("type"),
                       F.col("c.name").alias("name"), child_path.alias("path"),
                       F.col("p.path").alias("parent_path"), (F.col("p.depth") + 1).alias("depth"),
                       ancestors.alias("ancestors")))
        depth += 1
        nxt = store(nxt, depth)
        if nxt.isEmpty():
            break
        level = nxt
    out = spark.read.parquet(levels_dir).drop("level")
    best = F.min_by(F.struct("type", "name", "path", "parent_path", "depth", "ancestors"),
                    F.struct("depth", "path"))
    return (out.groupBy(scope, "id").agg(best.alias("b"))
            .select(scope, "id", "b.type", "b.name", "b.path", "b.parent_path", "b.depth", "b.ancestors"))
