"""Common ground of the vector searches: which vectors take part, and the best matches
between queries and rows that meet in the same cell of an index."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value

#: Rows and queries compared at once; larger cells are split into tiles of about this size.
TILE = 2048


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sound(vector: Column) -> Column:
    """Whether a vector exists and holds only finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def common_length(vectors: DataFrame) -> int | None:
    """The most frequent length of column ``vector``; None without rows."""
    found = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.n if found else None


def distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """Each distinct ``vector`` with its ``keep`` least ids, sorted, and a ``name`` of its own.

    Equal vectors score alike and ties go to smaller ids, so no others of them can be
    among the ``keep`` best of any query; a vector that a third of the rows share is
    compared once."""
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (vectors.select("vector", "id").withColumn("rank", rank).where(F.col("rank") <= keep)
            .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
            .withColumn("name", F.concat_ws(":", F.col("ids")[0].cast("string"), F.hex(F.xxhash64("vector")))))


def best_in_cells(queries: DataFrame, rows: DataFrame, keep: int,
                  measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The ``keep`` best rows for each query among those in its cells.

    ``queries`` has cell, name and vector, ``rows`` cell, ids and vector. ``measure`` gives
    a matrix of costs (queries x rows), least best. Returns (name, cost, ids): the ``keep``
    best of every tile, ties to the least id. Where ``queries`` has a column ``bound``, rows
    that cost more than it are left out.
    """
    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias(name))

    if "bound" not in queries.columns:
        queries = queries.withColumn("bound", F.lit(float("inf")))
    sizes = parts(queries, "query_parts").join(parts(rows, "row_parts"), "cell")

    def tiled(table: DataFrame, own: str, other: str) -> DataFrame:
        return (table.join(sizes, "cell").withColumn(own, F.pmod(F.xxhash64("vector"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.expr(f"sequence(0, {other}s - 1)"))).drop("query_parts", "row_parts"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        names, costs, ids = [], [], []
        if asked.num_rows and held.num_rows:
            held_ids = held.column("ids").to_pylist()
            order = np.array(sorted(range(len(held_ids)), key=lambda i: held_ids[i][0]))
            found = measure(matrix(asked.column("vector")), matrix(held.column("vector"))[order])
            for name, bound, cost in zip(asked.column("name").to_pylist(), asked.column("bound").to_pylist(), found):
                near = np.flatnonzero(cost <= bound)
                if len(near) > keep:
                    near = near[cost[near] <= np.partition(cost[near], keep - 1)[keep - 1]]
                for i in near[np.argsort(cost[near], kind="stable")[:keep]].tolist():
                    names.append(name)
                    costs.append(cost[i])
                    ids.append(held_ids[order[i]])
        return pa.table({"name": pa.array(names, pa.string()), "cost": pa.array(costs, pa.float64()),
                         "ids": pa.array(ids, pa.list_(pa.int64()))})

    keys = ["cell", "query_part", "row_part"]
    return (tiled(queries.select("cell", "name", "vector", "bound"), "query_part", "row_part").groupBy(*keys)
            .cogroup(tiled(rows.select("cell", "ids", "vector"), "row_part", "query_part").groupBy(*keys))
            .applyInArrow(compare, "name string, cost double, ids array<bigint>"))


def best_matches(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best matches of each name, (name, cost, id), from those that best_in_cells
    gives, where the same match may come from several cells."""
    per_name = Window.partitionBy("name").orderBy("cost", "id")
    return (found.withColumn("id", F.explode("ids")).select("name", "cost", "id").distinct()
            .withColumn("n", F.row_number().over(per_name)).where(F.col("n") <= keep).drop("n"))


def ranked(asked: DataFrame, found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best matches of each query row: (query_id, rank from 1, id, cost).

    ``asked`` has (id, name); ``found`` has matches of each name as best_in_cells gives
    them. A query's own id is left out."""
    matches = best_matches(found, most + 1)
    per_query = Window.partitionBy("query_id").orderBy("cost", "id")
    return (asked.select(F.col("id").alias("query_id"), "name").distinct().join(matches, "name")
            .where("id <> query_id").withColumn("rank", F.row_number().over(per_query))
            .where(F.col("rank") <= most).select("query_id", "rank", "id", "cost"))


ship_by_value(__name__)
