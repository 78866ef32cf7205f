"""Exact search for the highest inner products by an index of pivot distances.

One more coordinate gives all rows the same length, and then the highest inner product is
the smallest Euclidean distance. Rows are keyed by their nearest pivot and sorted by
their distance from it into rings. A query first searches the rings closest to it; its
results there bound what any better row may be away, and by the triangle inequality only
rings that reach within this bound are searched as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm import vectors
from tidewater.llm.batches import map_batches
from tidewater.session import read_table, work_dir

PIVOTS = 16
RINGS = 4
BEST = 20
#: Distances closer than this count as equal, so rounding never closes a ring too early.
SLACK = 1e-6


def _levelled(found: np.ndarray, square: float) -> np.ndarray:
    """Rows with a coordinate added that brings their squared length to ``square``."""
    return np.column_stack([found, np.sqrt(np.maximum(square - (found ** 2).sum(1), 0))])


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def highest_scores(table: DataFrame, key: str, vector: str, asked: str, most: int = BEST, pivots: int = PIVOTS,
                   rings: int = RINGS) -> DataFrame:
    """Rows with the highest inner product with each row that the condition ``asked`` selects:
    (query_id, rank from 1, id, score), ties to smaller ids. Exact for whole numbers.

    Null vectors, those with null or non-finite numbers, those of another length than most,
    and rows without a key take no part; zero vectors do. Rows that share a key count as the
    same row. ``pivots`` rows, chosen by hash, are the only ones that the index is fitted on.
    """
    work_dir(table.sparkSession)
    rows = (table.withColumn("_asked", F.coalesce(F.expr(asked), F.lit(False)))
            .select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                    F.col("_asked").alias("asked"))
            .where(F.col("id").isNotNull() & vectors.sound(F.col("vector"))))
    rows = rows.where(F.size("vector") == F.lit(vectors.common_length(rows)))
    held = vectors.distinct_vectors(rows, most + 1)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    square = held.select(F.max(length)).first()[0] or 0.0
    chosen = [r.vector for r in held.orderBy(F.xxhash64("vector"), "name").select("vector").limit(pivots).collect()]
    points = _levelled(np.array(chosen).reshape(len(chosen), -1), square) if chosen else np.zeros((1, 1))

    def key_rows(batch):
        away = _apart(_levelled(vectors.matrix(batch.column("vector")), square), points)
        return None, {"pivot": away.argmin(1), "away": away.min(1)}

    keyed = map_batches(held, ["vector", "ids"], {"pivot": "long", "away": "double"}, lambda: key_rows)
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx(
        "away", [i / rings for i in range(1, rings)]).alias("cuts"))
    filed = (keyed.join(cuts, "pivot").withColumn(
        "cell", F.col("pivot") * rings + F.size(F.filter("cuts", lambda c: c < F.col("away")))).drop("cuts").checkpoint())
    # one row per ring: at most pivots x rings
    index = filed.groupBy("cell").agg(F.first("pivot"), F.min("away"), F.max("away"), F.count(F.lit(1))).orderBy("cell").collect()
    cells, pivot, nearest, farthest, sizes = (np.array(c) for c in zip(*index)) if index else [np.zeros(0, int)] * 5

    def visited(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least possible distance of each ring, and whether the ring is searched first."""
        away = _apart(np.column_stack([found, np.zeros(len(found))]), points)[:, pivot]
        least = np.maximum(np.maximum(away - farthest, nearest - away), 0)
        order = np.lexsort((away, least))
        held_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        first = np.zeros(least.shape, bool)
        np.put_along_axis(first, order, held_before <= most, axis=1)
        return least, first

    def start_search(batch):
        row, ring = np.nonzero(visited(vectors.matrix(batch.column("vector")))[1])
        return row, {"cell": cells[ring]}

    def go_on(batch):
        found = vectors.matrix(batch.column("vector"))
        least, first = visited(found)
        bound = np.sqrt(np.maximum((found ** 2).sum(1) + square + 2 * batch.column("bound").to_numpy(), 0))
        row, ring = np.nonzero(~first & (least <= bound[:, None] + SLACK))
        return row, {"cell": cells[ring]}

    def scores(a, b):
        return -(a @ b.T)

    queries = rows.where("asked").select("id", "vector").join(held.select("vector", "name"), "vector")
    asked_once = queries.select("name", "vector").distinct()
    near = vectors.best_in_cells(map_batches(asked_once, ["name", "vector"], {"cell": "long"}, lambda: start_search),
                                 filed, most + 1, scores).checkpoint()
    # the score that must be beaten: that of the last of the most + 1 best so far
    bounds = near.groupBy("name").agg(F.array_sort(F.collect_list("cost")).alias("costs")).select(
        "name", F.coalesce(F.get("costs", F.lit(most)), F.lit(float("inf"))).alias("bound"))
    rest = map_batches(asked_once.join(bounds, "name"), ["name", "vector", "bound"], {"cell": "long"}, lambda: go_on)
    found = near.unionByName(vectors.best_in_cells(rest, filed, most + 1, scores))
    return vectors.ranked(queries, found, most).withColumn("score", -F.col("cost")).drop("cost")


def highest_scores_job(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """Twenty best matches of every twentieth embedding, with components in whole 64ths."""
    table = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(
            F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 64).cast("double"))).alias("scaled"))
    found = highest_scores(table, "vec_id", "scaled", f"vec_id % {every} = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


ship_by_value(__name__)
