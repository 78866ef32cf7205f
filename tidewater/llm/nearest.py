"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by a pseudo-rotation (random signs and a fast Hadamard
transform, three times) and files a row under the signed axis nearest to it. A query
looks under its several nearest axes in every table, and all rows found there are ranked
by their exact distance. A query that finds too few rows there is compared with all.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm import vectors
from tidewater.llm.batches import map_batches
from tidewater.session import read_table, work_dir

TABLES = 6
PROBES = 20
NEIGHBOURS = 10


def rotate(unit: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation number ``table`` of each row, padded to a power of two."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    turned = np.zeros((len(unit), size))
    turned[:, :unit.shape[1]] = unit
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        turned = turned * flip
        width = 1
        while width < size:  # fast Hadamard transform
            pairs = turned.reshape(len(unit), -1, 2, width)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(unit), size)
            width *= 2
        turned /= np.sqrt(size)
    return turned


def _filed(table: DataFrame, tables: int, probes: int) -> DataFrame:
    """Each row once per table and nearest axis, with the axis as ``cell``."""
    def axes(batch):
        found = vectors.matrix(batch.column("vector"))
        unit = found / np.linalg.norm(found / np.abs(found).max(1, keepdims=True), axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        cells = []
        for number in range(tables):
            turned = rotate(unit, number)
            both = np.concatenate([turned, -turned], axis=1)
            most = min(probes, both.shape[1])
            cells.append(np.argpartition(-both, most - 1, axis=1)[:, :most] + number * both.shape[1])
        cells = np.concatenate(cells, axis=1)
        return np.repeat(np.arange(len(found)), cells.shape[1]), {"cell": cells.ravel()}

    return map_batches(table, table.columns, {"cell": "long"}, lambda: axes)


def distances(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Euclidean distances, each from the differences themselves, so that equal vectors are
    exactly 0 apart."""
    found = np.empty((len(asked), len(held)))
    for i, vector in enumerate(asked):
        apart = held - vector
        found[i] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
    return found


def nearest(table: DataFrame, key: str, vector: str, asked: str, most: int = NEIGHBOURS, tables: int = TABLES,
            probes: int = PROBES) -> DataFrame:
    """Nearest rows to each row that the condition ``asked`` selects: (query_id, rank from 1,
    id, distance), ties to smaller ids.

    Null and zero vectors, those with null or non-finite numbers, those of another length
    than most, and rows without a key take no part. Rows that share a key count as the
    same row. More tables or probes find more of the true neighbours and compare more. Each
    query gets ``most`` neighbours, or all other rows if there are fewer.
    """
    work_dir(table.sparkSession)
    rows = (table.withColumn("_asked", F.coalesce(F.expr(asked), F.lit(False)))
            .select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                    F.col("_asked").alias("asked"))
            .where(F.col("id").isNotNull() & vectors.sound(F.col("vector")) & F.exists("vector", lambda x: x != 0)))
    rows = rows.where(F.size("vector") == F.lit(vectors.common_length(rows)))
    held = vectors.distinct_vectors(rows, most + 1)
    queries = rows.where("asked").select("id", "vector").join(held.select("vector", "name"), "vector")
    names = queries.select("name", "vector").distinct()

    def matches(names: DataFrame, tables: int, probes: int) -> DataFrame:
        found = vectors.best_in_cells(_filed(names, tables, probes), _filed(held, tables, 1), most + 1, distances)
        return vectors.best_matches(found, most + 1)

    best = matches(names, tables, probes).checkpoint()
    full = best.groupBy("name").count().where(F.col("count") > most).select("name")
    short = names.join(full, "name", "left_anti").checkpoint()
    if not short.isEmpty():
        # one table files every row under exactly one axis, so all its axes hold each row once
        best = best.join(full, "name", "left_semi").unionByName(matches(short, 1, sys.maxsize))
    return vectors.ranked(queries, best.withColumn("ids", F.array("id")).drop("id"), most).withColumnRenamed("cost", "distance")


def nearest_job(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """Ten nearest embeddings of every hundredth one, a standing sample for cluster audits."""
    found = nearest(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", f"vec_id % {every} = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


ship_by_value(__name__)
