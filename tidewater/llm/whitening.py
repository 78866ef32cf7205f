"""Whitening of embeddings: centred vectors are projected on the main directions of their
spread and scaled to variance 1 along each.

Spark computes the covariance in two passes (sums, then centred products), so only a
matrix as wide as the vectors reaches the driver. Its leading eigenvectors come from
spectral divide and conquer: the polar factor of the matrix less a shift is its sign, half
of sign plus identity projects on all eigenvectors above the shift, and the part of the
matrix in that subspace is split again until single components are left. The polar
factors are computed by dynamically weighted Halley iterations (QDWH), which use only QR
factorisations and products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm.batches import map_batches
from tidewater.llm.vectors import common_length, matrix, sound
from tidewater.session import read_table, work_dir

COMPONENTS = 8
EPSILON = float(np.finfo(float).eps)
#: Where a block of the spectrum is cut, in standard deviations from its mean. Further
#: places are tried where an eigenvalue lies on the cut.
CUTS = (0.0, 0.11, -0.13, 0.29, -0.31, 0.53, -0.59, 0.023, -0.019)


def polar_factor(symmetric: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: 1 for its positive and -1 for its
    negative eigenvalues, on the same eigenvectors."""
    size = len(symmetric)
    factor, least = symmetric / np.linalg.norm(symmetric), EPSILON
    for _ in range(30):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * root), 0)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        following = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        change = np.linalg.norm(following - factor)
        factor = (following + following.T) / 2
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
        if change < EPSILON ** (1 / 3) and least > 0.999:  # the next step would change no digit
            break
    return factor


def split_spectrum(symmetric: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two subspaces that the matrix maps into themselves, the first
    with the larger eigenvalues. None if all eigenvalues agree within ``tolerance``."""
    size = len(symmetric)
    middle = np.trace(symmetric) / size
    spread = np.linalg.norm(symmetric - middle * np.eye(size))
    if size == 1 or spread <= tolerance:
        return None
    start, best = np.random.default_rng(0).standard_normal((size, size)), None
    for cut in CUTS:
        sign = polar_factor(symmetric - (middle + cut * spread / size ** 0.5) * np.eye(size))
        upper = (sign + np.eye(size)) / 2
        count = int(np.rint(np.trace(upper)))
        if not 0 < count < size:
            continue
        basis = start
        for _ in range(2):  # the second pass removes what rounding left of the other subspace
            parts = upper @ basis[:, :count], basis[:, count:] - upper @ basis[:, count:]
            basis, _ = np.linalg.qr(np.hstack(parts))
        rest = np.linalg.norm(basis[:, count:].T @ symmetric @ basis[:, :count])
        if best is None or rest < best[0]:
            best = rest, basis[:, :count], basis[:, count:]
        if rest <= tolerance:
            break
    return best and best[1:]


def leading_components(symmetric: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.
    Each vector's largest entry is positive."""
    tolerance = len(symmetric) * EPSILON * np.linalg.norm(symmetric)
    blocks, values, vectors = [np.eye(len(symmetric))], [], []
    while blocks and len(values) < wanted:  # blocks lie in falling order, the largest last
        basis = blocks.pop()
        part = basis.T @ symmetric @ basis
        halves = split_spectrum((part + part.T) / 2, tolerance)
        if halves:
            blocks += [basis @ halves[1], basis @ halves[0]]
        else:
            values += np.diag(part).tolist()
            vectors += list(basis.T)
    order = np.argsort(-np.array(values), kind="stable")[:wanted]
    chosen = np.array(vectors)[order]
    chosen *= np.sign(chosen[np.arange(len(order)), np.abs(chosen).argmax(1)])[:, None]
    return np.array(values)[order], chosen.T


def _summed(vectors: DataFrame, vector: str, measure) -> np.ndarray:
    """Sum over all batches of what ``measure`` makes of a batch's matrix."""
    def start():
        def add(batch):
            found = np.ravel(measure(matrix(batch.column(vector))))
            return [0] * len(found), {"place": range(len(found)), "value": found}
        return add

    parts = map_batches(vectors.select(vector), [], {"place": "int", "value": "double"}, start)
    return np.array([r.value for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])


def covariance(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum and their covariance (divisor: the number), centred
    before multiplying. Sums of whole numbers are exact up to 2**53."""
    found = _summed(vectors, vector, lambda x: np.append(len(x), x.sum(0)))
    if not len(found):
        return 0, found, found.reshape(0, 0)
    count, sums = int(found[0]), found[1:]
    mean = sums / count
    scatter = _summed(vectors, vector, lambda x: (x - mean).T @ (x - mean)).reshape(len(mean), len(mean))
    return count, sums, (scatter + scatter.T) / 2 / count


@dataclass
class Whitening:
    """Fitted on ``count`` vectors with ``sums`` per dimension: ``directions`` are the unit
    columns, ``variances`` along them fall, ``total`` is the variance of all dimensions."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def fit(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Learn from all ``vectors``, which are of one length and hold finite numbers. Directions
    without any spread cannot be scaled to variance 1 and are left out."""
    count, sums, spread = covariance(vectors, vector)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), sums, 0.0)
    values, directions = leading_components(spread, min(components, len(spread)))
    real = values > len(spread) * EPSILON * np.linalg.norm(spread)
    return Whitening(count, sums, directions[:, real], values[real], float(np.trace(spread)))


def whiten(vectors: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Other columns of ``vectors`` with ``whitened``, one number per component of the model."""
    others = [c for c in vectors.columns if c not in (vector, "whitened")]

    def start():
        scaled = model.directions / np.sqrt(model.variances)

        def project(batch):
            return None, {"whitened": list((matrix(batch.column(vector)) - model.sums / model.count) @ scaled)}

        return project

    return map_batches(vectors, others, {"whitened": "doubles"}, start)


def whiten_embeddings_job(spark: SparkSession, data_dir: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of all embeddings, one row per embedding and component, after
    reducing entries to whole numbers in steps of 1/1024.

    ``deviation`` is an embedding's squared distance from the mean times the squared number
    of embeddings, exact (null beyond the range of bigint). ``identity_error`` tells how far
    the covariance of the result is from the identity. Embeddings that are null, hold a
    null or non-finite entry or differ in length from most are left out.
    """
    work_dir(spark)
    found = read_table(spark, data_dir, "embeddings").where(sound(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("vector"))
    length = common_length(found)
    found = found.where(F.size("vector") == (length or 0))
    model = fit(found, "vector", components)
    sums = F.array(*[F.lit(int(s)).cast("bigint") for s in model.sums])
    apart = F.zip_with("vector", sums, lambda x, s: (x * model.count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    whitened = whiten(found.withColumn("deviation", deviation.try_cast("bigint")), "vector", model).checkpoint()
    errors = np.abs(covariance(whitened, "whitened")[2] - np.eye(len(model.variances)))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).cast("double").alias("explained"),
                    F.lit(float(errors.max(initial=0))).alias("identity_error")))


ship_by_value(__name__)
