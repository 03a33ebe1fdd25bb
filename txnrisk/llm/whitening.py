"""Whitening of embeddings along their principal components.

Tasks add up means and covariances; the covariance matrix, whose size depends on
the vectors' length alone, is taken apart by spectral divide and conquer. The
orthogonal polar factor of the shifted matrix tells apart the directions with
more and with less variance than the shift. Each of the two subspaces is split
again, until single components are left. The projection then goes to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
# Entries are put on an integer grid, so that their sums are exact in any order.
STEPS = 1024
SHIFT = 100_000
LARGEST = 2.0 ** 52
LEAST_VARIANCE = 1e-10
EPSILON = np.finfo(float).eps


def whiten(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their first principal components, each with variance 1.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    An entry c becomes the integer floor(1024 c) + 100000. Returns one row per
    usable vector: ``vec_id``, ``n`` (usable vectors), ``deviation`` (the sum of
    (n x - S)^2 over all entries x with column sums S, null beyond the range of
    a long), ``whitened`` and ``explained`` (arrays with one value per
    component, largest variance first) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity).

    Null vectors and those with a null, infinite, NaN or larger than 2^52 entry
    are dropped, as are empty ones and all whose length isn't the most frequent.
    Equal and repeated rows all count. Directions with less than 1e-10 of the
    largest variance have no component, so equal vectors have none at all.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    length = (vectors.select(F.size("embedding").alias("length")).where("length > 0")
              .groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first())
    length = length["length"] if length else 1
    n, sums = _sums(vectors, length)
    mean = sums / max(n, 1)
    covariance = _covariance(vectors, length, n, mean, np.eye(length))
    variances, directions = principal_components(covariance)
    used = variances[:components] > LEAST_VARIANCE * variances[0]
    used &= variances[:components] > 0
    variances, directions = variances[:components][used], directions[:, :components][:, used]
    projection = directions / np.sqrt(variances)
    error = _covariance(vectors, length, n, mean, projection) - np.eye(len(variances))
    explained = [float(v) for v in variances / np.trace(covariance)] if len(variances) else []

    # The projection holds one column per component: a bounded broadcast.
    shared = spark.sparkContext.broadcast((n, sums, mean, projection))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, mean, projection = shared.value
        for batch in batches:
            rows, x = grid(batch.column("embedding"), length)
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            whitened = (x - mean) @ projection
            starts = np.arange(len(x) + 1) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)),
                 pa.array((apart ** 2).sum(axis=1), pa.int64(), mask=~fits),
                 pa.ListArray.from_arrays(starts.astype(np.int32), whitened.ravel())],
                names=["vec_id", "deviation", "whitened"])

    return (vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
            .select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
                    F.lit(float(np.abs(error).max(initial=0))).alias("identity_error")))


def grid(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the usable vectors, and their entries as integers."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(lengths)), lengths)
    unusable = np.bincount(row, ~(np.abs(entries) <= LARGEST), len(lengths))
    usable = (lengths == length) & (unusable == 0)
    entries = entries[usable[row]].reshape(-1, length)
    return np.flatnonzero(usable), np.floor(entries * STEPS).astype(np.int64) + SHIFT


def _sums(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """The number of usable vectors and the exact sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(length, np.int64)
        for batch in batches:
            x = grid(batch.column("embedding"), length)[1]
            n, sums = n + len(x), sums + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(length), pa.int32()), pa.array([n] * length, pa.int64()), pa.array(sums)],
            names=["entry", "n", "total"])

    found = (vectors.mapInArrow(add, "entry int, n long, total long").groupBy("entry")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    sums = np.zeros(length, np.int64)
    for r in found:
        sums[r.entry] = r.total
    return (found[0].n if found else 0), sums


def _covariance(vectors: DataFrame, length: int, n: int, mean: np.ndarray,
                projection: np.ndarray) -> np.ndarray:
    """The covariance of the centred and projected vectors, added up by row of the matrix."""
    size = projection.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = (grid(batch.column("embedding"), length)[1] - mean) @ projection
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(list(products), pa.list_(pa.float64()))],
            names=["entry", "products"])

    if not size or not n:
        return np.zeros((size, size))
    added = vectors.mapInArrow(add, "entry int, products array<double>").groupBy("entry").agg(
        Summarizer.sum(array_to_vector("products")).alias("products"))
    covariance = np.stack([r.products.toArray() for r in sorted(added.collect())]) / n
    return (covariance + covariance.T) / 2


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric matrix, largest first, and its eigenvectors as columns."""
    directions = _split(covariance, EPSILON * np.linalg.norm(covariance))
    variances = ((covariance @ directions) * directions).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    return variances[order], directions[:, order]


def _split(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Eigenvectors by splitting the space at a shift, and each part again.

    A shift that meets an eigenvalue gives no clean split, which the block that
    should vanish tells; the next one is tried, and the cleanest split is taken.
    """
    size = len(matrix)
    apart = np.linalg.norm(matrix - np.diag(np.diag(matrix)))
    if size == 1 or apart <= noise:
        return np.eye(size)
    middle, spread = np.trace(matrix) / size, apart / size
    best = None
    for shift in [np.median(np.diag(matrix)), *(middle + spread * k for k in (0, .3, -.3, .1, -.1))]:
        basis, rank = _halves(polar_factor(matrix - shift * np.eye(size)))
        if 0 < rank < size:
            turned = basis.T @ matrix @ basis
            mixed = np.linalg.norm(turned[rank:, :rank])
            if best is None or mixed < best[0]:
                best = mixed, basis, rank, turned
            if mixed <= 10 * size * noise:
                break
    if best is None:  # all eigenvalues are equal but for rounding
        return np.eye(size)
    _, basis, rank, turned = best
    turned = (turned + turned.T) / 2
    return np.hstack([basis[:, :rank] @ _split(turned[:rank, :rank], noise),
                      basis[:, rank:] @ _split(turned[rank:, rank:], noise)])


def _halves(sign: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthonormal basis that begins with the directions whose sign is positive."""
    size = len(sign)
    projector = (np.eye(size) + sign) / 2
    rank = int(round(np.trace(projector)))
    start = np.random.default_rng(0).standard_normal((size, max(rank, 1)))
    for _ in range(2):  # the second pass starts from a well-conditioned basis
        start = np.linalg.qr(projector @ start)[0]
    return np.linalg.qr(start, mode="complete")[0], rank


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues' signs.

    Halley's iteration with weights from a lower bound of the smallest singular
    value reaches double precision in about six steps. It is computed through QR
    factors, without an inverse.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least, moved = EPSILON, math.inf
    for _ in range(30):
        square = least * least
        root = math.sqrt(1 + (4 * (1 - square) / square ** 2) ** (1 / 3))
        a = root + math.sqrt(8 - 4 * (root ** 2 - 1) + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(size)]))[0]
        new = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        if moved < EPSILON ** (1 / 3) and 1 - least < 10 * EPSILON:
            break
    return x
