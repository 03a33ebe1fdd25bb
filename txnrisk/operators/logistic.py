"""Logistic regression by Newton's method, with the same result on every fit.

Each step needs the loss, its slope and its curvature at the present weights:
tasks add them up over their rows, and their sums are added as decimals. Decimals
have the same sum in any order, so it doesn't matter which task ends first. About
ten steps reach the minimum, with one job each. Rows are packed into matrices before
the first step, and stay with the executors, so a step costs little more than its
arithmetic. The fitted model is MLlib's own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnrisk.functions.columns import LABEL

ENOUGH = 1e-10
# Decimals are added with twelve digits behind the point.
DIGITS = Decimal("1e-12")
EPSILON = np.finfo(float).eps
# An input adds something if others leave this share of its variance unexplained.
LEAST_OWN_SHARE = 1e-9
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


class NewtonLogisticRegression(Estimator):
    """Fits ``features`` to a 0/1 label, with an intercept and row weights.

    ``penalty`` times half the squared coefficients is added to the summed loss.
    Rows must come in a fixed partitioning and order; inputs may depend on each other.
    """

    def __init__(self, penalty: float = 0.0, maxIter: int = 100, threshold: float = 0.5,
                 labelCol: str = LABEL, weightCol: str = "classWeight"):
        super().__init__()
        self.penalty = penalty
        self.maxIter = maxIter
        self.threshold = threshold
        self.labelCol = labelCol
        self.weightCol = weightCol

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        rows = dataset.select(vector_to_array("features").alias("x"), F.col(self.labelCol).cast("double"),
                              F.col(self.weightCol).cast("double"))
        # An RDD hands its tasks whole matrices; a cached table would copy them out for every step.
        packed = rows.mapInArrow(_packed, "numbers binary, rows int").rdd.map(_unpacked).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            return self._fit_packed(dataset, packed)
        finally:
            packed.unpersist()

    def _fit_packed(self, dataset: DataFrame, rows: RDD) -> LogisticRegressionModel:
        total, *sums = _added(rows, _moments)
        width = len(dataset.select("features").first()[0])
        mean, products = np.array(sums[:width]) / total, _symmetric(sums[width:], width) / total
        covariance = products - np.outer(mean, mean)
        scale = np.sqrt(np.maximum(np.diag(covariance), 0))
        scale[scale <= 1e-7 * np.sqrt(np.diag(products))] = np.inf  # a constant input gets no weight
        if not self.penalty:
            scale[_dependent(covariance / np.outer(scale, scale))] = np.inf
        weights = self._minimum(rows, mean, scale)
        coefficients = weights[:-1] / scale
        return _mllib_model(dataset, coefficients, float(weights[-1] - coefficients @ mean), self.threshold)

    def _minimum(self, rows: RDD, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """The weights of the centred and scaled inputs, the intercept last."""
        size = len(mean) + 1
        penalty = self.penalty * np.append(1 / scale ** 2, 0.0)
        weights, step, lowest = np.zeros(size), np.zeros(size), np.inf
        for _ in range(self.maxIter):
            tried = weights - step
            loss, *sums = _added(rows, lambda batch, tried=tried: _derivatives(batch, mean, scale, tried))
            loss += penalty @ tried ** 2 / 2
            if loss > lowest:
                step = step / 2
                if np.abs(step).max() < ENOUGH:
                    break
                continue
            done = lowest - loss <= ENOUGH * abs(loss)
            # Where an input separates the classes, the minimum lies at infinity: stop on the way.
            if done and np.abs(step).max() > 1:
                break
            weights, lowest = tried, loss
            if done:
                break
            slope = np.array(sums[:size]) + penalty * weights
            bend = _symmetric(sums[size:], size) + np.diag(penalty)
            # Inputs without weight have neither slope nor curvature.
            step = np.linalg.lstsq(bend, slope, rcond=EPSILON)[0]
        return weights


def _symmetric(upper: Sequence[float], size: int) -> np.ndarray:
    """A symmetric matrix from its upper half."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T


def _dependent(correlation: np.ndarray) -> list[int]:
    """Inputs that follow from those before them, such as a difference of two others."""
    kept, dropped = [], []
    for k in np.flatnonzero(np.diag(correlation) > 0):
        known = np.linalg.lstsq(correlation[np.ix_(kept, kept)], correlation[kept, k], rcond=None)[0] \
            if kept else np.zeros(0)
        left = correlation[k, k] - correlation[k, kept] @ known
        (kept if left > LEAST_OWN_SHARE else dropped).append(k)
    return dropped


def _moments(batch: Batch) -> np.ndarray:
    """Total weight, and weighted sums of the inputs and of their products."""
    x, _, weight = batch
    return np.concatenate([[weight.sum()], weight @ x, ((x.T * weight) @ x)[np.triu_indices(x.shape[1])]])


def _derivatives(batch: Batch, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, slope and the upper half of the curvature."""
    x, label, weight = batch
    x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    score = x @ weights
    p = np.exp(-np.logaddexp(0, -score))
    loss = weight @ np.logaddexp(0, np.where(label == 1, -score, score))
    bend = (x.T * (weight * p * (1 - p))) @ x
    return np.concatenate([[loss], x.T @ (weight * (p - label)), bend[np.triu_indices(len(weights))]])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one string of bytes: all inputs row by row, the labels, the weights."""
    for batch in batches:
        if len(batch):
            numbers = np.concatenate([batch.column(0).flatten().to_numpy(), *(
                batch.column(k).to_numpy() for k in (1, 2))])
            yield pa.RecordBatch.from_pydict({"numbers": [numbers.tobytes()],
                                              "rows": np.array([len(batch)], np.int32)})


def _unpacked(row: Row) -> Batch:
    numbers, size = np.frombuffer(bytes(row["numbers"])), row["rows"]
    return numbers[:-2 * size].reshape(size, -1), numbers[-2 * size:-size], numbers[-size:]


def _added(rows: RDD, sums: Callable[[Batch], np.ndarray]) -> list[float]:
    """Add up ``sums`` over all batches of rows, each task's part as decimals."""
    def add(batches: Iterable[Batch]) -> Iterator[list[float]]:
        total = 0.0
        for batch in batches:
            total = total + sums(batch)
        if np.ndim(total):
            yield total.tolist()

    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        return [float(sum(Decimal(repr(part)).quantize(DIGITS) for part in parts))
                for parts in zip(*rows.mapPartitions(add).collect())]


def _mllib_model(dataset: DataFrame, coefficients: np.ndarray, intercept: float,
                 threshold: float) -> LogisticRegressionModel:
    context = dataset.sparkSession.sparkContext
    fitted = context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"LogisticRegression_{uuid.uuid4().hex[:12]}", _py2java(context, Vectors.dense(coefficients)), intercept)
    model = LogisticRegressionModel(fitted)
    model._resetUid(fitted.uid())
    return model.setThreshold(threshold)
