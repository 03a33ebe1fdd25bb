"""Classifier presets and helpers to fit and score them.

Fitting is distributed: MLlib grows trees level by level from per-partition split
statistics, and logistic regression adds up slopes and curvatures. Seeds are fixed
and the training input is put in a fixed partitioning and order first, so refitting
on the same input gives the same model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import LABEL
from txnrisk.operators.boosting import Binned
from txnrisk.operators.forest import BalancedForest
from txnrisk.operators.logistic import NewtonLogisticRegression

SEED = 42
WEIGHT = "classWeight"
T = TypeVar("T")


def tree_weighted() -> DecisionTreeClassifier:
    """Depth 10, Gini, 32 candidate splits per feature, ratio weights."""
    return DecisionTreeClassifier(labelCol=LABEL, maxDepth=10, maxBins=32, impurity="gini",
                                  weightCol=WEIGHT, seed=SEED)


def tree_unweighted() -> DecisionTreeClassifier:
    """Depth 10, Gini, 32 candidate splits per feature, no weights."""
    return DecisionTreeClassifier(labelCol=LABEL, maxDepth=10, maxBins=32, impurity="gini",
                                  seed=SEED)


def logistic_weighted() -> NewtonLogisticRegression:
    """Unpenalised, intercept, at most 100 iterations, ratio weights, 0.3 cut-off."""
    return NewtonLogisticRegression(maxIter=100, threshold=0.3)


def forest() -> RandomForestClassifier:
    """50 unweighted trees of depth 5."""
    return RandomForestClassifier(labelCol=LABEL, numTrees=50, maxDepth=5, impurity="gini",
                                  seed=SEED)


def logistic_balanced() -> NewtonLogisticRegression:
    """L2 of strength 1 on the summed loss, up to 1,000 iterations."""
    return NewtonLogisticRegression(penalty=1.0, maxIter=1000)


def forest_balanced(bins: Callable[[], Binned] | None = None) -> BalancedForest:
    """160 trees of depth 12, at least two rows per leaf, balanced weights."""
    return BalancedForest(trees=160, depth=12, least_rows=2, bins=bins)


def fraud_probability(col: str = "probability"):
    """The class-1 probability of an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


# Iterative learners run a small job per iteration, so partitions are large, but a
# training table never lies in one task alone. Their number follows from the rows
# only, so a fit does not depend on the cluster's size.
ROWS_PER_PARTITION = 500_000
LEAST_PARTITIONS = 2


def training_partitions(rows: int, partition_rows: int = ROWS_PER_PARTITION) -> int:
    """Partitions for a training table of ``rows`` rows."""
    return max(LEAST_PARTITIONS, math.ceil(rows / partition_rows))


@contextmanager
def in_fixed_order(df: DataFrame, key: str, rows: int, partition_rows: int = ROWS_PER_PARTITION
                   ) -> Iterator[DataFrame]:
    """``df`` in a fixed partitioning and order, cached while models are fitted on it."""
    data = fixed_order(df, key, training_partitions(rows, partition_rows)).persist()
    try:
        yield data
    finally:
        data.unpersist()


def together(spark: SparkSession, fits: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent fits at the same time and return their results in order.

    Each fit is a chain of many small jobs, which alone would leave most of a cluster idle."""
    fits = list(fits)
    with ThreadPoolExecutor(max(1, len(fits))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(fit)) for fit in fits]
        return [fit.result() for fit in running]


def fit_in_fixed_order(estimator, df: DataFrame, key: str, rows: int):
    """Fit one model on ``df`` in a fixed order."""
    with in_fixed_order(df, key, rows) as data:
        return estimator.fit(data)


def fixed_order(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by key into a fixed number of partitions and sort each,
    so an iterative learner sees the same rows in the same order every run."""
    return df.repartition(partitions, key).sortWithinPartitions(key)


def scores(model, test: DataFrame, name: str, threshold: float,
           keep: tuple[str, ...] = ("txn_id", LABEL)) -> DataFrame:
    """Test rows with model name, 0/1 prediction (probability strictly above
    the threshold) and fraud probability."""
    p = fraud_probability()
    return model.transform(test).select(
        F.lit(name).alias("model"), *keep,
        F.when(p > F.lit(threshold), 1.0).otherwise(0.0).alias("prediction"),
        p.alias("fraud_probability"))
