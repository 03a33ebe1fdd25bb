"""Logistic regression: at its minimum, equal fits on many partitions, and the jobs' laws."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Row
from pyspark.sql import functions as F

from txnrisk.operators import logistic, metrics, models
from txnrisk.operators.logistic import NewtonLogisticRegression
from txnrisk.plans import catalog, training


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with an input that follows from two others and a constant one."""
    draws = spark.range(0, 40_000, 1, 7).select("id", F.randn(1).alias("a"), (F.exp(F.randn(2)) * 1e6).alias("b"),
                                                F.lit(3.0).alias("c"), F.rand(3).alias("u"))
    label = (F.col("u") < 1 / (1 + F.exp(-(F.col("a") * 2 - F.col("b") / 1e6)))).cast("int")
    df = draws.select("id", "a", "b", (F.col("b") - F.col("a")).alias("d"), "c", label.alias("isFraud"),
                      (1.0 + 2 * label).alias("classWeight"))
    return VectorAssembler(inputCols=["a", "b", "d", "c"], outputCol="features").transform(df)


@pytest.mark.parametrize("penalty", [0.0, 5.0])
def test_fit_is_at_its_minimum_and_the_same_again(rows, penalty):
    data = models.fixed_order(rows, "id", 6).persist()
    first, second = (NewtonLogisticRegression(penalty).fit(data) for _ in range(2))
    assert first.coefficients == second.coefficients and first.intercept == second.intercept
    table = data.select("a", "b", "d", "c", "isFraud", "classWeight").toPandas().to_numpy(dtype=float)
    x, y, weight = table[:, :4], table[:, 4], table[:, 5]
    w = first.coefficients.toArray()
    p = 1 / (1 + np.exp(-(x @ w + first.intercept)))
    slope = np.column_stack([x / x.std(axis=0).clip(1), np.ones(len(x))]).T @ (weight * (p - y))
    slope[:4] += penalty * w / x.std(axis=0).clip(1)
    assert np.abs(slope).max() < 1e-2 and w[3] == 0
    data.unpersist()


def test_separable_classes_give_finite_weights(spark):
    df = spark.createDataFrame([(k, float(k), int(k > 50), 1.0) for k in range(100)],
                               "id long, a double, isFraud int, classWeight double")
    data = VectorAssembler(inputCols=["a"], outputCol="features").transform(df)
    model = NewtonLogisticRegression().fit(data)
    assert model.transform(data).where("prediction <> isFraud").count() == 0
    assert np.isfinite(model.coefficients.toArray()).all()


def test_model_is_saved_and_loaded(rows, tmp_path):
    unit = PipelineModel([NewtonLogisticRegression(threshold=0.3).fit(rows)])
    unit.write().save(str(tmp_path / "unit"))
    loaded = PipelineModel.load(str(tmp_path / "unit"))
    assert loaded.stages[0].coefficients == unit.stages[0].coefficients and loaded.stages[0].getThreshold() == 0.3


@pytest.mark.parametrize("job", [training.logistic_weighted, catalog.logistic_balanced])
def test_jobs_refit_to_the_same_rows(spark, sf01, job):
    first, second = job(spark, sf01), job(spark, sf01)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert metrics.roc_auc(first.withColumn("model_name", F.lit("m"))).first()["auc"] >= 0.8


def test_packed_rows_come_back_unchanged():
    x, label, weight = np.arange(12.0).reshape(4, 3), np.array([0.0, 1.0, 1.0, 0.0]), np.full(4, 2.5)
    batch = pa.RecordBatch.from_arrays([pa.array(x.tolist()), pa.array(label), pa.array(weight)], ["x", "y", "w"])
    (packed,) = logistic._packed([batch, batch[:0]])
    found = logistic._unpacked(Row(**packed.to_pylist()[0]))
    assert all((a == b).all() for a, b in zip(found, (x, label, weight)))


def test_a_fit_reads_its_input_once(spark, rows, tmp_path):
    """Steps work on packed rows, so they go on when the input is gone."""
    path = tmp_path / "rows"
    rows.select("features", "isFraud", "classWeight").write.parquet(str(path))
    data = spark.read.parquet(str(path))

    class Watched(NewtonLogisticRegression):
        def _minimum(self, packed, mean, scale):
            for file in path.glob("*.parquet"):
                file.write_bytes(b"")
            return super()._minimum(packed, mean, scale)

    assert np.isfinite(Watched().fit(data).coefficients.toArray()).all()
