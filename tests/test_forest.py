"""The balanced forest: equal fits for any layout of the rows, the best splits, limits of
depth and rows, and scores that survive saving."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from txnrisk.functions.columns import MONEY_COLUMNS
from txnrisk.operators import boosting, forest, models
from txnrisk.plans import catalog


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Made-up rows whose label depends on two of five inputs."""
    path = str(tmp_path_factory.mktemp("forest") / "rows")
    names = [f"x{k}" for k in range(5)]
    df = spark.range(0, 20_000, 1, 4).select(
        F.col("id").alias("txn_id"), *(F.round(F.randn(k) * 100, 1).alias(c) for k, c in enumerate(names)))
    df = df.withColumn("isFraud", ((F.col("x0") > 90) & (F.col("x1") < 50)).cast("int"))
    VectorAssembler(inputCols=names, outputCol="features").transform(df).write.parquet(path)
    return spark.read.parquet(path)


def scored(model, rows):
    return {r.txn_id: r.p for r in
            model.transform(rows).select("txn_id", models.fraud_probability().alias("p")).collect()}


def test_fits_are_equal_for_any_layout_of_the_rows(rows, tmp_path, monkeypatch):
    one = forest.BalancedForest(trees=9, depth=6, least_rows=2).fit(rows)
    monkeypatch.setattr(forest, "JOB_NODES", 8)
    many = forest.BalancedForest(trees=9, depth=6, least_rows=2, block_rows=700).fit(rows.repartition(7))
    found = scored(one, rows)
    assert found == scored(many, rows)
    PipelineModel([one]).write().save(str(tmp_path / "unit"))
    assert found == scored(PipelineModel.load(str(tmp_path / "unit")), rows)
    assert len(one.trees) == 9 and max(tree.depth for tree in one.trees) <= 6
    wrong = [r.txn_id for r in rows.collect() if (found[r.txn_id] > 0.5) != (r.isFraud == 1)]
    assert len(wrong) < 600


def test_catalog_forest_does_not_depend_on_partitions(rows):
    first, second = (scored(models.forest_balanced().fit(df.withColumn("classWeight", F.lit(1.0))), rows)
                     for df in (rows.limit(1500).repartition(2, "txn_id"), rows.limit(1500).repartition(5, "txn_id")))
    assert first == second


def test_a_node_takes_the_best_split_of_its_tried_inputs():
    rng = np.random.default_rng(3)
    bins, label = rng.integers(0, 6, (4, 90)).astype(np.uint8), rng.integers(0, 2, 90).astype(np.uint8)
    times, weights = rng.poisson(1.0, 90).astype(np.uint8), np.array([0.7, 1.6])
    growth = forest.Growth(0, 0, np.array([-1]), np.array([0]), np.array([0]), np.array([0]), np.array([[2, 0]]))
    counts = forest.label_counts({"key": np.arange(90), "label": label, "bins": bins}, growth, times)
    gain, feature, part, share, left, right = forest.best_splits(growth, counts, weights, 2)[0]

    def impurity(side):
        a, b = (weights[k] * times[side & (label == k)].sum() for k in (0, 1))
        return 2 * a * b / (a + b), b / (a + b)

    every = np.ones(90, bool)
    gains = {(f, p): impurity(every)[0] - impurity(bins[f] <= p)[0] - impurity(bins[f] > p)[0]
             for f in (0, 2) for p in range(5)}
    assert gain == pytest.approx(max(gains.values())) and gains[feature, part] == pytest.approx(gain)
    side = bins[int(feature)] <= part
    assert (share, left, right) == pytest.approx((impurity(every)[1], impurity(side)[1], impurity(~side)[1]))


def test_samples_are_as_large_as_the_table():
    drawn = forest._TIMES[forest.mixed_keys(np.arange(100_000), 5).view(np.uint16)].reshape(-1, 4)
    assert np.abs(drawn.mean(axis=0) - 1).max() < 0.02 and np.abs((drawn == 0).mean(axis=0) - np.exp(-1)).max() < 0.01
    assert np.abs(np.corrcoef(drawn.T) - np.eye(4)).max() < 0.02


def test_catalog_trees_share_their_bins(spark, rows, tmp_path, monkeypatch):
    taken = []
    own = boosting.exact_quantiles
    monkeypatch.setattr(boosting, "exact_quantiles", lambda *args: taken.append(1) or own(*args))
    monkeypatch.setattr(models, "forest_balanced", lambda bins: forest.BalancedForest(3, 3, 2, bins=bins))
    monkeypatch.setattr(boosting, "boosted_default", lambda: boosting.Preset(rounds=3, depth=3, leaves=8))
    table = rows.select("txn_id", "isFraud", F.lit("TRANSFER").alias("type"), F.abs("x0").alias("amount"), *(
        F.col(f"x{k}").alias(c) for k, c in enumerate(MONEY_COLUMNS[1:], 1)))
    run = catalog.fit_rows(spark, table, str(tmp_path / "run"), ("Random Forest", "Gradient Boosting"))
    assert len(taken) == 1 and set(run.units) == {"Random Forest", "Gradient Boosting"}
