"""Boosted trees: limits of leaves, rows and inputs, equal fits for any number
of blocks, and the held-out laws of the boosted jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from txnrisk.functions.columns import FEATURE_COLUMNS
from txnrisk.operators import boosting, metrics, models, small_models
from txnrisk.plans import catalog, training


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Made-up rows whose label depends on three of the nine inputs."""
    path = str(tmp_path_factory.mktemp("boosting") / "rows")
    inputs = [F.round(F.randn(k) * 100, 1).alias(c) for k, c in enumerate(FEATURE_COLUMNS)]
    df = spark.range(0, 20_000, 1, 4).select(F.col("id").alias("txn_id"), *inputs)
    a, b, c = (F.col(name) for name in FEATURE_COLUMNS[:3])
    label = ((a > 50) & (b < 80) | (c > 180)).cast("int")
    df.select("*", label.alias("isFraud"), (1 + 4 * label).cast("double").alias("classWeight")).write.parquet(path)
    return spark.read.parquet(path)


def sizes(model):
    """Leaves and depth of each tree."""
    ends = [*model["roots"][1:], len(model["feature"])]
    for root, end in zip(model["roots"], ends):
        depth = {root: 0}
        for node in range(root, end):
            if model["feature"][node] >= 0:
                depth[model["left"][node]] = depth[model["left"][node] + 1] = depth[node] + 1
        yield int((model["feature"][root:end] < 0).sum()), max(depth.values())


@pytest.mark.parametrize("preset", [boosting.Preset(rounds=6), boosting.boosted_subsampled(4)],
                         ids=["leaves", "subsampled"])
def test_fits_are_equal_for_any_number_of_blocks(rows, preset):
    one = boosting.fit(rows, preset)
    five = boosting.fit(rows.repartition(7), preset, block_rows=4000)
    assert one.keys() == five.keys() and all((one[k] == five[k]).all() for k in one)
    found = list(sizes(one))
    assert max(leaves for leaves, _ in found) <= preset.leaves
    assert max(depth for _, depth in found) <= preset.depth
    if preset.inputs == 1:
        assert [leaves for leaves, _ in found] == [31] * 6


def test_each_tree_sees_its_share_of_rows_and_inputs(rows):
    seen = []
    width = len(FEATURE_COLUMNS)
    preset = boosting.boosted_subsampled()
    rng = np.random.default_rng(1)
    block = {"key": np.arange(50_000), "label": rng.integers(0, 2, 50_000).astype(float),
             "weight": np.ones(50_000), "score": np.zeros(50_000),
             "bins": rng.integers(0, 32, (50_000, width)).astype(np.uint8)}

    def sums(number, tree, fresh):
        found = boosting.histograms(block, number, tree, fresh, preset, 2.0 ** 30)
        seen.append(found[:, 0, :, 2].sum())
        return found

    for number in range(20):
        used = set(boosting.grow(number, sums, preset, 2.0 ** 30, width).feature) - {-1}
        assert len(used) == 7  # 80% of nine
    assert all(abs(n / 50_000 - 0.8) < 0.01 for n in seen[::6])


def test_only_the_smaller_side_of_each_split_is_counted():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 32, (150_000, 4)).astype(np.uint8)
    block = {"key": np.arange(len(bins)), "label": (bins[:, 0] + bins[:, 1] > 40).astype(float),
             "weight": np.ones(len(bins)), "score": np.zeros(len(bins)), "bins": bins}
    preset, counted = boosting.Preset(leaves=8, depth=3), []

    def sums(number, tree, fresh):
        counted.append(boosting.histograms(block, number, tree, fresh, preset, 2.0 ** 30))
        return counted[-1]

    tree = boosting.grow(0, sums, preset, 2.0 ** 30, 4)
    rows = [int(found[:, 0, :, 2].sum()) for found in counted]
    assert rows[0] == len(bins) and len(rows) == 3 and max(rows[1:]) <= len(bins) / 2
    # The other sides have the rest: each leaf's value is that of its own rows.
    leaf = tree.leaves(bins)
    for node in np.unique(leaf):
        own = block["label"][leaf == node]
        assert tree.value[node] == pytest.approx(0.05 * (own - 0.5).sum() / (len(own) / 4 + 1))


def test_first_tree_takes_the_best_split():
    rng = np.random.default_rng(4)
    bins, label = rng.integers(0, 5, (80, 3)).astype(np.uint8), rng.integers(0, 2, 80).astype(float)
    preset = boosting.Preset(leaves=2)
    block = {"key": np.arange(80), "label": label, "weight": np.ones(80), "score": np.zeros(80), "bins": bins}
    tree = boosting.grow(0, lambda n, t, fresh: boosting.histograms(block, n, t, fresh, preset, 2.0 ** 30),
                         preset, 2.0 ** 30, 3)

    def gain(right):
        return sum((label[s] - 0.5).sum() ** 2 / (s.sum() / 4 + 1) for s in (right, ~right) if s.any())

    best = max(gain(bins[:, f] > t) for f in range(3) for t in range(4))
    assert gain(bins[:, tree.feature[0]] > tree.part[0]) == pytest.approx(best)
    side = bins[:, tree.feature[0]] > tree.part[0]
    assert tree.value[2] == pytest.approx(0.05 * (label[side] - 0.5).sum() / (side.sum() / 4 + 1))


def test_scores_equal_those_of_the_stored_trees(spark, rows):
    model = boosting.fit(rows, boosting.Preset(rounds=40, step=0.3))
    scored = boosting.scores(model, rows, "m", 0.5)
    assert metrics.roc_auc(scored, model="model").first()["auc"] > 0.99
    some = {r.txn_id: r for r in scored.limit(200).collect()}
    table = rows.where(F.col("txn_id").isin(list(some))).toPandas()
    p = small_models.probabilities(model, table[FEATURE_COLUMNS].to_numpy(dtype=float))
    for key, label, value in zip(table["txn_id"], table["isFraud"], p):
        assert some[key].fraud_probability == value and some[key].prediction == (value > 0.5)


def test_mllib_model_scores_like_the_stored_trees(rows, tmp_path):
    inputs = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(rows)
    preset = boosting.Preset(rounds=12, step=0.3)
    fitted = boosting.BoostedTrees(preset).fit(inputs)
    PipelineModel([fitted]).write().save(str(tmp_path / "unit"))
    scored = PipelineModel.load(str(tmp_path / "unit")).transform(inputs).select(
        "txn_id", models.fraud_probability().alias("p"), *FEATURE_COLUMNS).toPandas()
    stored = boosting.fit(rows.withColumn("classWeight", F.lit(1.0)), preset)
    want = small_models.probabilities(stored, scored[FEATURE_COLUMNS].to_numpy(dtype=float))
    assert np.abs(scored["p"] - want).max() < 1e-12


@pytest.fixture(scope="module")
def boosted(spark, sf01):
    _, scored = training.fit_boosters(spark, sf01, list(training.BOOSTER_PRESETS))
    return scored.persist()


def test_boosted_jobs_find_fraud(boosted):
    found = {r["model"]: r["auc"] for r in metrics.roc_auc(boosted, model="model").collect()}
    assert found.keys() == set(training.BOOSTER_PRESETS) and min(found.values()) >= 0.8
    assert boosted.where("NOT fraud_probability BETWEEN 0 AND 1").count() == 0


@pytest.mark.parametrize("job", [training.boosted_balanced, training.boosted_subsampled])
def test_refits_give_the_same_rows(spark, sf01, boosted, job):
    again = job(spark, sf01)
    first = boosted.where(F.col("model") == job.__name__).drop("model").select(again.columns)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_report_of_both_boosters(spark, sf001):
    report = training.train_undersampled_boosters(spark, sf001).collect()
    assert {(r.model, r["class"]) for r in report} == {
        (m, c) for m in training.BOOSTER_PRESETS for c in ("0", "1", "macro avg", "weighted avg")}


def test_default_booster_refits_to_the_same_rows(spark, sf01):
    first, second = (catalog.boosted_default(spark, sf01) for _ in range(2))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert metrics.roc_auc(first.withColumn("model", F.lit("m")), model="model").first()["auc"] >= 0.8
