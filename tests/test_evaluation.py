"""Metrics on a small score table whose answers were worked out by hand,
and the binned AUC against the exact one."""

from __future__ import annotations

import pytest

from txnrisk.operators import metrics
from txnrisk.plans import evaluation

# Ten made-up scored cases: labels and scores with ties at 0.8, 0.3 and 0.1.
SCORES = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3),
          (0, 0.3), (1, 0.2), (0, 0.1), (0, 0.1), (0, 0.0)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", i, y, s) for i, (y, s) in enumerate(SCORES)]
    return spark.createDataFrame(rows, "model_name string, case_id long, isFraud int, "
                                       "fraud_probability double")


def test_auc_counts_ties_half(scored):
    assert metrics.roc_auc(scored).first()["auc"] == pytest.approx(0.8125)


def test_auc_unchanged_by_increasing_transform(scored):
    from pyspark.sql import functions as F
    moved = scored.withColumn("fraud_probability", F.col("fraud_probability") ** 3)
    assert metrics.roc_auc(moved).first()["auc"] == pytest.approx(0.8125)


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([("m", 1, 0, 0.2), ("m", 2, 0, 0.4)],
                               "model_name string, case_id long, isFraud int, "
                               "fraud_probability double")
    assert metrics.roc_auc(df).first()["auc"] is None


@pytest.mark.parametrize("t,expect", [
    (0.3, dict(tp=3, fp=1, fn=1, tn=5, accuracy=0.8, precision=0.75, recall=0.75, f1=0.75,
               weighted_f1=0.8)),
    (0.5, dict(tp=2, fp=1, fn=2, tn=5, accuracy=0.7, precision=2 / 3, recall=0.5,
               f1=0.571429, weighted_f1=0.690110)),
])
def test_threshold_metrics(scored, t, expect):
    counts = metrics.confusion_counts(scored, prediction=metrics.predict(threshold=t))
    row = metrics.with_threshold_metrics(counts).first()
    for k, v in expect.items():
        assert row[k] == pytest.approx(v, abs=1e-6), k


def test_no_predicted_fraud_gives_zero_scores(scored):
    counts = metrics.confusion_counts(scored, prediction=metrics.predict(threshold=0.95))
    row = metrics.with_threshold_metrics(counts).first()
    assert (row["precision"], row["recall"], row["f1"]) == (0.0, 0.0, 0.0)


def test_precision_recall_curve(scored):
    got = {r["threshold"]: (r["precision"], r["recall"])
           for r in metrics.precision_recall_curve(scored).collect()}
    want = {0.9: (1, 1 / 4), 0.8: (2 / 3, 1 / 2), 0.4: (3 / 4, 3 / 4), 0.3: (1 / 2, 3 / 4),
            0.2: (4 / 7, 1), 0.1: (4 / 9, 1), 0.0: (2 / 5, 1), None: (1.0, 0.0)}
    assert set(got) == set(want)
    for k, (p, r) in want.items():
        assert got[k] == (pytest.approx(p), pytest.approx(r))


def test_equal_auc_ranks_higher_f1_first(spark):
    cmp = spark.createDataFrame([("a", 0.9, 0.2, 0.5), ("b", 0.9, 0.4, 0.5), ("c", None, 0.9, 1.0)],
                                "model_name string, auc double, f1 double, recall double")
    ranks = {r["model_name"]: r["rank"] for r in metrics.rank_models(cmp).collect()}
    assert ranks == {"b": 1, "a": 2, "c": 3}


def test_binned_auc_within_stated_error(spark, sf01):
    exact = {r[0]: r[1] for r in evaluation.roc_auc(spark, sf01).collect()}
    approx = {r[0]: r[1] for r in evaluation.approx_roc_auc(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(exact[k] - approx[k]) <= 0.01


def test_approx_box_stats_quartiles_near_exact(spark, sf01):
    from txnrisk.plans import profiling
    exact = {r["isFraud"]: r for r in profiling.amount_box_stats(spark, sf01).collect()}
    approx = {r["isFraud"]: r for r in profiling.approx_amount_box_stats(spark, sf01).collect()}
    for k, e in exact.items():
        assert approx[k]["rows"] == e["rows"]
        assert approx[k]["q1"] <= e["median"] <= approx[k]["q3"]
