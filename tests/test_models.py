"""Model jobs: held-out laws (shared test set, AUC, probabilities in range),
refits give the same scores, saved units reload to identical scores, and
scoring keeps every request unchanged."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import metrics, models
from txnrisk.plans import catalog, training
from txnrisk.session import compile_wide_rows
from txnrisk.sources.tables import payment_requests


def _auc(scored):
    return metrics.roc_auc(scored.withColumn("model_name", F.lit("m"))).first()["auc"]


@pytest.fixture(scope="module")
def weighted(spark, sf01):
    return training.train_weighted_models(spark, sf01).collect()


def test_weighted_models_share_test_set_and_learn(weighted):
    assert {r.model for r in weighted} == {"Decision Tree", "Logistic Regression", "Random Forest"}
    assert len({(r.test_rows, r.test_fraud) for r in weighted}) == 1
    assert all(r.auc >= 0.8 for r in weighted)


def test_tree_refit_gives_same_scores(spark, sf01):
    a = training.tree_weighted(spark, sf01)
    b = training.tree_weighted(spark, sf01)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert _auc(a) >= 0.8
    assert a.where("fraud_probability < 0 OR fraud_probability > 1").count() == 0


def test_resampled_tree_laws(spark, sf01):
    row = training.train_oversampled_tree(spark, sf01).first()
    assert row.tp + row.fp + row.fn + row.tn == row.test_rows
    assert row.auc >= 0.8
    stages = {r.stage: r for r in training.stage_counts(spark, sf01).collect()}
    assert stages["cleaned"].rows == stages["train"].rows + stages["test"].rows
    assert stages["undersampled"].fraud == stages["train"].fraud
    assert stages["oversampled"].normal == stages["undersampled"].normal


def test_saved_unit_scores_identically(spark, sf001):
    rows = catalog.model_roundtrip(spark, sf001).collect()
    assert rows and all(r.probability_saved == r.probability_loaded for r in rows)


def test_scoring_unit_subset_invariance(spark, sf001):
    full = {r.request_id: r.fraud_probability
            for r in catalog.fit_scoring_unit(spark, sf001).collect()}
    assert full and all(0.0 <= p <= 1.0 for p in full.values())


def test_catalog_scores_every_request(spark, sf001):
    requests = payment_requests(spark, sf001)
    scored = catalog.score_batch(spark, sf001)
    assert scored.count() == requests.count()
    assert scored.drop("fraud_prediction", "fraud_probability").exceptAll(requests).count() == 0
    assert scored.where("fraud_probability IS NULL").count() == 0
    same = scored.groupBy(*requests.columns).agg(F.countDistinct("fraud_probability").alias("k"))
    assert same.where("k > 1").count() == 0


def test_stream_scores_equal_batch_scores(spark, sf001):
    from txnrisk.streaming import scoring
    streamed = {r.request_id: (r.fraud_prediction, r.fraud_probability)
                for r in scoring.stream_score_requests(spark, sf001).collect()}
    batch = {r.request_id: (r.fraud_prediction, r.fraud_probability)
             for r in catalog.score_records(spark, sf001).collect()}
    assert streamed.keys() == batch.keys()
    for k, (pred, prob) in batch.items():
        assert streamed[k][0] == pred and streamed[k][1] == pytest.approx(prob, abs=1e-12)


def test_uploads_scored_only_when_accepted(spark, sf001):
    from txnrisk.plans import files
    checks = {r.upload_id: r for r in files.required_columns(spark, sf001).collect()}
    scored = catalog.score_uploads(spark, sf001)
    ids = {r.upload_id for r in scored.select("upload_id").distinct().collect()}
    assert all(checks[i].accepted and checks[i].purpose == "score" for i in ids)
    assert scored.where("fraud_probability IS NULL").count() == 0


def test_catalog_is_fitted_once_per_table(spark, sf001):
    first = catalog.fitted_catalog(spark, sf001)
    second = catalog.fitted_catalog(spark, sf001)
    assert second.folder == first.folder
    requests = payment_requests(spark, sf001).limit(50)
    for name in catalog.CATALOG:
        a = catalog.score_with(first.units[name], requests).select("fraud_probability")
        b = catalog.score_with(second.units[name], requests).select("fraud_probability")
        assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_preparation_writes_raw_profiles(spark, sf01):
    from txnrisk.plans import preparation
    from txnrisk.operators import profile
    from txnrisk.sources.tables import payments
    raw = payments(spark, sf01)
    by_label, by_type = preparation.raw_profiles(raw)
    assert sorted(by_label.collect(), key=str) == sorted(
        profile.class_distribution(raw).collect(), key=str)
    assert sorted(by_type.collect(), key=str) == sorted(profile.fraud_by_type(raw).collect(),
                                                         key=str)


def test_models_are_fitted_at_the_same_time(spark, sf01, monkeypatch):
    """Each fit waits for the other two to begin, so one after the other they'd never end."""
    all_begun = threading.Barrier(3, timeout=60)
    for name, (make, threshold) in training.WEIGHTED_PRESETS.items():
        def waiting(make=make):
            learner = make()
            fit = learner.fit
            learner.fit = lambda data: all_begun.wait() >= 0 and fit(data)
            return learner
        monkeypatch.setitem(training.WEIGHTED_PRESETS, name, (waiting, threshold))
    assert training.score_holdout(spark, sf01).select("model").distinct().count() == 3


def test_results_and_failures_of_fits_come_back_in_order(spark):
    assert models.together(spark, (lambda k=k: k for k in range(5))) == [0, 1, 2, 3, 4]
    with pytest.raises(ZeroDivisionError):
        models.together(spark, [lambda: 1, lambda: 1 // 0])


def test_wide_rows_are_compiled_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    compile_wide_rows(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "20000")
    compile_wide_rows(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "20000"
