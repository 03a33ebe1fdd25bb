"""Metrics read the scores once, training writes the cleaned log once, and the
held-out rows are those of the random split."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.columns import KEY
from txnrisk.operators import metrics, sampling
from txnrisk.plans import catalog, evaluation, files, profiling, training
from txnrisk.sources.tables import payments


@pytest.mark.parametrize("job", [evaluation.roc_auc, evaluation.precision_recall_curve,
                                 evaluation.model_comparison, evaluation.rank_models])
def test_metrics_build_on_the_stored_score_table(spark, sf001, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, sf001).explain()
    assert "metrics" in out.getvalue() and "holdout_scores.parquet" not in out.getvalue()


def test_held_out_rows_equal_the_random_split(spark, sf001):
    split = training.prepared_split(payments(spark, sf001), "split_test")
    tagged = sampling.random_split(split.prepared.where("isFraud IN (0, 1)"), 0.2, key_cols=[KEY])
    want = {r[KEY] for r in tagged.where("split = 'test'").select(KEY).collect()}
    assert {r[KEY] for r in split.test.select(KEY).collect()} == want
    assert split.train.count() + len(want) == tagged.count()
    for fraction, rows in ((0.0, 0), (1.0, 5), (0.5, 3)):
        df = spark.range(5).withColumnRenamed("id", KEY)
        assert df.where(sampling.smallest_draws(df, fraction, [KEY])).count() == rows


def test_sample_keeps_all_fraud(spark, sf01):
    counts = {r[0]: r[1] for r in profiling.sample_class_counts(spark, sf01).collect()}
    clean = profiling.type_label_counts(spark, sf01).agg(F.sum("fraud"), F.sum("normal")).first()
    assert counts[1] == clean[0] and counts[0] == pytest.approx(0.01 * clean[1], rel=0.3)


def test_held_out_scores_of_all_weighted_models(spark, sf01):
    scored = training.score_holdout(spark, sf01).persist()
    assert scored.groupBy(KEY).count().where("count <> 3").count() == 0
    assert scored.where("prediction <> CAST(fraud_probability > IF(model = 'Logistic Regression', 0.3, 0.5)"
                        " AS DOUBLE)").count() == 0
    for name, job in (("Random Forest", training.forest), ("Decision Tree", training.tree_weighted)):
        own = job(spark, sf01)
        assert own.exceptAll(scored.where(F.col("model") == name).select(own.columns)).count() == 0


def test_upload_summaries_agree_with_the_report(spark, sf01):
    report = {r.upload_id: r for r in files.upload_check(spark, sf01).where("purpose = 'train'").collect()}
    for r in files.dataset_summary(spark, sf01).collect():
        assert (r.rows, r.fraud_rows) == (report[r.upload_id].data_rows, report[r.upload_id].fraud_rows)
    for r in files.label_check(spark, sf01).collect():
        own = report[r.upload_id]
        assert own.ready == (r.can_train and not own.missing)
        assert not r.can_stratify or (r.can_train and r.smallest_class >= 2)


def test_train_rank_score_uses_the_top_model(spark, sf001):
    scored = catalog.train_rank_score(spark, sf001)
    ranked = catalog.train_and_compare(spark, sf001).collect()
    assert sorted(r["rank"] for r in ranked) == [1, 2, 3]
    assert {r.model for r in scored.select("model").distinct().collect()} == {
        r.Model for r in ranked if r["rank"] == 1}
    assert scored.count() == scored.select("request_id").distinct().count()


@pytest.mark.parametrize("job", [training.tree_oversampled, catalog.forest_balanced])
def test_held_out_scores_find_fraud(spark, sf01, job):
    scored = job(spark, sf01)
    assert scored.columns == [KEY, "isFraud", "prediction", "fraud_probability"]
    assert scored.where("prediction <> CAST(fraud_probability > 0.5 AS DOUBLE)").count() == 0
    assert metrics.roc_auc(scored.withColumn("model", F.lit("m")), model="model").first()["auc"] >= 0.8


def test_search_ranks_all_settings(spark, sf01):
    rows = sorted(catalog.hyperparameter_search(spark, sf01).collect(), key=lambda r: r["rank"])
    assert {(r.max_depth, r.min_instances_per_node) for r in rows} == {(5, 1), (5, 20), (10, 1), (10, 20)}
    assert [r.mean_auc for r in rows] == sorted((r.mean_auc for r in rows), reverse=True)
    assert [r.is_best for r in rows] == [True, False, False, False] and rows[0].mean_auc >= 0.8
