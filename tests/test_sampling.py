"""Sampling, resampling, weights and splits: exact laws, statistical bounds,
and the same rows whatever the partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import cleaning, sampling
from txnrisk.plans import preparation, resampling
from txnrisk.sources.tables import payments


@pytest.fixture(scope="module")
def cleaned(spark, sf01):
    return cleaning.clean_payments(payments(spark, sf01)).persist()


def _ids(df):
    return sorted(r[0] for r in df.select("txn_id").collect())


def test_bernoulli_sample_is_layout_free_and_bounded(spark, sf01):
    raw = payments(spark, sf01)
    a = sampling.bernoulli_sample(raw, 0.01, key_cols=["txn_id"])
    b = sampling.bernoulli_sample(raw.repartition(13), 0.01, key_cols=["txn_id"])
    assert _ids(a) == _ids(b)
    n = raw.count()
    assert abs(a.count() - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_undersample_keeps_all_fraud(cleaned):
    out = sampling.undersample(cleaned, 0.05, key_cols=["txn_id"])
    fraud = cleaned.where("isFraud = 1")
    assert _ids(out.where("isFraud = 1")) == _ids(fraud)
    n0 = cleaned.where("isFraud = 0").count()
    m = out.where("isFraud = 0").count()
    assert abs(m - 0.05 * n0) <= 4 * math.sqrt(0.0475 * n0)
    assert out.where("isFraud NOT IN (0, 1)").count() == 0


def test_undersample_capped_applies_cap_to_smallest_draws(cleaned):
    capped = sampling.undersample_capped(cleaned, 0.5, 50, key_cols=["txn_id"])
    normal = capped.where("isFraud = 0")
    assert normal.count() == 50
    assert capped.where("isFraud = 1").count() == cleaned.where("isFraud = 1").count()
    again = sampling.undersample_capped(cleaned.repartition(5), 0.5, 50, key_cols=["txn_id"])
    assert _ids(normal) == _ids(again.where("isFraud = 0"))


def test_oversample_repeats_fraud_about_ratio_times(cleaned):
    n0 = cleaned.where("isFraud = 0").count()
    n1 = cleaned.where("isFraud = 1").count()
    out = sampling.oversample(cleaned, n0 / n1, key_cols=["txn_id"])
    assert out.where("isFraud = 0").count() == n0
    assert abs(out.where("isFraud = 1").count() - n0) <= 4 * math.sqrt(n0)
    fraud_ids = set(_ids(cleaned.where("isFraud = 1")))
    assert set(_ids(out.where("isFraud = 1"))) <= fraud_ids


def test_random_split_is_exact_disjoint_and_stable(spark, sf01, cleaned):
    tagged = sampling.random_split(cleaned, 0.2, key_cols=["txn_id"])
    n = cleaned.count()
    assert tagged.count() == n
    assert tagged.where("split = 'test'").count() == math.floor(0.2 * n + 0.5)
    again = sampling.random_split(cleaned.repartition(7), 0.2, key_cols=["txn_id"])
    assert _ids(tagged.where("split = 'test'")) == _ids(again.where("split = 'test'"))


def test_stratified_split_takes_rounded_share_per_class(cleaned):
    tagged = sampling.stratified_split(cleaned, 0.2, key_cols=["txn_id"])
    for label in (0, 1):
        n = cleaned.where(F.col("isFraud") == label).count()
        t = tagged.where((F.col("isFraud") == label) & (F.col("split") == "test")).count()
        assert t == math.floor(0.2 * n + 0.5)


def test_stratified_split_falls_back_when_a_class_has_one_row(spark):
    rows = [(i, 0) for i in range(9)] + [(100, 1)]
    df = spark.createDataFrame(rows, "txn_id long, isFraud int")
    tagged = sampling.stratified_split(df, 0.2, key_cols=["txn_id"])
    assert tagged.where("split = 'test'").count() == 2


def test_weights(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "txn_id long, isFraud int")
    ratio = {r.txn_id: r.classWeight for r in sampling.ratio_weights(df, 3.0).collect()}
    assert ratio == {1: 1.0, 2: 1.0, 3: 1.0, 4: 3.0}
    bal = {r.txn_id: r.classWeight
           for r in sampling.balanced_weights(df, {0: 3, 1: 1}).collect()}
    assert bal == {1: 4 / 6, 2: 4 / 6, 3: 4 / 6, 4: 2.0}


def test_limit_rows_is_stable(spark, sf01):
    raw = payments(spark, sf01)
    a = sampling.limit_rows(raw, 100).collect()
    b = sampling.limit_rows(raw.repartition(11), 100).collect()
    assert len(a) == 100 and a == b


def test_resampling_jobs_run_on_odd_rows(spark, odd):
    assert resampling.undersample_capped(spark, odd).where("isFraud = 0").count() <= 30_000
    tagged = resampling.stratified_split(spark, odd)
    assert tagged.select("txn_id").distinct().count() == tagged.count()
    prepared = preparation.prepare_payments(spark, odd)
    assert prepared.select("txn_id").distinct().count() == prepared.count()


def test_training_refuses_one_class():
    sampling.require_two_classes({0: 5, 1: 2})
    with pytest.raises(ValueError):
        sampling.require_two_classes({0: 5})
    with pytest.raises(ValueError):
        sampling.require_two_classes({0: 5, 1: 2, 2: 1})
