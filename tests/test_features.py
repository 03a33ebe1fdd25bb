"""Feature edge cases: flags, missing values, medians, scaling, one-hot of
unseen types, and fitted stages that score a row the same alone or in a
batch."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from txnrisk.functions.columns import FEATURE_COLUMNS
from txnrisk.operators import features

COLS = ("type string, amount double, oldbalanceOrg double, newbalanceOrig double, "
        "oldbalanceDest double, newbalanceDest double, isFraud int")


def test_large_amount_flag_is_strict(spark):
    df = spark.createDataFrame([(100.0,), (200.0,), (300.0,), (None,), (float("nan"),)],
                               "amount double")
    flags = [r[0] for r in df.select(features.large_amount_flag(200.0)).collect()]
    assert flags == [0, 0, 1, 0, 0]


def test_null_balance_gives_null_difference_and_no_zero_flag(spark):
    df = spark.createDataFrame([("PAYMENT", 1.0, 5.0, None, 0.0, 0.0, 0),
                                ("PAYMENT", 1.0, 5.0, -0.0, 0.0, 0.0, 0)], COLS)
    rows = features.add_balance_features(df).collect()
    assert rows[0].balanceOrig_diff is None and rows[0].is_zero_balance == 0
    assert rows[1].is_zero_balance == 1


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "amount double")
    stage = features.MedianImputer(["amount"], ["filled"]).fit(df)
    assert [r.filled for r in stage.transform(df).collect()] == [1.0, 2.0, 4.0, 10.0, 3.0]


def test_population_scaling_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stage = features.PopulationScaler(["a", "b"], ["sa", "sb"]).fit(df)
    rows = stage.transform(df).collect()
    assert [r.sa for r in rows] == [-1.0, 1.0] and [r.sb for r in rows] == [0.0, 0.0]


def test_lenient_one_hot_zeroes_unseen_and_null(spark):
    train = spark.createDataFrame([("B",), ("A",), ("B",)], "type string")
    cats = features.type_categories(train)
    assert cats == ["A", "B"]
    req = spark.createDataFrame([("A",), ("REFUND",), (None,), ("b",)], "type string")
    got = [r[0] for r in req.select(features.lenient_one_hot(cats)).collect()]
    assert got == [[1.0, 0.0], [0.0, 0.0], [0.0, 0.0], [0.0, 0.0]]


def test_type_index_ties_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "type string")
    model = features.type_indexer().fit(df)
    assert list(model.labels) == ["c", "a", "b"]


def test_preprocess_scores_row_alone_as_in_batch(spark):
    train = spark.createDataFrame(
        [("CASH_OUT", 100.0 * i, 500.0, 500.0 - 100 * i if i < 5 else 0.0, 0.0, 10.0 * i, i % 2)
         for i in range(1, 11)] + [(None, None, 1.0, 1.0, 1.0, 1.0, 0)], COLS)
    unit = Pipeline(stages=features.preprocess_stages()).fit(train)
    batch = spark.createDataFrame(
        [("REFUND", 250.0, 1.0, 0.0, None, 2.0, None), (None, float("nan"), 1.0, 0.0, 3.0, 2.0, None)],
        COLS)
    together = [r.features for r in unit.transform(batch).collect()]
    alone = [unit.transform(batch.limit(1)).first().features]
    assert together[0] == alone[0]
    assert len(together[0]) == len(FEATURE_COLUMNS) + 1
    assert all(v == v for v in together[1].toArray())   # no NaN left


def test_keyed_uniform_range(spark):
    from txnrisk.functions.columns import keyed_uniform
    df = spark.range(10000).select(keyed_uniform("s", 42, ["id"]).alias("u"))
    row = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= row[0] and row[1] < 1.0 and row[2] == pytest.approx(0.5, abs=0.02)
