"""Backtest of the weighted models: train on all earlier weeks, test on the next.

The cleaned log is written once, by week. Counts and amounts are summed per week
and added up over the earlier ones, so what a fit needs to know of them is never
counted again, and each fit reads the files of its own weeks alone. Sums are
exact, and later weeks take no part in them.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import KEY, LABEL, MONEY_COLUMNS
from txnrisk.operators import cleaning, features, models, sampling
from txnrisk.plans.preparation import with_number_features
from txnrisk.plans.training import WEIGHTED_PRESETS, held_out_metrics
from txnrisk.session import compile_wide_rows, run_folder
from txnrisk.sources.tables import payments

HOURS = 168


def backtest_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of each weighted model on every week but the first, trained on
    all weeks before it."""
    return backtest(payments(spark, tables_dir), run_folder(spark, "backtest_by_week"))


def backtest(raw: DataFrame, folder: str) -> DataFrame:
    """As :func:`backtest_by_week` for a table of payments and a new folder.

    The folder keeps the cleaned rows (``weeks``) and the test rows' scores
    (``scores``), both by week.
    """
    spark = raw.sparkSession
    compile_wide_rows(spark)
    week = F.floor((F.col("step") - 1) / HOURS + 1).cast("int")
    clean = cleaning.clean_payments(raw, ["step", LABEL, *MONEY_COLUMNS]).where(F.col(LABEL).isin(0, 1))
    (clean.select(KEY, LABEL, *MONEY_COLUMNS, week.alias("week"))
     .write.partitionBy("week").parquet(f"{folder}/weeks"))
    rows = spark.read.schema(f"{KEY} long, {LABEL} int, {', '.join(f'{c} double' for c in MONEY_COLUMNS)},"
                             " week int").parquet(f"{folder}/weeks")
    tests = []
    before = {"normal": 0, "fraud": 0, "amount": 0}
    for own in _sums(rows):
        total = before["normal"] + before["fraud"]
        if total:
            tests.append((own["week"], total, before["fraud"], own["normal"] + own["fraud"], own["fraud"]))
            if before["normal"] and before["fraud"]:
                _test_week(rows, own["week"], before, f"{folder}/scores/week={own['week']}")
        before = {name: before[name] + own[name] for name in before}
    return _report(spark, tests, folder)


def _sums(rows: DataFrame) -> list:
    """Class sizes and amounts of each week, in order. Decimals add up to the
    same sum in any order."""
    return (rows.groupBy("week").agg(
        F.count_if(F.col(LABEL) == 0).alias("normal"), F.count_if(F.col(LABEL) == 1).alias("fraud"),
        F.sum(F.col("amount").cast("decimal(38,8)")).alias("amount")).orderBy("week").collect())


def _test_week(rows: DataFrame, week: int, before: dict, folder: str) -> None:
    """Fit the models on the weeks before ``week`` and write the scores of its rows."""
    size = before["normal"] + before["fraud"]
    inputs = features.feature_assembler().transform(
        with_number_features(rows, float(before["amount"] / size)))
    train = sampling.ratio_weights(inputs.where(F.col("week") < week), before["normal"] / before["fraud"])
    test = inputs.where(F.col("week") == week)
    with models.in_fixed_order(train.select(KEY, LABEL, "classWeight", "features"), KEY, size) as data:
        fitted = models.together(rows.sparkSession, (partial(make().fit, data)
                                                     for make, _ in WEIGHTED_PRESETS.values()))
        scored = [models.scores(model, test, name, threshold)
                  for model, (name, (_, threshold)) in zip(fitted, WEIGHTED_PRESETS.items())]
        reduce(DataFrame.union, scored).write.parquet(folder)


def _report(spark: SparkSession, tests: list[tuple], folder: str) -> DataFrame:
    """One row per tested week and model; weeks that couldn't be trained for have no metrics."""
    sizes = spark.createDataFrame(tests, "week int, train_rows long, train_fraud long, test_rows long,"
                                         " test_fraud long")
    names = F.explode(F.array(*map(F.lit, WEIGHTED_PRESETS))).alias("model")
    report = sizes.select("week", names, "train_rows", "train_fraud", "test_rows", "test_fraud")
    metrics = ["precision", "recall", "f1", "auc"]
    if not any(fraud and fraud < total for _, total, fraud, *_ in tests):
        return report.select("*", *(F.lit(None).cast("double").alias(m) for m in metrics))
    scored = spark.read.parquet(f"{folder}/scores").withColumn("test", F.struct("week", "model"))
    measured = held_out_metrics(scored, model="test").select("test.week", "test.model", *metrics)
    return report.join(measured, ["week", "model"], "left")
