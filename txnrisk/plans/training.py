"""Training jobs on the prepared payment log.

* Weighted training: one reproducible 80/20 split shared by a weighted tree,
  a weighted logistic model (0.3 cut-off) and an unweighted forest.
* Resampling: the same split; on the training side only, normal rows are
  undersampled (1%, at most 30,000) and fraud rows oversampled to match; an
  unweighted tree is fitted and tested on the untouched test rows.
* Undersampled boosting: all fraud and 5% of normal rows, split 80/20 within
  each class, two boosted-tree presets.

Intermediate tables (cleaned rows, resampled sides, scores) are
written to the run's folder so each is computed once and survives executor
loss; model inputs are put in a fixed partitioning and order before fitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import KEY, LABEL, MONEY_COLUMNS
from txnrisk.operators import boosting, features, metrics, models, profile, sampling
from txnrisk.plans import preparation
from txnrisk.plans.staging import stage
from txnrisk.session import compile_wide_rows, run_folder
from txnrisk.sources.tables import payments, read_payment_log

TEST_FRACTION = 0.2
UNDERSAMPLE_FRACTION = 0.01
UNDERSAMPLE_CAP = 30_000
BOOSTER_FRACTION = 0.05


@dataclass
class Split:
    folder: str
    raw_class_counts: DataFrame
    prepared: DataFrame
    train: DataFrame
    test: DataFrame
    mean_amount: float | None


def prepared_split(raw: DataFrame, job: str) -> Split:
    """Clean the log and hold out 20% of its rows as the shared test set.

    Only rows labelled 0 or 1 take part. The cleaned log is written once, with the
    columns that the models need; features and sides follow from each row alone.
    """
    compile_wide_rows(raw.sparkSession)
    folder = run_folder(raw.sparkSession, job)
    cleaned, by_label, _ = preparation.write_cleaned(raw, folder, [LABEL, *MONEY_COLUMNS])
    mean = profile.mean_value(cleaned)
    prepared = preparation.with_number_features(cleaned, mean)
    usable = prepared.where(F.col(LABEL).isin(0, 1))
    is_test = sampling.smallest_draws(usable, TEST_FRACTION, [KEY])
    return Split(folder, by_label, prepared, usable.where(~is_test), usable.where(is_test), mean)


def assembled(df: DataFrame) -> DataFrame:
    return features.feature_assembler().transform(df)


# name -> (estimator factory, cut-off, weighted)
WEIGHTED_PRESETS = {
    "Decision Tree": (models.tree_weighted, 0.5),
    "Logistic Regression": (models.logistic_weighted, 0.3),
    "Random Forest": (models.forest, 0.5),
}


@dataclass
class WeightedRun:
    split: Split
    fitted: dict
    scores: DataFrame


def fit_weighted(raw: DataFrame, names: list[str],
                 job: str = "train_weighted_models") -> WeightedRun:
    """Fit the named weighted-job models on the training side; score the test side."""
    split = prepared_split(raw, job)
    normal, fraud = profile.class_counts(split.train)
    sampling.require_two_classes({0: normal, 1: fraud})
    ratio = normal / fraud
    train = assembled(sampling.ratio_weights(split.train, ratio))
    test = assembled(split.test)
    inputs = train.select(KEY, LABEL, "classWeight", "features")
    with models.in_fixed_order(inputs, KEY, normal + fraud) as data:
        learners = [WEIGHTED_PRESETS[name][0]() for name in names]
        fitted = dict(zip(names, models.together(raw.sparkSession, (partial(e.fit, data) for e in learners))))
    scored = None
    for name in names:
        s = models.scores(fitted[name], test, name, WEIGHTED_PRESETS[name][1])
        scored = s if scored is None else scored.unionByName(s)
    scored = stage(raw.sparkSession, scored, job, "scores")
    return WeightedRun(split, fitted, scored)


def held_out_metrics(scored: DataFrame, model: str = "model") -> DataFrame:
    """Per model over test rows: counts, threshold metrics and exact AUC."""
    counts = metrics.confusion_counts(scored, model=model,
                                      prediction=F.col("prediction").cast("int"))
    m = metrics.with_threshold_metrics(counts)
    auc = metrics.roc_auc(scored, model=model)
    return (m.join(auc, on=model, how="left")
            .select(model, F.col("rows").alias("test_rows"),
                    (F.col("tp") + F.col("fn")).alias("test_fraud"), "accuracy",
                    "weighted_f1", "precision", "recall", "f1", "auc"))


def logistic_unit(run: WeightedRun) -> PipelineModel:
    """Feature steps and the fitted logistic model as one scoring unit."""
    return PipelineModel(stages=[
        features.balance_stage(),
        SQLTransformer(statement=features.large_amount_sql(run.split.mean_amount)),
        features.feature_assembler(),
        run.fitted["Logistic Regression"],
    ])


def train_weighted_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole weighted-training job: held-out metrics of the three models.

    The logistic model is saved with its feature steps under the run folder.
    """
    run = fit_weighted(payments(spark, tables_dir), list(WEIGHTED_PRESETS))
    logistic_unit(run).write().overwrite().save(f"{run.split.folder}/logistic_model")
    return held_out_metrics(run.scores)


def train_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Weighted training from a plain CSV payment log without payment ids.

    ``path`` is a CSV file or a folder of them, each with a header line. The
    result has the held-out metrics of each model and the log's rows before and
    after cleaning. The logistic model is saved as by train_weighted_models.
    """
    run = fit_weighted(read_payment_log(spark, path), list(WEIGHTED_PRESETS), "train_csv_log")
    logistic_unit(run).write().overwrite().save(f"{run.split.folder}/logistic_model")
    log_rows = run.split.raw_class_counts.agg(F.sum("count")).first()[0]
    clean_rows, clean_fraud = run.split.prepared.agg(
        F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).first()
    scored = held_out_metrics(run.scores)
    return scored.select(
        "model", F.lit(log_rows).cast("long").alias("log_rows"),
        F.lit(clean_rows).cast("long").alias("clean_rows"),
        F.lit(clean_fraud).cast("long").alias("clean_fraud"),
        *[c for c in scored.columns if c != "model"])


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row scores of each weighted-job model."""
    return fit_weighted(payments(spark, tables_dir), list(WEIGHTED_PRESETS)).scores


def _single_scores(spark: SparkSession, tables_dir: str, name: str, job: str) -> DataFrame:
    run = fit_weighted(payments(spark, tables_dir), [name], job=job)
    return run.scores.select("txn_id", LABEL, "prediction", "fraud_probability")


def tree_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-10 tree with ratio weights; test-row scores."""
    return _single_scores(spark, tables_dir, "Decision Tree", "tree_weighted")


def logistic_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised weighted logistic model, 0.3 cut-off; test-row scores."""
    return _single_scores(spark, tables_dir, "Logistic Regression", "logistic_weighted")


def forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted forest of 50 depth-5 trees; test-row scores."""
    return _single_scores(spark, tables_dir, "Random Forest", "forest")


@dataclass
class ResampledRun:
    split: Split
    undersampled: DataFrame
    oversampled: DataFrame
    scores: DataFrame


def fit_resampled(spark: SparkSession, tables_dir: str,
                  job: str = "train_oversampled_tree") -> ResampledRun:
    split = prepared_split(payments(spark, tables_dir), job)
    under = sampling.undersample_capped(split.train, UNDERSAMPLE_FRACTION, UNDERSAMPLE_CAP,
                                        key_cols=[KEY])
    under.write.parquet(f"{split.folder}/undersampled")
    under = spark.read.parquet(f"{split.folder}/undersampled")
    normal, fraud = profile.class_counts(under)
    over = sampling.oversample(under, normal / fraud if fraud else 0.0, key_cols=[KEY])
    over.write.parquet(f"{split.folder}/oversampled")
    over = spark.read.parquet(f"{split.folder}/oversampled")
    model = models.fit_in_fixed_order(models.tree_unweighted(), assembled(over), KEY,
                                      sum(profile.class_counts(over)))
    scored = stage(spark, models.scores(model, assembled(split.test), "Decision Tree", 0.5),
                   job, "scores")
    return ResampledRun(split, under, over, scored)


def _stage_counts(run: ResampledRun) -> DataFrame:
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col(LABEL) == 1).alias("fraud"),
                      F.count_if(F.col(LABEL) == 0).alias("normal"))
    parts = [counts(run.split.prepared, "cleaned"), counts(run.split.train, "train"),
             counts(run.split.test, "test"), counts(run.undersampled, "undersampled"),
             counts(run.oversampled, "oversampled")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and classes after cleaning, splitting, undersampling, oversampling."""
    return _stage_counts(fit_resampled(spark, tables_dir, job="stage_counts"))


def train_oversampled_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole resampling job: one row of test metrics for the resampled tree.

    The per-stage row and class counts are written beside the run's tables.
    """
    run = fit_resampled(spark, tables_dir)
    _stage_counts(run).write.parquet(f"{run.split.folder}/stage_counts")
    counts = metrics.with_threshold_metrics(metrics.confusion_counts(
        run.scores, model="model", prediction=F.col("prediction").cast("int")))
    auc = metrics.roc_auc(run.scores, model="model")
    return counts.join(auc, on="model").select(
        F.col("rows").alias("test_rows"), "tp", "fp", "fn", "tn", "accuracy",
        "weighted_f1", "auc")


def tree_oversampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row scores of the tree fitted on the resampled training side."""
    run = fit_resampled(spark, tables_dir, job="tree_oversampled")
    return run.scores.select("txn_id", LABEL, "prediction", "fraud_probability")


BOOSTER_PRESETS = {
    "boosted_balanced": boosting.boosted_balanced,
    "boosted_subsampled": boosting.boosted_subsampled,
}


def _fit_boosters(spark: SparkSession, tables_dir: str, names: list[str], job: str) -> str:
    """Fit the named presets on one undersampled, stratified split; each
    preset's test scores are written to ``<folder>/scores_<name>``."""
    folder = run_folder(spark, job)
    prep = preparation.prepare(payments(spark, tables_dir), folder)
    under = sampling.undersample(prep.table, BOOSTER_FRACTION, key_cols=[KEY])
    under.write.parquet(f"{folder}/undersampled")
    under = spark.read.parquet(f"{folder}/undersampled")
    tagged = sampling.stratified_split(under, TEST_FRACTION, key_cols=[KEY])
    tagged.write.parquet(f"{folder}/split")
    tagged = spark.read.parquet(f"{folder}/split")
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    counts = sampling.label_counts(train)
    sampling.require_two_classes(counts)
    normal, fraud = counts[0], counts[1]
    weighted = {
        "boosted_balanced": sampling.balanced_weights(train, counts),
        "boosted_subsampled": sampling.ratio_weights(train, normal / fraud),
    }
    for name in names:
        model = boosting.fit(weighted[name], BOOSTER_PRESETS[name]())
        boosting.scores(model, test, name, 0.5).write.parquet(f"{folder}/scores_{name}")
    return folder


def fit_boosters(spark: SparkSession, tables_dir: str, names: list[str],
                 job: str = "train_undersampled_boosters") -> tuple[str, DataFrame]:
    """Fit the named boosted presets. Returns the run's folder and the test
    scores of all of them."""
    folder = _fit_boosters(spark, tables_dir, names, job)
    scored = [spark.read.parquet(f"{folder}/scores_{name}") for name in names]
    return folder, reduce(DataFrame.unionByName, scored)


def train_undersampled_boosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole undersampled-boosting job: per-class metrics and AUC per preset.

    Each preset's precision-recall curve is written beside the run's tables.
    """
    folder, scored = fit_boosters(spark, tables_dir, list(BOOSTER_PRESETS))
    metrics.precision_recall_curve(scored, model="model").write.parquet(f"{folder}/pr_curve")
    m = metrics.with_threshold_metrics(metrics.confusion_counts(
        scored, model="model", prediction=F.col("prediction").cast("int")))
    report = metrics.classification_report(m, model="model").where(F.col("label") != "accuracy")
    auc = metrics.roc_auc(scored, model="model")
    return report.join(auc, on="model", how="left").select(
        "model", F.col("label").alias("class"), "precision", "recall", "f1", "support", "auc")


def _booster_scores(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    _, scored = fit_boosters(spark, tables_dir, [name], job=name)
    return scored.select("txn_id", LABEL, "prediction", "fraud_probability")


def boosted_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced-weight boosted trees on the undersampled split; test-row scores."""
    return _booster_scores(spark, tables_dir, "boosted_balanced")


def boosted_subsampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row- and feature-subsampled boosted trees; test-row scores."""
    return _booster_scores(spark, tables_dir, "boosted_subsampled")
