"""Model catalog, scoring of new payments and the fitted scoring units.

The catalog trains three models on preprocessed features (median-filled and
standardised numbers, mode-filled and one-hot type): a balanced-weight
logistic regression with an L2 penalty, a balanced-weight forest of 160
trees, and unweighted boosted trees. They share one stratified split and are
ranked by held-out AUC, then fraud F1; the top model scores new requests.

Every fitted statistic is frozen into the scoring unit, so a request scores
the same alone as in any batch, and units are saved with MLlib's writer.
"""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import (FEATURE_COLUMNS, LABEL, MONEY_COLUMNS, REQUIRED_COLUMNS,
                                       is_number, keyed_uniform)
from txnrisk.operators import boosting, cleaning, features, metrics, models, profile, sampling
from txnrisk.plans import registry
from txnrisk.plans.staging import stage
from txnrisk.session import compile_wide_rows, run_folder
from txnrisk.sources import csv_sink
from txnrisk.sources.tables import payment_requests, payments, table_path

KEY = "txn_id"
REQUEST_KEY = "request_id"
TEST_FRACTION = 0.2
# The sums of the catalog's learners are exact however many tasks share the rows.
PARTITION_ROWS = 125_000
CATALOG = ("Logistic Regression", "Random Forest", "Gradient Boosting")


def labelled_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct payments with a label: the catalog's training rows, with their
    id, label and the named columns. Payments with the same id are copies."""
    return df.where(F.col(LABEL).isNotNull()).select(KEY, LABEL, *columns).dropDuplicates()


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request id; retries are exact copies."""
    return df.dropDuplicates([REQUEST_KEY])


def refuse_incomplete(spark: SparkSession, tables_dir: str, table: str, *more: str) -> None:
    """Stop before a job reads a table whose stored files lack a model input.

    The readers declare a schema, under which an absent column would silently
    become nulls, so the files' own schema is compared.
    """
    stored = spark.read.parquet(table_path(tables_dir, table)).schema
    lacking = {*REQUIRED_COLUMNS, *more}.difference(stored.fieldNames())
    if lacking:
        raise ValueError(f"table {table} has no column {', '.join(sorted(lacking))}")


def _estimator(name: str, bins: Callable[[], boosting.Binned]):
    if name == "Logistic Regression":
        return models.logistic_balanced()
    if name == "Random Forest":
        return models.forest_balanced(bins)
    if name == "Gradient Boosting":
        return boosting.BoostedTrees(boosting.boosted_default(), bins=bins)
    raise ValueError(f"unknown catalog model: {name}")


@dataclass
class CatalogRun:
    folder: str
    units: dict[str, PipelineModel]
    scores: DataFrame
    comparison: DataFrame


def fit_catalog(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = CATALOG,
                job: str = "train_and_compare") -> CatalogRun:
    """Split labelled payments once (stratified), fit preprocessing and each
    named model on the training side, and score the test side."""
    folder = run_folder(spark, job)
    refuse_incomplete(spark, tables_dir, "payments", LABEL)
    raw = payments(spark, tables_dir)
    labelled_rows(raw, REQUIRED_COLUMNS).write.parquet(f"{folder}/labelled")
    return fit_rows(spark, spark.read.parquet(f"{folder}/labelled"), folder, names)


def fit_rows(spark: SparkSession, rows: DataFrame, folder: str,
             names: tuple[str, ...] = CATALOG) -> CatalogRun:
    """As :func:`fit_catalog` for written rows with an id, a label and the model inputs."""
    compile_wide_rows(rows.sparkSession)
    sampling.stratified_split(rows, TEST_FRACTION, key_cols=[KEY]).write.parquet(
        f"{folder}/split")
    tagged = spark.read.parquet(f"{folder}/split")
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")

    counts = sampling.label_counts(train)
    sampling.require_two_classes(counts)
    prep = Pipeline(stages=features.preprocess_stages()).fit(train)
    train_v = prep.transform(sampling.balanced_weights(train, counts))
    test_v = prep.transform(test)
    units, scored = {}, None
    inputs = train_v.select(KEY, LABEL, "classWeight", "features")
    with models.in_fixed_order(inputs, KEY, sum(counts.values()), PARTITION_ROWS) as data:
        # Both kinds of trees are grown on the same bins; the first to ask has them made.
        bins, making = functools.cache(lambda: boosting.binned_features(data)), threading.Lock()

        def shared_bins() -> boosting.Binned:
            with making:
                return bins()

        learners = [_estimator(name, shared_bins) for name in names]
        fits = dict(zip(names, models.together(
            rows.sparkSession, (functools.partial(e.fit, data) for e in learners))))
    for name, fitted in fits.items():
        units[name] = PipelineModel(stages=list(prep.stages) + [fitted])
        s = models.scores(fitted, test_v, name, 0.5)
        scored = s if scored is None else scored.unionByName(s)
    scored.write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    return CatalogRun(folder, units, scored, compare(scored))


# Bump when the catalog's presets or preprocessing change, so saved catalogs
# fitted by older code are not reused.
CATALOG_VERSION = "catalog-3"


def _unit_folder(run_folder: str, name: str) -> str:
    return f"{run_folder}/units/{name.lower().replace(' ', '_')}"


def train_catalog(spark: SparkSession, tables_dir: str) -> CatalogRun:
    """Fit the catalog anew and save it where scoring jobs find it."""
    run = fit_catalog(spark, tables_dir)
    models.together(spark, (functools.partial(unit.write().save, _unit_folder(run.folder, name))
                            for name, unit in run.units.items()))
    registry.record(spark, CATALOG_VERSION, table_path(tables_dir, "payments"), run.folder)
    return run


def fitted_catalog(spark: SparkSession, tables_dir: str) -> CatalogRun:
    """The catalog for scoring jobs: a saved one if this payment table has one,
    else trained now.

    Saved catalogs are found through the registry (keyed by the payment files
    and the catalog version); any registered fit is equivalent, since fits
    are deterministic.
    """
    table = table_path(tables_dir, "payments")
    folder = registry.lookup(spark, CATALOG_VERSION, table)
    if folder is not None:
        units = {name: PipelineModel.load(_unit_folder(folder, name)) for name in CATALOG}
        scored = spark.read.parquet(f"{folder}/scores")
        return CatalogRun(folder, units, scored, compare(scored))
    return train_catalog(spark, tables_dir)


def compare(scored: DataFrame) -> DataFrame:
    """Model, Accuracy, Precision, Recall, F1 Score (fraud class), AUC and
    rank (AUC then F1, both descending)."""
    cmp = metrics.model_comparison(scored.withColumnRenamed("model", "model_name"))
    w = Window.orderBy(F.desc_nulls_last("auc"), F.desc("f1"), F.asc("model_name"))
    return cmp.select(F.col("model_name").alias("Model"), F.col("accuracy").alias("Accuracy"),
                      F.col("precision").alias("Precision"), F.col("recall").alias("Recall"),
                      F.col("f1").alias("F1 Score"), F.col("auc").alias("AUC"),
                      F.row_number().over(w).alias("rank"))


def top_model(run: CatalogRun, choose: str | None = None) -> tuple[str, PipelineModel]:
    """The chosen catalog model, by default the top-ranked one."""
    if choose is None:
        choose = run.comparison.where(F.col("rank") == 1).first()["Model"]
    return choose, run.units[choose]


def train_and_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the catalog on one split and rank the models by held-out metrics."""
    return train_catalog(spark, tables_dir).comparison


def _catalog_scores(spark: SparkSession, tables_dir: str, name: str, job: str) -> DataFrame:
    run = fit_catalog(spark, tables_dir, (name,), job=job)
    return run.scores.select("txn_id", LABEL, "prediction", "fraud_probability")


def logistic_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced-weight, L2-penalised logistic model on preprocessed features."""
    return _catalog_scores(spark, tables_dir, "Logistic Regression", "logistic_balanced")


def forest_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced-weight forest of 160 depth-12 trees on preprocessed features."""
    return _catalog_scores(spark, tables_dir, "Random Forest", "forest_balanced")


def boosted_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted boosted trees (100 rounds, step 0.1, depth 3); test-row scores."""
    return _catalog_scores(spark, tables_dir, "Gradient Boosting", "boosted_default")


def score_with(unit: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Input rows with every column unchanged plus fraud_prediction (0/1) and
    fraud_probability. Working columns are dropped again."""
    p = models.fraud_probability()
    return unit.transform(df).select(
        *[F.col(c) for c in df.columns],
        F.when(p > F.lit(threshold), 1).otherwise(0).alias("fraud_prediction"),
        p.alias("fraud_probability"))


def score_batch(spark: SparkSession, tables_dir: str, choose: str | None = None) -> DataFrame:
    """Every scoring request, unchanged, with the scores of the chosen catalog
    model, by default the top one."""
    refuse_incomplete(spark, tables_dir, "payment_requests")
    requests = payment_requests(spark, tables_dir)
    _, unit = top_model(fitted_catalog(spark, tables_dir), choose)
    return score_with(unit, requests)


RECORD_COLUMNS = ["type"] + MONEY_COLUMNS


def score_requests(unit: PipelineModel, requests: DataFrame) -> DataFrame:
    """One score per distinct request, from its type and five money values."""
    records = distinct_requests(requests).select(REQUEST_KEY, *RECORD_COLUMNS)
    return score_with(unit, records).select(REQUEST_KEY, "fraud_prediction",
                                            "fraud_probability")


def score_records(spark: SparkSession, tables_dir: str, choose: str | None = None) -> DataFrame:
    """Score each distinct request's record with the chosen catalog model, by
    default the top one."""
    _, unit = top_model(fitted_catalog(spark, tables_dir), choose)
    return score_requests(unit, payment_requests(spark, tables_dir))


def compare_request_scores(spark: SparkSession, tables_dir: str,
                           names: Sequence[str] = CATALOG) -> DataFrame:
    """Score each distinct request with every named catalog model, one row for each."""
    unknown = sorted(set(names) - set(CATALOG))
    if unknown:
        raise ValueError(f"the catalog has no model {', '.join(unknown)}; it has {', '.join(CATALOG)}")
    run = fitted_catalog(spark, tables_dir)
    records = stage(spark, _distinct_requests(spark, tables_dir).select(REQUEST_KEY, *RECORD_COLUMNS),
                    "compare_request_scores", "records")
    scored = [score_with(run.units[name], records).select(
        REQUEST_KEY, F.lit(name).alias("model"), "fraud_prediction", "fraud_probability")
        for name in dict.fromkeys(names)]
    return functools.reduce(DataFrame.union, scored)


def train_rank_score(spark: SparkSession, tables_dir: str,
                     choose: str | None = None) -> DataFrame:
    """Train and rank the catalog, save the chosen model, score every request
    and write the scored requests as CSV; returns one row per request."""
    refuse_incomplete(spark, tables_dir, "payment_requests")
    requests = payment_requests(spark, tables_dir)
    run = train_catalog(spark, tables_dir)
    name, unit = top_model(run, choose)
    folder = run_folder(spark, "train_rank_score")
    unit.write().save(f"{folder}/chosen_model")
    scored = score_with(unit, requests)
    csv_sink.write_csv(scored, f"{folder}/scored_requests")
    return (score_requests(unit, requests)
            .select(REQUEST_KEY, F.lit(name).alias("model"), "fraud_prediction",
                    "fraud_probability"))


def prepared_for_unit(raw: DataFrame) -> DataFrame:
    """Cleaned payments without account names, before any derived column."""
    return cleaning.drop_identifiers(cleaning.clean_payments(raw))


def fit_logistic_unit(spark: SparkSession, tables_dir: str, folder: str) -> PipelineModel:
    """Feature steps of the preparation job and the weighted logistic model,
    fitted together as one unit on all prepared rows."""
    rows = prepared_for_unit(payments(spark, tables_dir))
    rows.write.parquet(f"{folder}/prepared")
    rows = spark.read.parquet(f"{folder}/prepared")
    normal, fraud = profile.class_counts(rows)
    weighted = sampling.ratio_weights(rows, normal / fraud if fraud else None)
    pipeline = Pipeline(stages=features.numeric_feature_stages() + [
        features.type_indexer(handle_invalid="keep"),
        features.feature_assembler(),
        models.logistic_weighted(),
    ])
    return models.fit_in_fixed_order(pipeline, weighted, KEY, normal + fraud)


def complete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests whose five money values are all numbers."""
    req = distinct_requests(payment_requests(spark, tables_dir))
    cond = F.lit(True)
    for c in MONEY_COLUMNS:
        cond = cond & is_number(c)
    return req.where(cond)


def fit_scoring_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and keep the unit, then score complete requests with it."""
    folder = run_folder(spark, "fit_scoring_unit")
    unit = fit_logistic_unit(spark, tables_dir, folder)
    unit.write().overwrite().save(f"{folder}/unit")
    p = models.fraud_probability()
    return unit.transform(complete_requests(spark, tables_dir)).select(
        REQUEST_KEY, F.when(p > F.lit(0.3), 1.0).otherwise(0.0).alias("prediction"),
        p.alias("fraud_probability"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the logistic unit twice to one path (the second replaces the
    first), load it, and score requests with both copies."""
    folder = run_folder(spark, "model_roundtrip")
    unit = fit_logistic_unit(spark, tables_dir, folder)
    path = f"{folder}/unit"
    unit.write().overwrite().save(path)
    unit.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    req = complete_requests(spark, tables_dir)
    p = models.fraud_probability()
    saved = unit.transform(req).select(REQUEST_KEY, p.alias("probability_saved"))
    back = loaded.transform(req).select(REQUEST_KEY, p.alias("probability_loaded"))
    return saved.join(back, on=REQUEST_KEY)


def _training_rows(spark: SparkSession, tables_dir: str, job: str, columns: list[str]
                   ) -> DataFrame:
    """Training rows for a preprocessing step that reads them more than once."""
    return stage(spark, labelled_rows(payments(spark, tables_dir), columns), job, "labelled")


def _distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_requests(payment_requests(spark, tables_dir))


def _impute(spark: SparkSession, tables_dir: str, approximate: bool) -> DataFrame:
    train = _training_rows(spark, tables_dir, "impute_median", MONEY_COLUMNS)
    filled = [f"{c}_filled" for c in FEATURE_COLUMNS]
    unit = Pipeline(stages=features.numeric_feature_stages() + [
        features.MedianImputer(FEATURE_COLUMNS, filled, approximate=approximate)]).fit(train)
    return unit.transform(_distinct_requests(spark, tables_dir)).select(
        REQUEST_KEY, *[F.col(f).alias(c) for c, f in zip(FEATURE_COLUMNS, filled)])


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests' nine features with gaps filled by exact training medians."""
    return _impute(spark, tables_dir, approximate=False)


def approx_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As impute_median with approximate medians, for very large training sets."""
    return _impute(spark, tables_dir, approximate=True)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests' type with a missing value filled by the training mode."""
    mode = features.type_mode(labelled_rows(payments(spark, tables_dir), ["type"]))
    return _distinct_requests(spark, tables_dir).select(REQUEST_KEY, F.coalesce(F.col("type"), F.lit(mode)).alias("type"))


def type_one_hot_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests' type in one slot per training type; unseen or null is zeros."""
    cats = features.type_categories(
        payments(spark, tables_dir).where(F.col(LABEL).isNotNull()))
    return _distinct_requests(spark, tables_dir).select(REQUEST_KEY, features.lenient_one_hot(cats).alias("type_onehot"))


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests turned into model inputs by preprocessing fitted on payments."""
    train = _training_rows(spark, tables_dir, "preprocess", REQUIRED_COLUMNS)
    unit = Pipeline(stages=features.preprocess_stages()).fit(train)
    return unit.transform(_distinct_requests(spark, tables_dir)).select(
        REQUEST_KEY, features.vector_column_to_array("features").alias("features"))


_TRAINING_FEATURES_CTE = """
train AS (SELECT DISTINCT * FROM payments WHERE isFraud IS NOT NULL),
req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn
                       FROM payment_requests) WHERE rn = 1),
mean_ AS (SELECT avg(amount) FILTER (WHERE NOT isnan(amount)) AS m FROM train),
tf AS (
  SELECT amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
         oldbalanceOrg - newbalanceOrig AS balanceOrig_diff,
         newbalanceDest - oldbalanceDest AS balanceDest_diff,
         CAST(CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS DOUBLE) AS is_zero_balance,
         CAST(CASE WHEN NOT isnan(amount) AND amount > (SELECT m FROM mean_) THEN 1 ELSE 0 END
              AS DOUBLE) AS is_large_amount
  FROM train
),
rf AS (
  SELECT request_id, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
         oldbalanceOrg - newbalanceOrig AS balanceOrig_diff,
         newbalanceDest - oldbalanceDest AS balanceDest_diff,
         CAST(CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS DOUBLE) AS is_zero_balance,
         CAST(CASE WHEN NOT isnan(amount) AND amount > (SELECT m FROM mean_) THEN 1 ELSE 0 END
              AS DOUBLE) AS is_large_amount
  FROM req
),
med AS (SELECT """ + ", ".join(
    f"median({c}) FILTER (WHERE NOT isnan({c})) AS {c}" for c in FEATURE_COLUMNS) + " FROM tf)"

IMPUTE_MEDIAN_SQL = "WITH" + _TRAINING_FEATURES_CTE + "\nSELECT request_id, " + ", ".join(
    f"coalesce(CASE WHEN isnan(rf.{c}) THEN NULL ELSE rf.{c} END, med.{c}) AS {c}"
    for c in FEATURE_COLUMNS) + "\nFROM rf, med\n"

IMPUTE_MODE_SQL = """
WITH train AS (SELECT DISTINCT * FROM payments WHERE isFraud IS NOT NULL),
mode_ AS (SELECT type FROM train WHERE type IS NOT NULL GROUP BY type
          ORDER BY count(*) DESC, type LIMIT 1)
SELECT DISTINCT request_id, coalesce(type, (SELECT type FROM mode_)) AS type
FROM payment_requests
"""

TYPE_ONE_HOT_LENIENT_SQL = """
WITH cats AS (
  SELECT list(type ORDER BY type) AS c
  FROM (SELECT DISTINCT type FROM payments WHERE isFraud IS NOT NULL AND type IS NOT NULL)
)
SELECT DISTINCT request_id,
       list_transform(c, lambda x: CASE WHEN x = type THEN 1.0 ELSE 0.0 END) AS type_onehot
FROM payment_requests, cats
"""


def hyperparameter_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold cross-validation of tree depth and minimum leaf size for the
    weighted decision tree on prepared payments; returns one row per setting
    with its mean AUC, best first, and keeps the best model.

    Folds come from a keyed hash of the payment id, so they do not depend on
    partitioning.
    """
    from txnrisk.plans import training
    split = training.prepared_split(payments(spark, tables_dir), "hyperparameter_search")
    normal, fraud = profile.class_counts(split.train)
    data = training.assembled(sampling.ratio_weights(split.train, normal / fraud if fraud else None))
    data = models.fixed_order(
        data.withColumn("fold", F.floor(keyed_uniform("fold", 42, [KEY]) * 3).cast("int")),
        KEY, models.training_partitions(normal + fraud)).persist()
    tree = models.tree_weighted()
    grid = (ParamGridBuilder().addGrid(tree.maxDepth, [5, 10])
            .addGrid(tree.minInstancesPerNode, [1, 20]).build())
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="probability",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol="fold", seed=42, parallelism=2)
    fitted = cv.fit(data)
    fitted.bestModel.write().overwrite().save(f"{split.folder}/best_model")
    rows = [(int(pm[tree.maxDepth]), int(pm[tree.minInstancesPerNode]), float(auc))
            for pm, auc in zip(grid, fitted.avgMetrics)]
    data.unpersist()
    out = spark.createDataFrame(rows, "max_depth int, min_instances_per_node int, mean_auc double")
    w = Window.orderBy(F.desc("mean_auc"), "max_depth", "min_instances_per_node")
    return out.withColumn("rank", F.row_number().over(w)).withColumn(
        "is_best", F.col("rank") == 1)




def score_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every data line of the accepted 'score' uploads with the top
    catalog model.

    Uploads whose header lacks a required column are refused: none of their
    lines is scored. Lines are coerced as in coerce_types (bad numbers become
    missing and are imputed), so every line of an accepted upload gets a
    score. All uploads are parsed and scored in one distributed pass.
    """
    from txnrisk.sources import uploads
    from txnrisk.sources.tables import csv_uploads
    raw = csv_uploads(spark, tables_dir).where(F.col("purpose") == "score")
    accepted = uploads.required_missing(raw).where(F.size("missing") == 0).select("upload_id")
    lines = uploads.coerce(raw.join(accepted, on="upload_id", how="left_semi"))
    name, unit = top_model(fitted_catalog(spark, tables_dir))
    return score_with(unit, lines).select(
        "upload_id", "line_no", F.lit(name).alias("model"), "fraud_prediction",
        "fraud_probability")
