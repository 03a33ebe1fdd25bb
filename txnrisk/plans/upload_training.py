"""Training on uploaded payment files, each upload on its own.

Every upload that passes the checks gets the catalog's three models. Small
uploads are fitted whole in one task each, many at a time; those with more lines
than a task should hold are fitted by MLlib one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import KEY, LABEL, MONEY_COLUMNS, TYPE, keyed_uniform
from txnrisk.operators import small_models
from txnrisk.operators.sampling import SEED, OneClassError, round_half_up
from txnrisk.plans.catalog import CATALOG, TEST_FRACTION, fit_rows
from txnrisk.plans.staging import stage
from txnrisk.plans.training import held_out_metrics
from txnrisk.session import run_folder
from txnrisk.sources import uploads
from txnrisk.sources.tables import csv_uploads

UPLOAD = "upload_id"
LARGE_ROWS = 100_000
MOST_TASKS = 20_000
METRICS = ["accuracy", "precision", "recall", "f1", "auc"]
FITTED = (f"{UPLOAD} long, model string, test_rows long, test_fraud long, "
          + ", ".join(f"{m} double" for m in METRICS))


def train_from_upload(spark: SparkSession, tables_dir: str, large_rows: int = LARGE_ROWS) -> DataFrame:
    """Check all training uploads, fit three models on each good one and rank them.

    Refused uploads are reported in the run's folder (``refused``), and the
    models are kept there (``small`` and ``large``) with their feature steps.
    """
    folder = run_folder(spark, "train_from_upload")
    raw = csv_uploads(spark, tables_dir).where(F.col("purpose") == "train")
    return train_uploads(spark, raw, folder, large_rows)


def train_uploads(spark: SparkSession, raw: DataFrame, folder: str,
                  large_rows: int = LARGE_ROWS) -> DataFrame:
    """As :func:`train_from_upload` for any table of training uploads and any new folder."""
    checked_uploads(raw).write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    checked.where("fault IS NOT NULL").write.parquet(f"{folder}/refused")
    good = checked.where("fault IS NULL")
    is_small = F.col("labelled_rows") <= large_rows
    lines = stage(spark, uploads.training_lines(raw).withColumnRenamed("line_no", KEY)
                  .join(good.select(UPLOAD, is_small.alias("small")), UPLOAD), "train_from_upload", "lines")
    small = fit_small(lines.where("small").drop("small"), good.where(is_small).count())
    small.write.parquet(f"{folder}/small")
    fitted = spark.read.parquet(f"{folder}/small").drop("steps", "parameters")
    # Their number is bounded by the lines of all uploads over large_rows.
    for row in good.where(~is_small).select(UPLOAD).collect():
        own = lines.where(F.col(UPLOAD) == row[UPLOAD]).drop(UPLOAD, "small")
        fitted = fitted.union(fit_large(spark, own, row[UPLOAD], f"{folder}/large/{row[UPLOAD]}"))
    order = Window.partitionBy(UPLOAD).orderBy(F.desc_nulls_last("auc"), F.desc("f1"), "model")
    return fitted.withColumn("rank", F.row_number().over(order))


def checked_uploads(raw: DataFrame) -> DataFrame:
    """Per upload: the missing columns, its labelled rows, and the fault that
    keeps it from being trained on, null if there is none."""
    missing = uploads.required_missing(raw).select(UPLOAD, "missing")
    labels = F.col("distinct_labels")
    fault = (F.when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
             .when(F.col("can_train"), None)
             .when(labels == 0, "no usable label").when(labels == 1, "only one class")
             .otherwise("labels other than 0 and 1"))
    return missing.join(uploads.label_checks(raw), UPLOAD).select(
        UPLOAD, "missing", "labelled_rows", fault.alias("fault"))


def fit_small(lines: DataFrame, number: int) -> DataFrame:
    """Fit every upload whole in one task: three rows each, with metrics,
    feature steps and parameters. ``number`` is that of the uploads."""
    drawn = lines.withColumn("draw", keyed_uniform("split", SEED, [KEY]))
    # A fixed number of partitions, or small uploads would be put into one task.
    return (drawn.repartition(max(1, min(number, MOST_TASKS)), UPLOAD).groupBy(UPLOAD)
            .applyInPandas(_fit_upload, f"{FITTED}, steps binary, parameters binary"))


def _fit_upload(lines: pd.DataFrame) -> pd.DataFrame:
    lines = lines.sort_values(["draw", KEY], ignore_index=True)
    is_test = first_of_classes(lines[LABEL].to_numpy())
    train, test = lines[~is_test].sort_values(KEY), lines[is_test]
    y, actual = train[LABEL].to_numpy(), test[LABEL].to_numpy()
    rows = []
    for name in CATALOG:
        row = {UPLOAD: lines[UPLOAD].iloc[0], "model": name, "test_rows": len(test),
               "test_fraud": int(actual.sum())}
        if 0 < y.sum() < len(y):
            steps = small_models.fit_steps(train)
            model = small_models.FITS[name](small_models.inputs(steps, train), y)
            p = small_models.probabilities(model, small_models.inputs(steps, test))
            row |= measured(actual, p) | {"steps": small_models.packed(steps),
                                          "parameters": small_models.packed(model)}
        rows.append(row)
    return pd.DataFrame(rows, columns=[UPLOAD, "model", "test_rows", "test_fraud", *METRICS, "steps",
                                       "parameters"])


def first_of_classes(labels: np.ndarray) -> np.ndarray:
    """Mark the test rows among rows in the order of their draws: a fifth of each
    class, or of all rows if a class has a single one."""
    counts = np.bincount(labels)
    if min(counts[counts > 0]) < 2:
        return np.arange(len(labels)) < math.ceil(TEST_FRACTION * len(labels) - 1e-9)
    place = pd.Series(labels).groupby(labels).cumcount().to_numpy()
    return place < np.array([round_half_up(TEST_FRACTION * n) for n in counts])[labels]


def measured(actual: np.ndarray, p: np.ndarray) -> dict[str, float | None]:
    """Accuracy, fraud precision, recall and F1 at a half, and the exact AUC."""
    told, fraud = p > 0.5, int(actual.sum())
    hits = int((told & (actual == 1)).sum())
    normal = len(actual) - fraud
    above = pd.Series(p).rank()[actual == 1].sum() - fraud * (fraud + 1) / 2
    return {"accuracy": float((told == actual).mean()) if len(actual) else None,
            "precision": hits / max(int(told.sum()), 1), "recall": hits / max(fraud, 1),
            "f1": 2 * hits / max(int(told.sum()) + fraud, 1),
            "auc": above / (fraud * normal) if fraud and normal else None}


def fit_large(spark: SparkSession, lines: DataFrame, upload: int, folder: str) -> DataFrame:
    """Fit one upload with MLlib and save its units; the same rows as for a small one."""
    try:
        run = fit_rows(spark, lines, folder)
    except OneClassError:
        test = spark.read.parquet(f"{folder}/split").where("split = 'test'")
        nothing = [F.lit(None).cast("double").alias(m) for m in METRICS]
        return (test.agg(F.count("*").alias("test_rows"), F.sum(LABEL).alias("test_fraud"))
                .select(F.lit(upload).alias(UPLOAD), F.explode(F.array(*map(F.lit, CATALOG))).alias("model"),
                        "test_rows", F.coalesce("test_fraud", F.lit(0)), *nothing))
    for name, unit in run.units.items():
        unit.write().save(f"{folder}/{name.lower().replace(' ', '_')}")
    return held_out_metrics(run.scores).select(
        F.lit(upload).alias(UPLOAD), "model", "test_rows", "test_fraud", *METRICS)


def score_with_upload(fits: DataFrame, upload: int, model: str, payments: DataFrame) -> DataFrame:
    """Add ``fraud_prediction`` and ``fraud_probability`` of a small upload's model to new payments.

    ``fits`` is the table that training left in ``small``. The payments need a type
    and the five money columns; their other columns are kept.
    """
    row = fits.where((F.col(UPLOAD) == upload) & (F.col("model") == model)).first()
    if row is None or row["parameters"] is None:
        raise ValueError(f"upload {upload} has no fitted model {model}")
    steps, fitted = bytes(row["steps"]), bytes(row["parameters"])

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        known, parameters = small_models.unpacked(steps), small_models.unpacked(fitted)
        for batch in batches:
            yield pd.Series(small_models.probabilities(parameters, small_models.inputs(known, batch)))

    scored = payments.withColumn("fraud_probability", probability(F.struct(TYPE, *MONEY_COLUMNS)))
    return scored.withColumn("fraud_prediction", (F.col("fraud_probability") > 0.5).cast("int"))
