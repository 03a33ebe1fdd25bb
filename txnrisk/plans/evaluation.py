"""Evaluation jobs over a table of held-out model scores.

The scores table has one row per model and held-out case: the true label and
the model's fraud probability. Repeated rows count once; rows without a 0/1
label or a score are left out. Predictions use a strict 0.5 cut-off unless a
job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import metrics
from txnrisk.plans.sql_parts import CLEANED_PAYMENTS_CTE, HOLDOUT_COUNTS_CTE
from txnrisk.sources.tables import holdout_scores

THRESHOLD = 0.5


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.evaluation_rows(holdout_scores(spark, tables_dir))


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scored_rows(spark, tables_dir)
    return metrics.with_threshold_metrics(
        metrics.confusion_counts(rows, prediction=metrics.predict(threshold=THRESHOLD)))


def apply_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Prediction 1 when the probability is strictly above the cut-off."""
    rows = holdout_scores(spark, tables_dir).dropDuplicates()
    return rows.select("model_name", "case_id", "isFraud", "fraud_probability",
                       metrics.predict(threshold=threshold).alias("prediction"))


APPLY_THRESHOLD_SQL = """
SELECT DISTINCT model_name, case_id, isFraud, fraud_probability,
       CASE WHEN fraud_probability IS NULL THEN NULL
            WHEN fraud_probability > 0.3 THEN 1 ELSE 0 END AS prediction
FROM holdout_scores
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four (actual, predicted) cells per model."""
    rows = scored_rows(spark, tables_dir)
    return metrics.confusion_matrix(metrics.confusion_counts(rows))


CONFUSION_MATRIX_SQL = "WITH" + HOLDOUT_COUNTS_CTE + """
SELECT model_name, 0 AS actual, 0 AS predicted, tn AS count FROM counts
UNION ALL SELECT model_name, 0, 1, fp FROM counts
UNION ALL SELECT model_name, 1, 0, fn FROM counts
UNION ALL SELECT model_name, 1, 1, tp FROM counts
"""


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir).select("model_name", "accuracy")


ACCURACY_SQL = "WITH" + HOLDOUT_COUNTS_CTE + """
SELECT model_name, (tp + tn) / rows AS accuracy FROM counts
"""

_PER_CLASS_SQL = HOLDOUT_COUNTS_CTE + """,
m AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM counts
),
f AS (
  SELECT *,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
  FROM m
)"""


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir).select("model_name", "weighted_f1")


WEIGHTED_F1_SQL = "WITH" + _PER_CLASS_SQL + """
SELECT model_name, ((tn + fp) * f1_0 + (tp + fn) * f1_1) / rows AS weighted_f1 FROM f
"""


def fraud_precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir).select("model_name", "precision", "recall", "f1")


FRAUD_PRECISION_RECALL_F1_SQL = "WITH" + _PER_CLASS_SQL + """
SELECT model_name, p1 AS precision, r1 AS recall, f1_1 AS f1 FROM f
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(_metrics(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = "WITH" + _PER_CLASS_SQL + """
SELECT model_name, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1_1, tp + fn FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, (tp + tn) / rows, rows FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows FROM f
UNION ALL SELECT model_name, 'weighted avg', ((tn + fp) * p0 + (tp + fn) * p1) / rows,
  ((tn + fp) * r0 + (tp + fn) * r1) / rows, ((tn + fp) * f1_0 + (tp + fn) * f1_1) / rows, rows FROM f
"""

_SCORE_RUNS_SQL = """
rows_ AS (
  SELECT DISTINCT model_name, case_id, isFraud, fraud_probability FROM holdout_scores
  WHERE isFraud IN (0, 1) AND fraud_probability IS NOT NULL
),
s AS (
  SELECT model_name, fraud_probability AS score,
         count(*) FILTER (WHERE isFraud = 1) AS pos, count(*) FILTER (WHERE isFraud = 0) AS neg
  FROM rows_ GROUP BY model_name, fraud_probability
),
c AS (
  SELECT *,
    coalesce(sum(pos) OVER (PARTITION BY model_name ORDER BY score
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pb,
    coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM s
),
t AS (SELECT model_name, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY model_name)"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC per model, ties counting half."""
    return metrics.roc_auc(scored_rows(spark, tables_dir))


ROC_AUC_SQL = "WITH" + _SCORE_RUNS_SQL + """
SELECT model_name,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (nb + 0.5 * neg)) AS DOUBLE)
                 / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM c GROUP BY model_name
"""


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned AUC per model, for very large score tables."""
    return metrics.approx_roc_auc(scored_rows(spark, tables_dir))


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point."""
    return metrics.precision_recall_curve(scored_rows(spark, tables_dir))


PRECISION_RECALL_CURVE_SQL = "WITH" + _SCORE_RUNS_SQL + """
SELECT model_name, score AS threshold,
       CAST(P - pb AS DOUBLE) / CAST((P - pb) + (N - nb) AS DOUBLE) AS precision,
       CASE WHEN P > 0 THEN CAST(P - pb AS DOUBLE) / CAST(P AS DOUBLE) END AS recall
FROM c JOIN t USING (model_name)
UNION ALL
SELECT model_name, NULL, 1.0, 0.0 FROM t
"""


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of held-out metrics per model."""
    return metrics.model_comparison(scored_rows(spark, tables_dir), threshold=THRESHOLD)


MODEL_COMPARISON_SQL = "WITH" + _PER_CLASS_SQL + """,
""" + _SCORE_RUNS_SQL.replace("\nrows_ AS (", "\nrows2_ AS (", 1).replace(
    "FROM rows_ GROUP", "FROM rows2_ GROUP") + """,
a AS (
  SELECT model_name,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN CAST(sum(pos * (nb + 0.5 * neg)) AS DOUBLE)
                   / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
  FROM c GROUP BY model_name
)
SELECT f.model_name, f.rows, (tp + tn) / rows AS accuracy, p1 AS precision, r1 AS recall,
       f1_1 AS f1, ((tn + fp) * f1_0 + (tp + fn) * f1_1) / rows AS weighted_f1, a.auc
FROM f LEFT JOIN a USING (model_name)
"""


def model_comparison_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison in long form, rounded for display."""
    return metrics.comparison_long(model_comparison(spark, tables_dir))


MODEL_COMPARISON_LONG_SQL = "WITH cmp AS (" + MODEL_COMPARISON_SQL + """),
long AS (
  SELECT model_name, 'Accuracy' AS metric, accuracy AS v FROM cmp
  UNION ALL SELECT model_name, 'Precision', precision FROM cmp
  UNION ALL SELECT model_name, 'Recall', recall FROM cmp
  UNION ALL SELECT model_name, 'F1 Score', f1 FROM cmp
  UNION ALL SELECT model_name, 'AUC', auc FROM cmp
)
SELECT model_name, metric, CAST(round(CAST(v AS DECIMAL(38, 18)), 3) AS DOUBLE) AS value,
       CASE WHEN v IS NULL THEN '' ELSE printf('%.3f', round(CAST(v AS DECIMAL(38, 18)), 3)) END
         AS shown
FROM long
"""


def rank_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by AUC then fraud F1; rank 1 is the default model."""
    return metrics.rank_models(model_comparison(spark, tables_dir))


RANK_MODELS_SQL = "WITH cmp AS (" + MODEL_COMPARISON_SQL + """)
SELECT model_name, auc, f1,
       CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, f1 DESC, model_name) AS INTEGER)
         AS rank,
       row_number() OVER (ORDER BY auc DESC NULLS LAST, f1 DESC, model_name) = 1 AS is_default
FROM cmp
"""


def rank_models_by_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by fraud recall, then AUC."""
    return metrics.rank_models_by_recall(model_comparison(spark, tables_dir))


RANK_MODELS_BY_RECALL_SQL = "WITH cmp AS (" + MODEL_COMPARISON_SQL + """)
SELECT model_name, recall, auc,
       CAST(row_number() OVER (ORDER BY recall DESC, auc DESC NULLS LAST, model_name)
            AS INTEGER) AS rank
FROM cmp
"""



def legacy_flag_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the legacy rule flag (isFlaggedFraud) finds fraud in the
    cleaned log: confusion counts, accuracy, fraud precision, recall and F1,
    the baseline any trained model should beat."""
    from pyspark.sql import functions as F

    from txnrisk.operators import cleaning
    from txnrisk.sources.tables import payments
    rows = cleaning.clean_payments(payments(spark, tables_dir)).where(F.col("isFraud").isin(0, 1))
    counts = metrics.confusion_counts(rows.withColumn("model_name", F.lit("legacy flag")),
                                      prediction=F.col("isFlaggedFraud"))
    return metrics.with_threshold_metrics(counts).select(
        "model_name", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


LEGACY_FLAG_METRICS_SQL = "WITH" + CLEANED_PAYMENTS_CTE + """,
c AS (
  SELECT CAST(count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 0) AS BIGINT) AS tn
  FROM cleaned WHERE isFraud IN (0, 1)
),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r
  FROM c
)
SELECT 'legacy flag' AS model_name, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END
         AS accuracy,
       p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1
FROM m
"""
