"""Evaluation of scored rows: confusion counts, threshold metrics, exact and
binned ROC AUC, precision-recall curves, reports and model rankings.

Input is any table with a model name, a 0/1 label and a fraud probability.
Threshold metrics all derive from one confusion-count aggregation per model.
Exact AUC and the curve first group equal scores (combined map-side), then
take running sums with the bucketed prefix-sum helper, so no task sorts a
whole model's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import LABEL, ratio_or_zero
from txnrisk.functions.ranks import cumulative_below
from txnrisk.session import run_folder

MODEL = "model_name"
SCORE = "fraud_probability"


def evaluation_rows(df: DataFrame, model: str = MODEL, label: str = LABEL,
                    score: str = SCORE) -> DataFrame:
    """Distinct scored rows with a 0/1 label and a score."""
    return (df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
            .dropDuplicates())


def predict(score: str = SCORE, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold, 0 when not, null when
    the score is null."""
    s = F.col(score)
    return F.when(s.isNull(), F.lit(None).cast("int")).when(s > F.lit(threshold), 1).otherwise(0)


def confusion_counts(df: DataFrame, model: str = MODEL, label: str = LABEL,
                     prediction: Column | None = None) -> DataFrame:
    """One row per model: tp, fp, fn, tn and rows."""
    pred = prediction if prediction is not None else predict()
    y = F.col(label)
    return df.groupBy(model).agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"))


def confusion_matrix(counts: DataFrame, model: str = MODEL) -> DataFrame:
    """Always four cells per model."""
    return counts.selectExpr(
        model, "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, count)")


def _f1(p: Column, r: Column) -> Column:
    return ratio_or_zero(2 * p * r, p + r)


def with_threshold_metrics(counts: DataFrame) -> DataFrame:
    """Adds accuracy, fraud precision/recall/f1, per-class metrics and
    weighted f1 to confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    out = counts.withColumns({
        "accuracy": ratio_or_zero(tp + tn, F.col("rows")),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "precision_0": ratio_or_zero(tn, tn + fn),
        "recall_0": ratio_or_zero(tn, tn + fp),
        "support_0": tn + fp,
        "support_1": tp + fn,
    })
    out = out.withColumns({
        "f1": _f1(F.col("precision"), F.col("recall")),
        "f1_0": _f1(F.col("precision_0"), F.col("recall_0")),
    })
    return out.withColumn(
        "weighted_f1",
        ratio_or_zero(F.col("support_0") * F.col("f1_0") + F.col("support_1") * F.col("f1"),
                      F.col("rows")))


def score_table(df: DataFrame, model: str = MODEL, label: str = LABEL,
                score: str = SCORE) -> DataFrame:
    """One row per model and distinct score: fraud (pos) and normal (neg) rows.
    It is written, since running sums read it several times."""
    scores = df.groupBy(model, score).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                          F.count_if(F.col(label) == 0).alias("neg"))
    path = f"{run_folder(df.sparkSession, 'metrics')}/scores"
    scores.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _score_totals(scores: DataFrame, model: str):
    """Per model: fraud and normal rows and distinct scores (a small table)."""
    return scores.groupBy(model).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.count(F.lit(1)).alias("D")).collect()


def roc_auc(df: DataFrame, model: str = MODEL, label: str = LABEL,
            score: str = SCORE) -> DataFrame:
    """Exact AUC per model: share of (fraud, normal) pairs ordered correctly,
    ties counting half; null without both classes."""
    return _auc(score_table(df, model, label, score), model, score)


def _auc(scores: DataFrame, model: str, score: str) -> DataFrame:
    totals = _score_totals(scores, model)
    cum = cumulative_below(scores, [model], score, ["neg"], len(totals),
                           sum(r["D"] for r in totals))
    auc = cum.groupBy(model).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_s"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return auc.select(model, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                    F.col("_s") / (F.col("_p").cast("double") * F.col("_n")))
                      .alias("auc"))


def approx_roc_auc(df: DataFrame, model: str = MODEL, label: str = LABEL,
                   score: str = SCORE, bins: int = 1024) -> DataFrame:
    """AUC from scores counted between approximate quantiles of each model.

    Only pairs of different scores in one bin are misjudged (counted half). A
    bin holds about one row in ``bins`` besides rows that tie exactly, so the
    error stays below 0.001 however close the scores lie to each other.
    """
    cuts = [k / bins for k in range(1, bins)]
    bounds = df.groupBy(model).agg(F.percentile_approx(score, cuts, 10 * bins).alias("_bounds"))
    # Halving steps count the bounds below a score.
    steps = F.array(*(F.lit(1 << k) for k in reversed(range((bins - 1).bit_length()))))
    df = df.join(F.broadcast(bounds), model)
    below = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get("_bounds", n + step - 1) < F.col(score), n + step).otherwise(n))
    # A score that is a bound itself has a bin of its own, so that ties stay together.
    b = 2 * below + F.when(F.get("_bounds", below) == F.col(score), 0).otherwise(1)
    binned = df.groupBy(model, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))
    w = Window.partitionBy(model).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = binned.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    auc = cum.groupBy(model).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_s"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return auc.select(model, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                    F.col("_s") / (F.col("_p").cast("double") * F.col("_n")))
                      .alias("auc"))


def precision_recall_curve(df: DataFrame, model: str = MODEL, label: str = LABEL,
                           score: str = SCORE) -> DataFrame:
    """Per model and distinct score s: precision and recall counting scores
    >= s as fraud; plus an end row (threshold null, precision 1, recall 0)."""
    scores = score_table(df, model, label, score)
    counts = _score_totals(scores, model)
    cum = cumulative_below(scores, [model], score, ["pos", "neg"], len(counts),
                           sum(r["D"] for r in counts))
    totals = scores.groupBy(model).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = cum.join(F.broadcast(totals), on=model)  # one row per model
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    curve = joined.select(
        model, F.col(score).alias("threshold"),
        (tp / (tp + fp).cast("double")).alias("precision"),
        F.when(F.col("P") > 0, tp / F.col("P").cast("double")).alias("recall"))
    ends = totals.select(model, F.lit(None).cast("double").alias("threshold"),
                         F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(ends)


def classification_report(metrics: DataFrame, model: str = MODEL) -> DataFrame:
    """Per model: classes '0' and '1', 'accuracy', 'macro avg', 'weighted avg'."""
    m = metrics
    n = F.col("rows")
    per_class = [
        ("0", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("support_0")),
        ("1", F.col("precision"), F.col("recall"), F.col("f1"), F.col("support_1")),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
         F.col("accuracy"), n),
        ("macro avg", (F.col("precision_0") + F.col("precision")) / 2,
         (F.col("recall_0") + F.col("recall")) / 2, (F.col("f1_0") + F.col("f1")) / 2, n),
        ("weighted avg",
         ratio_or_zero(F.col("support_0") * F.col("precision_0")
                       + F.col("support_1") * F.col("precision"), n),
         ratio_or_zero(F.col("support_0") * F.col("recall_0")
                       + F.col("support_1") * F.col("recall"), n),
         F.col("weighted_f1"), n),
    ]
    entries = F.array(*[F.struct(F.lit(lbl).alias("label"), p.cast("double").alias("precision"),
                                 r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                                 s.cast("long").alias("support"))
                        for lbl, p, r, f, s in per_class])
    return (m.select(model, F.explode(entries).alias("_e"))
            .select(model, "_e.label", "_e.precision", "_e.recall", "_e.f1", "_e.support"))


def model_comparison(scored: DataFrame, model: str = MODEL, label: str = LABEL,
                     score: str = SCORE, threshold: float = 0.5) -> DataFrame:
    """One row per model: rows, accuracy, precision, recall, f1, weighted_f1, auc.
    Rows need a 0/1 label and a score; all metrics follow from their score table."""
    scores = score_table(scored, model, label, score)
    told = F.col(score) > threshold
    counts = scores.groupBy(model).agg(
        *[F.sum(F.when(side, F.col(rows)).otherwise(0)).alias(name)
          for name, side, rows in (("tp", told, "pos"), ("fp", told, "neg"),
                                   ("fn", ~told, "pos"), ("tn", ~told, "neg"))],
        F.sum(F.col("pos") + F.col("neg")).alias("rows"))
    metrics = with_threshold_metrics(counts)
    auc = _auc(scores, model, score)
    return (metrics.join(auc, on=model, how="left")
            .select(model, "rows", "accuracy", "precision", "recall", "f1",
                    "weighted_f1", "auc"))


def round_half_away(c: Column, digits: int = 3) -> Column:
    """Round halves away from zero on the decimal value, as a double."""
    return F.round(c.cast("decimal(38,18)"), digits).cast("double")


def comparison_long(comparison: DataFrame, model: str = MODEL) -> DataFrame:
    """Long form: one row per model and metric, rounded to 3 decimals, with a
    display text that is empty when the metric is missing."""
    long = comparison.selectExpr(
        model,
        "stack(5, 'Accuracy', accuracy, 'Precision', precision, 'Recall', recall, "
        "'F1 Score', f1, 'AUC', auc) AS (metric, _v)")
    value = round_half_away(F.col("_v"))
    return long.select(
        model, "metric", value.alias("value"),
        F.when(value.isNull(), F.lit("")).otherwise(F.format_number(value, 3)).alias("shown")
    )


def rank_models(comparison: DataFrame, model: str = MODEL) -> DataFrame:
    """Rank by auc (nulls last), then f1, both descending, then name."""
    w = Window.orderBy(F.desc_nulls_last("auc"), F.desc("f1"), F.asc(model))
    ranked = comparison.select(model, "auc", "f1", F.row_number().over(w).alias("rank"))
    return ranked.withColumn("is_default", F.col("rank") == 1)


def rank_models_by_recall(comparison: DataFrame, model: str = MODEL) -> DataFrame:
    """Rank by fraud recall, then auc (nulls last), both descending, then name."""
    w = Window.orderBy(F.desc("recall"), F.desc_nulls_last("auc"), F.asc(model))
    return comparison.select(model, "recall", "auc", F.row_number().over(w).alias("rank"))
