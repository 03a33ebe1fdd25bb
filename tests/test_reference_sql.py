"""Each job with reference SQL returns the same rows as that SQL run in
DuckDB over the same tables, on the regular tables and on the odd copy
(nulls, NaN, repeated rows and keys, odd type spellings)."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from txnrisk.plans import catalog, evaluation, preparation, profiling, resampling
from txnrisk.streaming import counts as stream_counts

CASES = [
    (preparation.drop_null_rows, preparation.DROP_NULL_ROWS_SQL),
    (preparation.drop_duplicates, preparation.DROP_DUPLICATES_SQL),
    (preparation.drop_identifiers, preparation.DROP_IDENTIFIERS_SQL),
    (preparation.project_columns, preparation.PROJECT_COLUMNS_SQL),
    (preparation.filter_by_label, preparation.FILTER_BY_LABEL_SQL),
    (profiling.class_distribution, profiling.CLASS_DISTRIBUTION_SQL),
    (profiling.fraud_by_type, profiling.FRAUD_BY_TYPE_SQL),
    (profiling.mean_amount, profiling.MEAN_AMOUNT_SQL),
    (profiling.class_ratio, profiling.CLASS_RATIO_SQL),
    (profiling.type_label_counts, profiling.TYPE_LABEL_COUNTS_SQL),
    (profiling.amount_box_stats, profiling.AMOUNT_BOX_STATS_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (preparation.origin_balance_diff, preparation.ORIGIN_BALANCE_DIFF_SQL),
    (preparation.dest_balance_diff, preparation.DEST_BALANCE_DIFF_SQL),
    (preparation.zero_balance_flag, preparation.ZERO_BALANCE_FLAG_SQL),
    (preparation.large_amount_flag, preparation.LARGE_AMOUNT_FLAG_SQL),
    (preparation.type_index, preparation.TYPE_INDEX_SQL),
    (preparation.type_one_hot, preparation.TYPE_ONE_HOT_SQL),
    (preparation.assemble_features, preparation.ASSEMBLE_FEATURES_SQL),
    (preparation.vector_to_columns, preparation.VECTOR_TO_COLUMNS_SQL),
    (preparation.standard_scale, preparation.STANDARD_SCALE_SQL),
    (preparation.prepare_payments, preparation.PREPARE_PAYMENTS_SQL),
    (preparation.union_all, preparation.UNION_ALL_SQL),
    (resampling.ratio_weights, resampling.RATIO_WEIGHTS_SQL),
    (resampling.balanced_weights, resampling.BALANCED_WEIGHTS_SQL),
    (evaluation.apply_threshold, evaluation.APPLY_THRESHOLD_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.weighted_f1, evaluation.WEIGHTED_F1_SQL),
    (evaluation.fraud_precision_recall_f1, evaluation.FRAUD_PRECISION_RECALL_F1_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.precision_recall_curve, evaluation.PRECISION_RECALL_CURVE_SQL),
    (evaluation.model_comparison, evaluation.MODEL_COMPARISON_SQL),
    (evaluation.model_comparison_long, evaluation.MODEL_COMPARISON_LONG_SQL),
    (evaluation.rank_models, evaluation.RANK_MODELS_SQL),
    (evaluation.rank_models_by_recall, evaluation.RANK_MODELS_BY_RECALL_SQL),
    (catalog.impute_median, catalog.IMPUTE_MEDIAN_SQL),
    (catalog.impute_mode, catalog.IMPUTE_MODE_SQL),
    (catalog.type_one_hot_lenient, catalog.TYPE_ONE_HOT_LENIENT_SQL),
    (stream_counts.stream_fraud_by_type, stream_counts.STREAM_FRAUD_BY_TYPE_SQL),
    (stream_counts.stream_hourly_fraud, stream_counts.STREAM_HOURLY_FRAUD_SQL),
    (evaluation.legacy_flag_metrics, evaluation.LEGACY_FLAG_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_density_matches_reference_sql(spark, sf01):
    """Densities are tiny, so they are compared relative to each curve's peak."""
    got = {(r[0], round(r[1], 6)): r[2]
           for r in profiling.balance_diff_density(spark, sf01).collect()}
    want = {(r[0], round(r[1], 6)): r[2]
            for r in duck(sf01).execute(profiling.BALANCE_DIFF_DENSITY_SQL).fetchall()}
    assert got.keys() == want.keys()
    peak = {c: max(v for (k, _), v in want.items() if k == c) for c, _ in want}
    for key, value in want.items():
        assert abs(got[key] - value) <= 1e-9 * peak[key[0]]
