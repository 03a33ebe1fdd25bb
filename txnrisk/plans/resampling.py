"""Resampling, weighting and splitting jobs over the cleaned payment log.

All random choices hash the payment id, so each job gives the same rows on
every run and layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.columns import LABEL
from txnrisk.operators import cleaning, profile, sampling
from txnrisk.plans.sql_parts import CLEANED_PAYMENTS_CTE
from txnrisk.plans.staging import stage
from txnrisk.sources.tables import payments

KEY = ["txn_id"]
# All fraud plus this share of normal rows, for the capped and uncapped samples.
CAPPED_FRACTION = 0.01
CAP = 30_000
UNCAPPED_FRACTION = 0.05
TEST_FRACTION = 0.2


def cleaned(spark: SparkSession, tables_dir: str, job: str,
            columns: list[str] | None = None) -> DataFrame:
    """The cleaned log, or its id and the named columns, written once so later
    passes read the same rows."""
    return stage(spark, cleaning.clean_payments(payments(spark, tables_dir), columns), job,
                 "cleaned")


def undersample_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fraud and 1% of normal cleaned payments, at most 30,000 normal."""
    clean = cleaned(spark, tables_dir, "undersample_capped")
    return sampling.undersample_capped(clean, CAPPED_FRACTION, CAP, key_cols=KEY)


def undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fraud and 5% of normal cleaned payments."""
    clean = cleaning.clean_payments(payments(spark, tables_dir))
    return sampling.undersample(clean, UNCAPPED_FRACTION, key_cols=KEY)


def oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal rows once, fraud rows repeated r times on average."""
    clean = cleaned(spark, tables_dir, "oversample")
    normal, fraud = profile.class_counts(clean)
    ratio = normal / fraud if fraud else 0.0
    return sampling.oversample(clean, ratio, key_cols=KEY)


def ratio_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """classWeight: the normal-to-fraud ratio for fraud, 1 for the rest."""
    clean = cleaned(spark, tables_dir, "ratio_weights", [LABEL])
    normal, fraud = profile.class_counts(clean)
    weighted = sampling.ratio_weights(clean, normal / fraud if fraud else None)
    return weighted.select("txn_id", LABEL, "classWeight")


RATIO_WEIGHTS_SQL = "WITH" + CLEANED_PAYMENTS_CTE + """,
r AS (SELECT count(*) FILTER (WHERE isFraud = 0) / count(*) FILTER (WHERE isFraud = 1) AS ratio
      FROM cleaned)
SELECT txn_id, isFraud, CASE WHEN isFraud = 1 THEN ratio ELSE 1.0 END AS classWeight
FROM cleaned, r
"""


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """classWeight = n / (2 * n_c) for each row's class c."""
    clean = cleaned(spark, tables_dir, "balanced_weights", [LABEL])
    counts = sampling.label_counts(clean)
    return sampling.balanced_weights(clean, counts).select("txn_id", LABEL, "classWeight")


BALANCED_WEIGHTS_SQL = "WITH" + CLEANED_PAYMENTS_CTE + """,
n AS (SELECT isFraud, count(*) AS nc, sum(count(*)) OVER () AS total FROM cleaned GROUP BY isFraud)
SELECT txn_id, isFraud, total / (2.0 * nc) AS classWeight FROM cleaned JOIN n USING (isFraud)
"""


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned payment tagged 'train' or 'test', 20% to test."""
    clean = cleaned(spark, tables_dir, "random_split", [LABEL])
    return sampling.row_split(clean, TEST_FRACTION, key_cols=KEY).select(
        "txn_id", LABEL, "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20% of each class to test when every class has two rows or more."""
    clean = cleaned(spark, tables_dir, "stratified_split", [LABEL])
    return sampling.stratified_split(clean, TEST_FRACTION, key_cols=KEY).select(
        "txn_id", LABEL, "split")
