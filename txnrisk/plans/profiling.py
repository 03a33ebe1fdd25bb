"""Profiling jobs over the payment log: raw counts before cleaning, and the
exploration tables behind the class, type, amount, correlation and density
charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.columns import KEY, LABEL
from txnrisk.operators import cleaning, features, profile, sampling
from txnrisk.plans import preparation
from txnrisk.plans.staging import stage
from txnrisk.plans.sql_parts import CLEANED_PAYMENTS_CTE, PREPARED_PAYMENTS_CTE
from txnrisk.sources.tables import payments

# Exploration sample: every fraud row plus 1% of normal rows, at most 30,000.
EXPLORATION_FRACTION = 0.01
EXPLORATION_CAP = 30_000

# Numeric columns of the prepared table, in the order the correlation table
# reports them.
CORRELATION_COLUMNS = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "isFraud", "isFlaggedFraud", "balanceOrig_diff",
    "balanceDest_diff", "is_zero_balance", "is_large_amount", "type_index",
]


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw label value, before any cleaning."""
    return profile.class_distribution(payments(spark, tables_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT isFraud, CAST(count(*) AS BIGINT) AS count FROM payments GROUP BY isFraud
"""


def fraud_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and fraud per raw type text, before any cleaning."""
    return profile.fraud_by_type(payments(spark, tables_dir))


FRAUD_BY_TYPE_SQL = """
SELECT type, CAST(count(*) AS BIGINT) AS Total_Transactions,
       CAST(sum(isFraud) AS BIGINT) AS Total_Fraud
FROM payments GROUP BY type
"""


def mean_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the raw amounts that are numbers."""
    return profile.mean_amount(payments(spark, tables_dir))


MEAN_AMOUNT_SQL = """
SELECT avg(amount) FILTER (WHERE NOT isnan(amount)) AS mean_amount FROM payments
"""


def class_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal and fraud counts of the raw log and their ratio."""
    return profile.class_ratio(payments(spark, tables_dir))


CLASS_RATIO_SQL = """
SELECT CAST(count(*) FILTER (WHERE isFraud = 0) AS BIGINT) AS normal_rows,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_rows,
       CASE WHEN count(*) FILTER (WHERE isFraud = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE isFraud = 0) / count(*) FILTER (WHERE isFraud = 1) END
         AS ratio
FROM payments
"""


def cleaned_payments(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The payment id and the named columns of the cleaned log."""
    return cleaning.clean_payments(payments(spark, tables_dir), columns)


def type_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal and fraud rows per type over the cleaned log."""
    return profile.type_label_counts(cleaned_payments(spark, tables_dir, ["type", LABEL]))


TYPE_LABEL_COUNTS_SQL = "WITH" + CLEANED_PAYMENTS_CTE + """
SELECT type, CAST(count(*) FILTER (WHERE isFraud = 0) AS BIGINT) AS normal,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud
FROM cleaned GROUP BY type
"""


def amount_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of amount per label over the cleaned log."""
    clean = stage(spark, cleaned_payments(spark, tables_dir, [LABEL, "amount"]).drop(KEY),
                  "amount_box_stats", "cleaned")
    return profile.amount_box_stats(clean)


AMOUNT_BOX_STATS_SQL = "WITH" + CLEANED_PAYMENTS_CTE + """,
q AS (
  SELECT isFraud, count(*) AS n, quantile_cont(amount, 0.25) AS q1,
         quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
  FROM cleaned GROUP BY isFraud
)
SELECT q.isFraud, CAST(q.n AS BIGINT) AS rows, q.q1, q.median, q.q3,
       min(c.amount) FILTER (WHERE c.amount >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(c.amount) FILTER (WHERE c.amount <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE c.amount < q.q1 - 1.5 * (q.q3 - q.q1)
                              OR c.amount > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN cleaned c USING (isFraud)
GROUP BY q.isFraud, q.n, q.q1, q.median, q.q3
"""


def approx_amount_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics from approximate quartiles, for very large logs."""
    clean = stage(spark, cleaned_payments(spark, tables_dir, [LABEL, "amount"]).drop(KEY),
                  "approx_amount_box_stats", "cleaned")
    return profile.approx_amount_box_stats(clean)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each pair of prepared numeric columns."""
    stored = [c for c in payments(spark, tables_dir).columns if c in CORRELATION_COLUMNS]
    clean = stage(spark, cleaned_payments(spark, tables_dir, ["type", *stored]).drop(KEY),
                  "correlation_matrix", "cleaned")
    labels, mean = preparation.type_and_amount_stats(clean)
    numbers = preparation.with_type_index(preparation.with_number_features(clean, mean), labels)
    return profile.correlation_matrix(numbers, CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = "WITH" + PREPARED_PAYMENTS_CTE + ",\npairs AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS r "
    "FROM prepared"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[:i]) + """
)
SELECT col_a, col_b, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM pairs
"""


def balance_changes(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Label and sender balance change of each cleaned payment."""
    clean = cleaned_payments(spark, tables_dir, [LABEL, "oldbalanceOrg", "newbalanceOrig"])
    return stage(spark, clean.select(
        LABEL, features.origin_balance_diff(clean).alias("balanceOrig_diff")), job, "changes")


def balance_diff_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact kernel density of the sender balance change per label."""
    return profile.balance_diff_density(
        balance_changes(spark, tables_dir, "balance_diff_density"))


BALANCE_DIFF_DENSITY_SQL = "WITH" + PREPARED_PAYMENTS_CTE + """,
bw AS (
  SELECT isFraud, stddev_samp(balanceOrig_diff) * pow(count(*), -0.2) AS h
  FROM prepared GROUP BY isFraud HAVING stddev_samp(balanceOrig_diff) > 0
),
grid AS (SELECT -50000.0 + j * 550000.0 / 199 AS x FROM range(200) t(j))
SELECT p.isFraud, g.x,
       sum(exp(-0.5 * pow((g.x - p.balanceOrig_diff) / b.h, 2)))
         / ((SELECT count(*) FROM prepared) * b.h * sqrt(2 * pi())) AS density
FROM prepared p JOIN bw b USING (isFraud) CROSS JOIN grid g
GROUP BY p.isFraud, g.x, b.h
"""


def binned_balance_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned approximation of the balance-change density, for large logs."""
    return profile.binned_balance_density(
        balance_changes(spark, tables_dir, "binned_balance_density"))


def sample_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label in the exploration sample."""
    clean = stage(spark, cleaned_payments(spark, tables_dir, [LABEL]), "sample_class_counts", "cleaned")
    sample = sampling.undersample_capped(clean, EXPLORATION_FRACTION, EXPLORATION_CAP,
                                         key_cols=["txn_id"])
    return profile.class_distribution(sample)
