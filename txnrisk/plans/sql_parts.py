"""Shared fragments of the reference SQL used to test the jobs.

The reference SQL states what a job returns in plain DuckDB SQL over views
named after the tables (``payments``, ``payment_requests``, ``csv_uploads``,
``holdout_scores``). Tests run it and compare with the Spark result.
"""

# Payments without rows holding a null or NaN, one row per identical set.
CLEANED_PAYMENTS_CTE = """
cleaned AS (
  SELECT DISTINCT * FROM payments
  WHERE txn_id IS NOT NULL AND step IS NOT NULL AND type IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount)
    AND nameOrig IS NOT NULL
    AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
    AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
    AND nameDest IS NOT NULL
    AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
    AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
    AND isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL AND received_at IS NOT NULL
)"""

# The prepared table: cleaned rows, names dropped, balance and flag columns,
# and the frequency rank of the type.
PREPARED_PAYMENTS_CTE = CLEANED_PAYMENTS_CTE + """,
type_ranks AS (
  SELECT type, CAST(row_number() OVER (ORDER BY count(*) DESC, type) - 1 AS DOUBLE) AS type_index
  FROM cleaned GROUP BY type
),
prepared AS (
  SELECT c.txn_id, c.step, c.type, c.amount, c.oldbalanceOrg, c.newbalanceOrig,
         c.oldbalanceDest, c.newbalanceDest, c.isFraud, c.isFlaggedFraud, c.received_at,
         c.oldbalanceOrg - c.newbalanceOrig AS balanceOrig_diff,
         c.newbalanceDest - c.oldbalanceDest AS balanceDest_diff,
         CASE WHEN c.newbalanceOrig = 0 THEN 1 ELSE 0 END AS is_zero_balance,
         CASE WHEN c.amount > (SELECT avg(amount) FROM cleaned) THEN 1 ELSE 0 END AS is_large_amount,
         t.type_index
  FROM cleaned c JOIN type_ranks t USING (type)
)"""

# Distinct holdout rows with a 0/1 label and a score, and their confusion
# counts at a 0.5 threshold.
HOLDOUT_COUNTS_CTE = """
rows_ AS (
  SELECT DISTINCT model_name, case_id, isFraud, fraud_probability FROM holdout_scores
  WHERE isFraud IN (0, 1) AND fraud_probability IS NOT NULL
),
counts AS (
  SELECT model_name,
         CAST(count(*) FILTER (WHERE isFraud = 1 AND fraud_probability > 0.5) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE isFraud = 0 AND fraud_probability > 0.5) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE isFraud = 1 AND fraud_probability <= 0.5) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE isFraud = 0 AND fraud_probability <= 0.5) AS BIGINT) AS tn,
         CAST(count(*) AS BIGINT) AS rows
  FROM rows_ GROUP BY model_name
)"""
