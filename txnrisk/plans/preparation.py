"""The load-profile-clean-derive job and its single steps.

``prepare`` turns the raw payment log into the prepared table: it reports the
raw class and type counts, drops incomplete rows, drops exact repeats while
the account names can still tell them apart, drops the names, and adds balance,
flag and type-encoding columns. The cleaned rows are written once to the run's
folder in the shared checkpoint area; the mean amount and the type ranks come
from that copy, and the added columns are computed from it row by row. Jobs
that need a few columns clean and write only these.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import (FEATURE_COLUMNS, IDENTIFIER_COLUMNS, KEY, LABEL,
                                       MONEY_COLUMNS, is_number)
from txnrisk.operators import cleaning, features, profile, sampling
from txnrisk.plans.sql_parts import CLEANED_PAYMENTS_CTE, PREPARED_PAYMENTS_CTE
from txnrisk.plans.staging import stage
from txnrisk.session import run_folder
from txnrisk.sources.tables import payment_requests, payments

PREPARED_COLUMNS = [
    "txn_id", "step", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud", "received_at",
    "balanceOrig_diff", "balanceDest_diff", "is_zero_balance", "is_large_amount",
    "type_index", "type_encoded",
]


@dataclass
class Prepared:
    table: DataFrame
    raw_class_counts: DataFrame
    raw_type_counts: DataFrame
    mean_amount: float | None
    type_labels: list[str]


def type_and_amount_stats(cleaned: DataFrame) -> tuple[list[str], float | None]:
    """Type texts by descending frequency (ties in code-point order) and the
    mean amount, from one aggregation of a few rows per type."""
    rows = cleaned.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(is_number("amount"), F.col("amount"))).alias("s"),
        F.count(F.when(is_number("amount"), F.lit(1))).alias("c")).collect()
    labels = [r["type"] for r in sorted(
        (r for r in rows if r["type"] is not None),
        key=lambda r: (-r["n"], [ord(ch) for ch in r["type"]]))]
    total = sum(r["c"] for r in rows)
    mean = sum(r["s"] for r in rows if r["s"] is not None) / total if total else None
    return labels, mean


def with_number_features(cleaned: DataFrame, mean: float | None) -> DataFrame:
    """Add the balance changes and the two flags."""
    return features.add_balance_features(cleaned).withColumn(
        "is_large_amount", features.large_amount_flag(mean))


def with_type_index(cleaned: DataFrame, labels: list[str]) -> DataFrame:
    """Add each type's place among ``labels``."""
    return StringIndexerModel.from_labels(
        labels, inputCol="type", outputCol="type_index").transform(cleaned)


def with_type_slots(indexed: DataFrame) -> DataFrame:
    """Add the indicator slots of an indexed type."""
    encoder = features.type_one_hot_encoder().fit(indexed)
    return encoder.transform(indexed).withColumn(
        "type_encoded", features.vector_column_to_array("type_encoded"))


def derive(cleaned: DataFrame, labels: list[str], mean: float | None) -> DataFrame:
    """Add the derived columns to cleaned rows (names already dropped). A log
    without arrival times has none afterwards."""
    indexed = with_type_index(with_number_features(cleaned, mean), labels)
    slots = with_type_slots(indexed)
    return slots.select(*[c for c in PREPARED_COLUMNS if c in slots.columns])


def raw_profiles(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows per label and rows and fraud per type of the raw log, both from
    one aggregation by (type, label) whose few rows are combined locally."""
    pairs = raw.groupBy("type", LABEL).agg(F.count(F.lit(1)).alias("n")).collect()
    by_label: dict = {}
    by_type: dict = {}
    for r in pairs:
        by_label[r[LABEL]] = by_label.get(r[LABEL], 0) + r["n"]
        rows, fraud = by_type.get(r["type"], (0, None))
        if r[LABEL] is not None:
            fraud = (fraud or 0) + r[LABEL] * r["n"]
        by_type[r["type"]] = (rows + r["n"], fraud)
    spark = raw.sparkSession
    return (spark.createDataFrame(list(by_label.items()), f"{LABEL} int, count bigint"),
            spark.createDataFrame([(t, n, f) for t, (n, f) in by_type.items()],
                                  "type string, Total_Transactions bigint, Total_Fraud bigint"))


def write_cleaned(raw: DataFrame, folder: str, kept: list[str]
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the named columns of the cleaned log and the raw profile reports to
    ``folder``. Returns the cleaned rows and the rows per label and per type."""
    cleaning.clean_payments(raw, kept).write.parquet(f"{folder}/cleaned")
    by_label, by_type = raw_profiles(raw)
    by_label.write.parquet(f"{folder}/raw_class_counts")
    by_type.write.parquet(f"{folder}/raw_type_counts")
    return raw.sparkSession.read.parquet(f"{folder}/cleaned"), by_label, by_type


def prepare(raw: DataFrame, folder: str) -> Prepared:
    """Write the cleaned log and the raw profile reports to ``folder``, and
    declare the prepared table over the written rows."""
    kept = [c for c in raw.columns if c not in (KEY, *IDENTIFIER_COLUMNS)]
    cleaned, by_label, by_type = write_cleaned(raw, folder, kept)
    labels, mean = type_and_amount_stats(cleaned)
    return Prepared(derive(cleaned, labels, mean), by_label, by_type, mean, labels)


def prepare_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preparation job; returns the written prepared table."""
    folder = run_folder(spark, "prepare_payments")
    prepare(payments(spark, tables_dir), folder).table.write.parquet(f"{folder}/prepared")
    return spark.read.parquet(f"{folder}/prepared")


PREPARE_PAYMENTS_SQL = "WITH" + PREPARED_PAYMENTS_CTE + """
SELECT txn_id, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest,
       newbalanceDest, isFraud, isFlaggedFraud, received_at, balanceOrig_diff,
       balanceDest_diff, is_zero_balance, is_large_amount, type_index,
       list_transform(range((SELECT CAST(count(*) AS BIGINT) - 1 FROM type_ranks)),
                      lambda i: CASE WHEN i = type_index THEN 1.0 ELSE 0.0 END) AS type_encoded
FROM prepared
"""


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments without rows holding a null or NaN."""
    return cleaning.drop_null_rows(payments(spark, tables_dir))


DROP_NULL_ROWS_SQL = """
SELECT * FROM payments
WHERE txn_id IS NOT NULL AND step IS NOT NULL AND type IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND nameOrig IS NOT NULL
  AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
  AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig) AND nameDest IS NOT NULL
  AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
  AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
  AND isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL AND received_at IS NOT NULL
"""


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payment of each set of identical rows."""
    return cleaning.drop_duplicates(payments(spark, tables_dir))


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM payments"


def drop_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments without the account-name columns."""
    return cleaning.drop_identifiers(payments(spark, tables_dir))


DROP_IDENTIFIERS_SQL = "SELECT * EXCLUDE (nameOrig, nameDest) FROM payments"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric columns of payments."""
    return cleaning.project_numeric(payments(spark, tables_dir))


PROJECT_COLUMNS_SQL = """
SELECT txn_id, step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
       isFraud, isFlaggedFraud FROM payments
"""


def filter_by_label(spark: SparkSession, tables_dir: str, value: int = 1) -> DataFrame:
    """Payments of one class (fraud by default)."""
    return cleaning.filter_by_label(payments(spark, tables_dir), value)


FILTER_BY_LABEL_SQL = "SELECT * FROM payments WHERE isFraud = 1"


def origin_balance_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = payments(spark, tables_dir)
    return df.select("txn_id", features.origin_balance_diff(df).alias("balanceOrig_diff"))


ORIGIN_BALANCE_DIFF_SQL = (
    "SELECT txn_id, oldbalanceOrg - newbalanceOrig AS balanceOrig_diff FROM payments")


def dest_balance_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = payments(spark, tables_dir)
    return df.select("txn_id", features.dest_balance_diff(df).alias("balanceDest_diff"))


DEST_BALANCE_DIFF_SQL = (
    "SELECT txn_id, newbalanceDest - oldbalanceDest AS balanceDest_diff FROM payments")


def zero_balance_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments(spark, tables_dir).select(
        "txn_id", features.zero_balance_flag().alias("is_zero_balance"))


ZERO_BALANCE_FLAG_SQL = """
SELECT txn_id, CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS is_zero_balance FROM payments
"""


def large_amount_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag against the mean amount of the same table."""
    df = payments(spark, tables_dir)
    mean = profile.mean_value(df)
    return df.select("txn_id", features.large_amount_flag(mean).alias("is_large_amount"))


LARGE_AMOUNT_FLAG_SQL = """
SELECT txn_id,
       CASE WHEN NOT isnan(amount)
                 AND amount > (SELECT avg(amount) FILTER (WHERE NOT isnan(amount)) FROM payments)
            THEN 1 ELSE 0 END AS is_large_amount
FROM payments
"""


def type_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned type text with its row count and frequency rank."""
    clean = cleaning.clean_payments(payments(spark, tables_dir), ["type"])
    counts = clean.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    # One row per type text, so a single task can rank them.
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), "type")) - 1
    return counts.select("type", "rows", rank.cast("double").alias("type_index"))


TYPE_INDEX_SQL = "WITH" + CLEANED_PAYMENTS_CTE + """
SELECT type, CAST(count(*) AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, type) - 1 AS DOUBLE) AS type_index
FROM cleaned GROUP BY type
"""


def type_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-1 indicator slots per cleaned row."""
    clean = stage(spark, cleaning.clean_payments(payments(spark, tables_dir), ["type"]),
                  "type_one_hot", "cleaned")
    labels = features.type_indexer().fit(clean).labels
    return with_type_slots(with_type_index(clean, labels)).select("txn_id", "type_encoded")


TYPE_ONE_HOT_SQL = "WITH" + PREPARED_PAYMENTS_CTE + """
SELECT txn_id,
       list_transform(range((SELECT CAST(count(*) AS BIGINT) - 1 FROM type_ranks)),
                      lambda i: CASE WHEN i = type_index THEN 1.0 ELSE 0.0 END) AS type_encoded
FROM prepared
"""


def number_features(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The payment id and the nine model inputs of each cleaned payment."""
    clean = stage(spark, cleaning.clean_payments(payments(spark, tables_dir), MONEY_COLUMNS),
                  job, "cleaned")
    return with_number_features(clean, profile.mean_value(clean)).select(KEY, *FEATURE_COLUMNS)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine model inputs of each prepared row as one array."""
    return number_features(spark, tables_dir, "assemble_features").select(
        "txn_id", features.features_array().alias("features"))


ASSEMBLE_FEATURES_SQL = "WITH" + PREPARED_PAYMENTS_CTE + """
SELECT txn_id, [amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
                balanceOrig_diff, balanceDest_diff, CAST(is_zero_balance AS DOUBLE),
                CAST(is_large_amount AS DOUBLE)] AS features
FROM prepared
"""


def vector_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assembled features unpacked into one column per slot.

    The features go through MLlib's vector assembler and are unpacked with
    ``vector_to_array``, as a model's input vector would be.
    """
    prepared = number_features(spark, tables_dir, "vector_to_columns")
    vec = features.feature_assembler().transform(prepared)
    arr = features.vector_column_to_array("features")
    return vec.select("txn_id", *[arr[i].alias(c) for i, c in enumerate(FEATURE_COLUMNS)])


VECTOR_TO_COLUMNS_SQL = "WITH" + PREPARED_PAYMENTS_CTE + """
SELECT txn_id, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
       balanceOrig_diff, balanceDest_diff, CAST(is_zero_balance AS DOUBLE) AS is_zero_balance,
       CAST(is_large_amount AS DOUBLE) AS is_large_amount
FROM prepared
"""


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared feature centred and divided by its population deviation."""
    prepared = number_features(spark, tables_dir, "standard_scale")
    stats = features.population_stats(prepared, FEATURE_COLUMNS)
    return prepared.select("txn_id", *[features.scaled(c, *stats[c]).alias(c)
                                       for c in FEATURE_COLUMNS])


STANDARD_SCALE_SQL = "WITH" + PREPARED_PAYMENTS_CTE + ",\nstats AS (SELECT " + ", ".join(
    f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}"
    for c in FEATURE_COLUMNS) + " FROM prepared)\nSELECT txn_id, " + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}"
    for c in FEATURE_COLUMNS) + "\nFROM prepared, stats\n"


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled payments and scoring requests as one table, repeats kept."""
    shared = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
              "nameDest", "oldbalanceDest", "newbalanceDest"]
    left = payments(spark, tables_dir).select(
        F.lit("payments").alias("source"), F.col("txn_id").alias("id"), *shared)
    right = payment_requests(spark, tables_dir).select(
        F.lit("payment_requests").alias("source"), F.col("request_id").alias("id"), *shared)
    return left.unionByName(right)


UNION_ALL_SQL = """
SELECT 'payments' AS source, txn_id AS id, step, type, amount, nameOrig, oldbalanceOrg,
       newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest FROM payments
UNION ALL
SELECT 'payment_requests', request_id, step, type, amount, nameOrig, oldbalanceOrg,
       newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest FROM payment_requests
"""


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """A preview of n payments, the first n in key order."""
    return sampling.limit_rows(payments(spark, tables_dir), n)


def bernoulli_sample(spark: SparkSession, tables_dir: str, p: float = 0.01) -> DataFrame:
    """Each payment kept with probability p, reproducibly."""
    return sampling.bernoulli_sample(payments(spark, tables_dir), p, key_cols=["txn_id"])
