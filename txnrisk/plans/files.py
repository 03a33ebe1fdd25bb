"""Jobs over uploaded CSV files and the CSV export of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import LABEL, parse_decimal
from txnrisk.session import run_folder
from txnrisk.sources import csv_sink as csv_files
from txnrisk.sources import uploads
from txnrisk.sources.tables import REQUESTS_SCHEMA, csv_uploads, payment_requests


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded file cut into (line, header column, raw text) rows."""
    return uploads.scan(csv_uploads(spark, tables_dir))


def csv_infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An inferred type for each header column of each uploaded file."""
    return uploads.infer_types(csv_uploads(spark, tables_dir))


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns each upload's header lacks, and whether it is accepted."""
    missing = uploads.required_missing(csv_uploads(spark, tables_dir))
    return missing.select("upload_id", "purpose", "missing",
                          (F.size("missing") == 0).alias("accepted"))


def accepted_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose header has every required column; only these may be
    trained on or scored."""
    raw = csv_uploads(spark, tables_dir)
    ok = uploads.required_missing(raw).where(F.size("missing") == 0).select("upload_id")
    return raw.join(ok, on="upload_id", how="left_semi")


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type text and the five money fields as numbers, per uploaded line."""
    return uploads.coerce(csv_uploads(spark, tables_dir))


def clean_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded lines with a usable label, truncated to an integer."""
    return uploads.usable_labels(csv_uploads(spark, tables_dir)).select(
        "upload_id", "line_no", LABEL)


def _train_with_label(raw: DataFrame) -> DataFrame:
    h = uploads.headers(raw.where(F.col("purpose") == "train"))
    return h.where(F.array_contains("header", LABEL)).select("upload_id")


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and summed label of each training upload with a label column."""
    raw = csv_uploads(spark, tables_dir)
    sums = uploads.fraud_sums(raw.where(F.col("purpose") == "train"))
    return _train_with_label(raw).join(sums, on="upload_id", how="left").select(
        "upload_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("fraud_rows", F.lit(0)).cast("long").alias("fraud_rows"))


def label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each training upload can be trained on and split by class."""
    return uploads.label_checks(csv_uploads(spark, tables_dir))


def upload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validation report per upload, as shown before training or scoring.

    Each file is parsed once: one aggregation per (upload, usable label)
    yields the label sums and the per-label counts that the label check
    needs; headers come from the first line of each file.
    """
    raw = csv_uploads(spark, tables_dir)
    missing = uploads.required_missing(raw)
    lines = uploads.parsed_lines(raw).where(F.array_contains("header", LABEL))
    number = parse_decimal(uploads.field(LABEL))
    per_label = lines.groupBy("upload_id", "purpose", number.try_cast("int").alias("_label")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce(number, F.lit(0.0))).alias("_sum"))
    per_upload = per_label.groupBy("upload_id").agg(
        F.sum("_sum").cast("long").alias("fraud_rows"),
        F.sort_array(F.collect_list("_label")).alias("_labels"))
    out = missing.join(per_upload, on="upload_id", how="left")
    has_label = F.coalesce(F.array_contains("header", LABEL), F.lit(False))
    fraud = F.when(has_label, F.coalesce("fraud_rows", F.lit(0)).cast("long"))
    can_train = F.coalesce(F.col("_labels") == F.array(F.lit(0), F.lit(1)), F.lit(False))
    no_gap = F.size("missing") == 0
    ready = (F.when(F.col("purpose") == "score", no_gap)
             .when(F.col("purpose") == "train", no_gap & can_train)
             .otherwise(F.lit(False)))
    return out.select("upload_id", "purpose", "data_rows", "missing", fraud.alias("fraud_rows"),
                      ready.alias("ready"))


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scoring requests as CSV and return them read back."""
    folder = f"{run_folder(spark, 'csv_sink')}/requests_csv"
    csv_files.write_csv(payment_requests(spark, tables_dir), folder)
    return csv_files.read_csv(spark, folder, REQUESTS_SCHEMA)

