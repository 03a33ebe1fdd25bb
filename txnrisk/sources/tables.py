"""Readers for the payment tables, with declared schemas.

Tables are Parquet files named ``<table>.parquet`` inside one folder. Reading
with a declared schema skips inference and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
])

UPLOADS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("content", T.StringType()),
])

HOLDOUT_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("fraud_probability", T.DoubleType()),
])

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "payment_requests": REQUESTS_SCHEMA,
    "csv_uploads": UPLOADS_SCHEMA,
    "holdout_scores": HOLDOUT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def table_stream(spark: SparkSession, schema: T.StructType, source_dir: str, glob: str,
                 files_per_batch: int) -> DataFrame:
    """Parquet files in ``source_dir``, or in folders there, whose names match
    ``glob``, as a stream. Spark takes a plain path for a folder; in braces, the
    name of a single file is a pattern as well."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{source_dir.rstrip('/')}/{{{glob}}}"))


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def payment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_requests")


def csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_uploads")


def holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_scores")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None
                   ) -> DataFrame:
    """Read CSV files with a header line, as a payment log may be delivered.

    With a declared schema the files are read in one pass and values that do
    not fit their column become null; without one, column types are inferred
    from the data first (an extra pass), as a header-and-inferred-types read
    does.
    """
    reader = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
              .option("quote", '"').option("escape", '"'))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_payment_log(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A plain CSV payment log: files with a header line and no payment ids.

    Columns are found by name, in any order; a log that lacks one is refused.
    Empty fields and numbers that cannot be read are null. A payment's id is the
    hash of its line's fields, so equal lines are copies of one payment. Quoted
    texts may hold line breaks, so each file is read by one task; without
    ``line_breaks`` large files are shared among several.
    """
    fields = [f for f in PAYMENTS_SCHEMA if f.name not in ("txn_id", "received_at")]
    lines = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
             .option("multiLine", line_breaks).csv(path))
    lacking = [f.name for f in fields if f.name not in lines.columns]
    if lacking:
        raise ValueError(f"the payment log has no column {', '.join(lacking)}")
    typed = lines.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
    return typed.select(F.xxhash64(*typed.columns).alias("txn_id"), *typed.columns)
