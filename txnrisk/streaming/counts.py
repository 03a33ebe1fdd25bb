"""Streaming counts over the payment log.

The log is read as a file stream. Re-delivered copies (same payment id, all
columns equal) are counted once. The counts per type remember every payment id,
so a row counts however late it arrives; that state lives on disk. The counts
per hour forget hours that no late row can reach any more. Results are written
each micro-batch by ``foreachBatch`` into a partition named after the batch
id; a restarted query re-runs an unfinished batch into the same partition,
so no batch is lost or counted twice. Reading the result takes the latest
figures per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.columns import LABEL, is_number
from txnrisk.session import keep_state_on_disk, run_folder
from txnrisk.sources.tables import PAYMENTS_SCHEMA, table_stream

# Rows arrive up to 72 hours after their hour. Event time is the end of the hour,
# and rows at the watermark itself are dropped, so the delay is two hours more.
LATE_DELAY = "74 hours"
FILES_PER_BATCH = 1000


@dataclass
class StreamPaths:
    source_dir: str
    glob: str
    output: str
    checkpoint: str


def payment_stream(spark: SparkSession, source_dir: str, glob: str = "payments*.parquet",
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The payment log as a stream."""
    return table_stream(spark, PAYMENTS_SCHEMA, source_dir, glob, files_per_batch)


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output))
    return write


def start_fraud_by_type(spark: SparkSession, paths: StreamPaths, available_now: bool = True,
                        files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Running rows and fraud per type text, each payment counted once.

    The per-type state is as small as the set of type texts, so every batch
    writes the complete current table.
    """
    keep_state_on_disk(spark)
    stream = payment_stream(spark, paths.source_dir, paths.glob, files_per_batch)
    deduped = stream.dropDuplicates(["txn_id"])
    counts = deduped.groupBy("type").agg(
        F.count(F.lit(1)).alias("Total_Transactions"),
        F.count_if(F.col(LABEL) == 1).alias("Total_Fraud"))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_write_batch(paths.output)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_fraud_by_type(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete table written by the stream."""
    snaps = spark.read.parquet(output)
    latest = snaps.agg(F.max("batch_id")).first()[0]
    return (snaps.where(F.col("batch_id") == latest)
            .select("type", F.col("Total_Transactions").cast("long"),
                    F.col("Total_Fraud").cast("long")))


def start_hourly_fraud(spark: SparkSession, paths: StreamPaths, available_now: bool = True,
                       files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Per-hour payments, fraud and fraud value, revised when late rows come.

    The hour of a payment is its event time; the watermark trails the latest
    hour seen by 74 hours, so a late row still lands in its own hour and the
    state of hours older than that is dropped.
    """
    stream = payment_stream(spark, paths.source_dir, paths.glob, files_per_batch)
    # The end of the payment's hour; positive for every step, since a zero
    # event time would sit on the initial watermark.
    timed = stream.withColumn("_hour", F.timestamp_seconds(F.col("step").cast("long") * 3600))
    deduped = (timed.withWatermark("_hour", LATE_DELAY)
               .dropDuplicatesWithinWatermark(["txn_id"]))
    fraud = F.col(LABEL) == 1
    hourly = deduped.groupBy("_hour", "step").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(fraud).alias("fraud"),
        F.sum(F.when(fraud & is_number("amount"), F.col("amount"))).alias("fraud_amount"))
    writer = (hourly.drop("_hour").writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_write_batch(paths.output)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_fraud(spark: SparkSession, output: str) -> DataFrame:
    """The latest revision of each hour's figures."""
    updates = spark.read.parquet(output)
    w = Window.partitionBy("step").orderBy(F.desc("batch_id"))
    latest = updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select("step", F.col("payments").cast("long"), F.col("fraud").cast("long"),
                         F.coalesce(F.col("fraud_amount"), F.lit(0.0)).alias("fraud_amount"))


def _paths(spark: SparkSession, tables_dir: str, job: str) -> StreamPaths:
    folder = run_folder(spark, job)
    return StreamPaths(tables_dir, "payments.parquet", f"{folder}/output",
                       f"{folder}/checkpoint")


def stream_fraud_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-type stream over the payment log and return its result."""
    paths = _paths(spark, tables_dir, "stream_fraud_by_type")
    start_fraud_by_type(spark, paths).awaitTermination()
    return read_fraud_by_type(spark, paths.output)


def stream_hourly_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-hour stream over the payment log and return its result."""
    paths = _paths(spark, tables_dir, "stream_hourly_fraud")
    start_hourly_fraud(spark, paths).awaitTermination()
    return read_hourly_fraud(spark, paths.output)


STREAM_FRAUD_BY_TYPE_SQL = """
SELECT type, CAST(count(DISTINCT txn_id) AS BIGINT) AS Total_Transactions,
       CAST(count(DISTINCT txn_id) FILTER (WHERE isFraud = 1) AS BIGINT) AS Total_Fraud
FROM payments GROUP BY type
"""

STREAM_HOURLY_FRAUD_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments)
SELECT step, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud,
       coalesce(sum(amount) FILTER (WHERE isFraud = 1 AND NOT isnan(amount)), 0.0) AS fraud_amount
FROM d GROUP BY step
"""
