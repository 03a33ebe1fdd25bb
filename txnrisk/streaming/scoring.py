"""Continuous scoring of payment requests.

Requests are read as a file stream, retries (same request id, all columns
equal) are removed however late they arrive, each request is
scored by a fitted scoring unit, and the scores are appended to a Parquet
file sink. The file sink and the checkpoint record which batches were
committed, so after a stop the query resumes where it left off and no
request is lost or written twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators import models
from txnrisk.session import keep_state_on_disk, run_folder
from txnrisk.sources.tables import REQUESTS_SCHEMA, table_stream

FILES_PER_BATCH = 1000
RECORD_COLUMNS = ["type", "amount", "oldbalanceOrg", "newbalanceOrig",
                  "oldbalanceDest", "newbalanceDest"]


def request_stream(spark: SparkSession, source_dir: str,
                   glob: str = "payment_requests*.parquet",
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The request log as a stream."""
    return table_stream(spark, REQUESTS_SCHEMA, source_dir, glob, files_per_batch)


def start_scoring(spark: SparkSession, unit: PipelineModel, source_dir: str, glob: str,
                  output: str, checkpoint: str, available_now: bool = True,
                  threshold: float = 0.5,
                  files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Score each distinct request once and append it to ``output``."""
    keep_state_on_disk(spark)
    stream = request_stream(spark, source_dir, glob, files_per_batch)
    deduped = stream.dropDuplicates(["request_id"])
    p = models.fraud_probability()
    scored = unit.transform(deduped.select("request_id", "received_at", *RECORD_COLUMNS)).select(
        "request_id", "received_at",
        F.when(p > F.lit(threshold), 1).otherwise(0).alias("fraud_prediction"),
        p.alias("fraud_probability"))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """The scored requests committed by the sink."""
    return spark.read.parquet(output).select("request_id", "received_at", "fraud_prediction",
                                             "fraud_probability")


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and rank the catalog on payments, then score the request log as
    a stream with the top model; returns the committed scores."""
    from txnrisk.plans import catalog
    _, unit = catalog.top_model(catalog.fitted_catalog(spark, tables_dir))
    folder = run_folder(spark, "stream_score_requests")
    start_scoring(spark, unit, tables_dir, "payment_requests.parquet", f"{folder}/scores",
                  f"{folder}/checkpoint").awaitTermination()
    return read_scores(spark, f"{folder}/scores")
