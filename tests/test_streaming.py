"""Streaming jobs: a stopped query resumes without losing or double-counting
rows, and the final result equals the batch answer."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from txnrisk.sources.tables import payment_requests, payments
from txnrisk.streaming import counts, scoring


def _split_log(spark, tables_dir, folder, parts):
    """Write the payment log as several files in arrival order."""
    raw = payments(spark, tables_dir).withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "txn_id")))
    for p in range(1, parts + 1):
        (raw.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(f"{folder}/stage/p{p}"))
    return [f"{folder}/stage/p{p}" for p in range(1, parts + 1)]


def _publish(stage_dir, source_dir, name):
    files = [f for f in os.listdir(stage_dir) if f.endswith(".parquet")]
    os.makedirs(source_dir, exist_ok=True)
    os.link(os.path.join(stage_dir, files[0]), os.path.join(source_dir, name))


def test_hourly_stream_resumes_after_stop(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    stages = _split_log(spark, sf001, folder, 3)
    paths = counts.StreamPaths(f"{folder}/source", "payments*.parquet", f"{folder}/out",
                               f"{folder}/ck")
    _publish(stages[0], paths.source_dir, "payments-1.parquet")
    counts.start_hourly_fraud(spark, paths).awaitTermination()
    _publish(stages[1], paths.source_dir, "payments-2.parquet")
    _publish(stages[2], paths.source_dir, "payments-3.parquet")
    counts.start_hourly_fraud(spark, paths).awaitTermination()
    got = {r.step: (r.payments, r.fraud) for r in counts.read_hourly_fraud(spark, paths.output)
           .collect()}
    raw = payments(spark, sf001).dropDuplicates()
    want = {r.step: (r.p, r.f) for r in raw.groupBy("step").agg(
        F.count(F.lit(1)).alias("p"), F.count_if(F.col("isFraud") == 1).alias("f")).collect()}
    assert got == want


def test_type_stream_resumes_after_stop(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    stages = _split_log(spark, sf001, folder, 2)
    paths = counts.StreamPaths(f"{folder}/source", "payments*.parquet", f"{folder}/out",
                               f"{folder}/ck")
    _publish(stages[0], paths.source_dir, "payments-1.parquet")
    counts.start_fraud_by_type(spark, paths).awaitTermination()
    _publish(stages[1], paths.source_dir, "payments-2.parquet")
    counts.start_fraud_by_type(spark, paths).awaitTermination()
    got = {r.type: (r.Total_Transactions, r.Total_Fraud)
           for r in counts.read_fraud_by_type(spark, paths.output).collect()}
    raw = payments(spark, sf001).dropDuplicates(["txn_id"])
    want = {r.type: (r.n, r.f) for r in raw.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("isFraud") == 1).alias("f")).collect()}
    assert got == want


def test_scoring_stream_resumes_without_loss_or_repeats(spark, sf001):
    from pyspark.sql import Window

    from txnrisk.plans import catalog
    from txnrisk.sources.tables import payment_requests
    from txnrisk.streaming import scoring
    folder = tempfile.mkdtemp(prefix="stream-test-")
    raw = payment_requests(spark, sf001).withColumn(
        "_part", F.ntile(2).over(Window.orderBy("received_at", "request_id")))
    for p in (1, 2):
        raw.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            f"{folder}/stage/p{p}")
    _, unit = catalog.top_model(catalog.fitted_catalog(spark, sf001))
    source = f"{folder}/source"
    _publish(f"{folder}/stage/p1", source, "payment_requests-1.parquet")
    scoring.start_scoring(spark, unit, source, "payment_requests*.parquet", f"{folder}/out",
                          f"{folder}/ck").awaitTermination()
    _publish(f"{folder}/stage/p2", source, "payment_requests-2.parquet")
    scoring.start_scoring(spark, unit, source, "payment_requests*.parquet", f"{folder}/out",
                          f"{folder}/ck").awaitTermination()
    got = scoring.read_scores(spark, f"{folder}/out")
    assert got.count() == got.select("request_id").distinct().count()
    want = {r.request_id: r.fraud_probability
            for r in catalog.score_requests(unit, payment_requests(spark, sf001)).collect()}
    assert {r.request_id: r.fraud_probability for r in got.collect()} == want


def test_request_log_in_a_single_file_streams(spark, sf001, tmp_path):
    stream = scoring.request_stream(spark, sf001, "payment_requests.parquet")
    (stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
     .trigger(availableNow=True).format("parquet").start(f"{tmp_path}/out").awaitTermination())
    assert spark.read.parquet(f"{tmp_path}/out").count() == payment_requests(spark, sf001).count()
