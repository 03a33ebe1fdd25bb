"""Late deliveries, folders of part files, blank uploads and other edge rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import metrics, sampling
from txnrisk.plans import catalog
from txnrisk.sources import uploads
from txnrisk.sources.tables import UPLOADS_SCHEMA, payments
from txnrisk.streaming import counts


@pytest.fixture
def late_log(spark, sf001, tmp_path):
    """The payment log as a folder of part files, its first half delivered last."""
    log = payments(spark, sf001)
    middle = log.approxQuantile("txn_id", [0.5], 0.01)[0]
    for number, half in enumerate([F.col("txn_id") > middle, F.col("txn_id") <= middle]):
        part = str(tmp_path / f"half{number}")
        log.where(half).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        target = tmp_path / "tables" / "payments.parquet"
        target.mkdir(parents=True, exist_ok=True)
        os.link(os.path.join(part, name), target / f"part-{number}.parquet")
        os.utime(target / f"part-{number}.parquet", (1_000_000 + number, 1_000_000 + number))
    return str(tmp_path)


def test_type_counts_include_rows_however_late(spark, sf001, late_log):
    paths = counts.StreamPaths(f"{late_log}/tables", "payments.parquet", f"{late_log}/out",
                               f"{late_log}/state")
    counts.start_fraud_by_type(spark, paths, files_per_batch=1).awaitTermination()
    got = {r.type: r.Total_Transactions
           for r in counts.read_fraud_by_type(spark, paths.output).collect()}
    want = payments(spark, sf001).dropDuplicates(["txn_id"]).groupBy("type").count().collect()
    assert got == {r["type"]: r["count"] for r in want}


def test_hourly_counts_include_rows_72_hours_late(spark, tmp_path):
    row = {f.name: None for f in payments_schema()}
    for number, (txn, step) in enumerate([(1, 400), (2, 472), (3, 400)]):
        part = str(tmp_path / f"p{number}")
        spark.createDataFrame([tuple((row | {"txn_id": txn, "step": step, "isFraud": 0}).values())],
                              payments_schema()).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        (tmp_path / "log").mkdir(exist_ok=True)
        os.link(os.path.join(part, name), tmp_path / "log" / f"payments{number}.parquet")
        os.utime(tmp_path / "log" / f"payments{number}.parquet", (1_000_000 + number,) * 2)
    paths = counts.StreamPaths(str(tmp_path / "log"), "payments*.parquet", str(tmp_path / "out"),
                               str(tmp_path / "state"))
    counts.start_hourly_fraud(spark, paths, files_per_batch=1).awaitTermination()
    got = {r.step: r.payments for r in counts.read_hourly_fraud(spark, paths.output).collect()}
    assert got == {400: 2, 472: 1}


def payments_schema():
    from txnrisk.sources.tables import PAYMENTS_SCHEMA
    return PAYMENTS_SCHEMA


def test_blank_and_header_only_uploads(spark):
    files = ["", "\n\n", "type,amount\n", "type,amount\nDEBIT,1.5\n"]
    table = spark.createDataFrame([(k, None, "f.csv", "train", text) for k, text in enumerate(files)],
                                  UPLOADS_SCHEMA)
    assert {r.upload_id for r in uploads.scan(table).collect()} == {3}
    kinds = {(r.upload_id, r.column_name): r.inferred_type
             for r in uploads.infer_types(table).collect()}
    assert kinds == {(2, "type"): "string", (2, "amount"): "string",
                     (3, "type"): "string", (3, "amount"): "double"}
    assert {r.upload_id for r in uploads.coerce(table).collect()} == {3}
    assert uploads.usable_labels(table).count() == 0
    assert uploads.required_missing(table).count() == 4


def test_binned_auc_on_very_small_scores(spark):
    scores = spark.range(20_000).select(
        F.lit("m").alias("model_name"), (F.col("id") % 50 == 0).cast("int").alias("isFraud"),
        ((F.pmod(F.xxhash64("id"), F.lit(1000)) + F.when(F.col("id") % 50 == 0, 400).otherwise(0))
         * 1e-9).alias("fraud_probability"))
    exact = metrics.roc_auc(scores).first()["auc"]
    assert 0.6 < exact < 0.95
    assert abs(metrics.approx_roc_auc(scores).first()["auc"] - exact) < 0.01


def test_row_split_ignores_other_rows(spark):
    few, many = (spark.range(n).select(F.col("id").alias("txn_id")) for n in (500, 5000))
    side = {r.txn_id: r.split for r in sampling.row_split(many, key_cols=["txn_id"]).collect()}
    assert all(side[r.txn_id] == r.split
               for r in sampling.row_split(few, key_cols=["txn_id"]).collect())
    assert 0.17 < sum(s == "test" for s in side.values()) / 5000 < 0.23


def test_oversampling_keeps_only_normal_and_fraud_rows(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "txn_id long, isFraud int")
    labels = {r.isFraud for r in sampling.oversample(rows, 3.0, key_cols=["txn_id"]).collect()}
    assert labels == {0, 1}


def test_table_without_a_model_input_is_refused(spark, sf001, tmp_path):
    payments(spark, sf001).drop("amount").write.parquet(str(tmp_path / "payments.parquet"))
    with pytest.raises(ValueError, match="amount"):
        catalog.train_catalog(spark, str(tmp_path))
