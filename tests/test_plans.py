"""Plan checks: the jobs stay inside the JVM (no Python UDF in any plan),
filters reach the Parquet scan and scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from txnrisk.plans import evaluation, files, preparation, profiling, resampling
from txnrisk.sources.tables import payments


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    profiling.fraud_by_type, profiling.type_label_counts, preparation.prepare_payments,
    preparation.assemble_features, resampling.stratified_split, resampling.oversample,
    evaluation.roc_auc, evaluation.precision_recall_curve, evaluation.model_comparison,
    files.csv_scan, files.upload_check,
], ids=lambda f: f.__name__)
def test_no_python_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in plan


def test_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(preparation.filter_by_label(spark, sf001))
    assert "EqualTo(isFraud,1)" in plan
    plan = _plan(profiling.fraud_by_type(spark, sf001))
    assert "ReadSchema: struct<type:string,isFraud:int>" in plan


@pytest.mark.parametrize("job,columns", [
    (profiling.type_label_counts, {"txn_id", "type", "isFraud"}),
    (preparation.type_index, {"txn_id", "type"}),
], ids=["type_label_counts", "type_index"])
def test_repeats_are_found_with_the_needed_columns_alone(spark, sf001, job, columns):
    stored = set(payments(spark, sf001).columns)
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", _plan(job(spark, sf001)))
    assert exchanges
    for names in exchanges:
        assert {n.split("#")[0].strip() for n in names.split(",")} & stored <= columns
