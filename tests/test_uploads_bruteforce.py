"""Upload jobs against a plain-Python reading of the same files (Python's
csv module and float parsing), over every file of the test tables."""

from __future__ import annotations

import csv
import io
import re

import pytest

from txnrisk.plans import files
from txnrisk.sources.tables import csv_uploads

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
REQUIRED = ["type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
            "newbalanceDest"]


def parse(content: str):
    text = content[1:] if content.startswith("﻿") else content
    lines = [ln for ln in re.split(r"\r?\n", text) if ln != ""]
    if not lines:
        return None, []
    rows = [next(csv.reader(io.StringIO(ln))) if ln else [] for ln in lines]
    return rows[0], rows[1:]


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.match(t) else None


@pytest.fixture(scope="module", params=["sf01", "odd"])
def uploaded(request, spark):
    tables = request.getfixturevalue(request.param)
    rows = csv_uploads(spark, tables).collect()
    return tables, {r.upload_id: (r.purpose, *parse(r.content)) for r in rows}


def test_scan(spark, uploaded):
    tables, parsed = uploaded
    want = {}
    for uid, (_, header, data) in parsed.items():
        for i, fields in enumerate(data, 1):
            for j, name in enumerate(header, 1):
                want[(uid, i, j)] = (name, fields[j - 1] if j - 1 < len(fields) else None)
    got = {(r.upload_id, r.line_no, r.column_pos): (r.column_name, r.value)
           for r in files.csv_scan(spark, tables).collect()}
    assert got == want


def test_infer_types(spark, uploaded):
    tables, parsed = uploaded
    want = {}
    for uid, (_, header, data) in parsed.items():
        for j, name in enumerate(header):
            vals = [f[j] for f in data if j < len(f) and f[j] != ""]
            if not vals:
                kind = "string"
            elif all(INTEGER.match(v) and -2**31 <= int(v) < 2**31 for v in vals):
                kind = "int"
            elif all(INTEGER.match(v) and -2**63 <= int(v) < 2**63 for v in vals):
                kind = "bigint"
            elif all(DECIMAL.match(v) or v == "NaN" for v in vals):
                kind = "double"
            else:
                kind = "string"
            want[(uid, j + 1)] = kind
    got = {(r.upload_id, r.column_pos): r.inferred_type
           for r in files.csv_infer_types(spark, tables).collect()}
    assert got == want


def test_coerce_and_labels(spark, uploaded):
    tables, parsed = uploaded
    got = {(r.upload_id, r.line_no): r for r in files.coerce_types(spark, tables).collect()}
    labels = {(r.upload_id, r.line_no): r.isFraud for r in files.clean_label(spark, tables).collect()}
    want_labels = {}
    for uid, (_, header, data) in parsed.items():
        for i, fields in enumerate(data, 1):
            def field(name):
                if name not in header:
                    return None
                j = header.index(name)
                return fields[j] if j < len(fields) else None
            row = got[(uid, i)]
            t = field("type")
            assert row.type == (t if t else None)
            for c in REQUIRED[1:]:
                assert getattr(row, c) == number(field(c)), (uid, i, c)
            if "isFraud" in header:
                v = number(field("isFraud"))
                if v is not None:
                    want_labels[(uid, i)] = int(v)
    assert labels == want_labels


def test_summaries(spark, uploaded):
    tables, parsed = uploaded
    report = {r.upload_id: r for r in files.upload_check(spark, tables).collect()}
    for uid, (purpose, header, data) in parsed.items():
        needed = REQUIRED + (["isFraud"] if purpose == "train" else [])
        missing = [c for c in needed if header is None or c not in header]
        r = report[uid]
        assert r.missing == missing and r.data_rows == len(data)
        labels = set()
        if header and "isFraud" in header:
            j = header.index("isFraud")
            values = [number(f[j] if j < len(f) else None) for f in data]
            assert r.fraud_rows == int(sum(v or 0.0 for v in values))
            labels = {int(v) for v in values if v is not None}
        else:
            assert r.fraud_rows is None
        if purpose == "score":
            assert r.ready == (not missing)
        elif purpose == "train":
            assert r.ready == (not missing and labels == {0, 1})
        else:
            assert r.ready is False
