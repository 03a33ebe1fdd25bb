"""Parsing and validating uploaded CSV files, on hand-built files with the
awkward cases: byte-order mark, CRLF ends, quoted commas and quotes, short
lines, blank lines, padded and oddly written numbers and labels."""

from __future__ import annotations

import datetime as dt

import pytest

from txnrisk.plans import files
from txnrisk.sources import csv_sink, uploads
from txnrisk.sources.tables import PAYMENTS_SCHEMA, UPLOADS_SCHEMA, read_payment_log

# Made-up upload contents for the tests.
TRAIN = ("﻿type,amount,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest,isFraud,memo\r\n"
         'TRANSFER,100,200,100,0,100,1,"says ""hi"", twice"\r\n'
         "\r\n"
         'CASH_OUT," 1e3 ",n/a,0,5,"1,234.50",0.0,\r\n'
         "PAYMENT,NaN,1,1\r\n"
         "TRANSFER,7,8,1,0,7,unknown,x\n")
SCORE = ("amount,type,oldbalanceorg,newbalanceOrig,oldbalanceDest,newbalanceDest\n"
         "5,CASH_IN,1,2,3,4\n")
ONE_CLASS = ("type,amount,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest,isFraud\n"
             "DEBIT,1,2,3,4,5,0\nDEBIT,1,2,3,4,5,0\nDEBIT,2,2,3,4,5,2\n")


@pytest.fixture(scope="module")
def table(spark):
    when = dt.datetime(2026, 3, 1)
    rows = [(1, when, "a.csv", "train", TRAIN), (2, when, "b.csv", "score", SCORE),
            (3, when, "c.csv", "train", ONE_CLASS)]
    return spark.createDataFrame(rows, UPLOADS_SCHEMA)


def test_scan_cells(table):
    cells = {(r.upload_id, r.line_no, r.column_pos): (r.column_name, r.value)
             for r in uploads.scan(table).collect()}
    assert cells[(1, 1, 1)] == ("type", "TRANSFER")
    assert cells[(1, 1, 8)] == ("memo", 'says "hi", twice')
    assert cells[(1, 2, 2)] == ("amount", " 1e3 ")
    assert cells[(1, 2, 6)] == ("newbalanceDest", "1,234.50")
    assert cells[(1, 2, 8)] == ("memo", "")
    assert cells[(1, 3, 5)] == ("oldbalanceDest", None)
    assert len([k for k in cells if k[0] == 1]) == 4 * 8
    assert len([k for k in cells if k[0] == 2]) == 1 * 6


def test_infer_types(table):
    kinds = {(r.upload_id, r.column_name): r.inferred_type
             for r in uploads.infer_types(table).collect()}
    assert kinds[(1, "type")] == "string"
    assert kinds[(1, "amount")] == "string"          # padded " 1e3 " is text
    assert kinds[(1, "oldbalanceOrg")] == "string"   # n/a
    assert kinds[(1, "newbalanceOrig")] == "int"
    assert kinds[(1, "isFraud")] == "string"
    assert kinds[(3, "isFraud")] == "int"
    assert kinds[(2, "amount")] == "int"


def test_coerce(table):
    got = {(r.upload_id, r.line_no): r for r in uploads.coerce(table).collect()}
    assert got[(1, 2)].amount == 1000.0
    assert got[(1, 2)].oldbalanceOrg is None
    assert got[(1, 2)].newbalanceDest is None
    assert got[(1, 3)].amount is None and got[(1, 3)].oldbalanceDest is None
    assert got[(2, 1)].oldbalanceOrg is None          # header spells it in lower case
    assert got[(2, 1)].type == "CASH_IN"


def test_labels_summary_and_checks(spark, table):
    labels = {(r.upload_id, r.line_no): r.isFraud for r in uploads.usable_labels(table).collect()}
    assert labels == {(1, 1): 1, (1, 2): 0, (3, 1): 0, (3, 2): 0, (3, 3): 2}
    checks = {r.upload_id: r for r in uploads.label_checks(table).collect()}
    assert checks[1].can_train and not checks[1].can_stratify
    assert checks[3].distinct_labels == 2 and not checks[3].can_train
    missing = {r.upload_id: r.missing for r in uploads.required_missing(table).collect()}
    assert missing == {1: [], 2: ["oldbalanceOrg"], 3: []}
    sums = {r.upload_id: (r.rows, r.fraud_rows) for r in uploads.fraud_sums(table).collect()}
    assert sums == {1: (4, 1), 3: (3, 2)}


def test_upload_jobs_on_tables(spark, sf01):
    report = files.upload_check(spark, sf01).collect()
    assert report and all(r.ready is not None for r in report)
    scanned = files.csv_scan(spark, sf01)
    assert scanned.select("upload_id", "line_no", "column_pos").distinct().count() == \
        scanned.count()


def test_csv_sink_round_trip(spark, sf01):
    from txnrisk.sources.tables import payment_requests
    original = payment_requests(spark, sf01)
    back = files.csv_sink(spark, sf01)
    assert back.columns == original.columns
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_csv_sink_writes_utc_timestamps(spark, sf001):
    import glob
    from txnrisk.sources import csv_sink
    from txnrisk.sources.tables import payment_requests
    import tempfile
    folder = tempfile.mkdtemp(prefix="csv-test-") + "/out"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        csv_sink.write_csv(payment_requests(spark, sf001).limit(5), folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{folder}/*.csv"))
    stamps = [line.split(",")[1] for line in text.splitlines()[1:] if line]
    assert stamps and all(s.endswith("Z") and len(s.split(".")[1]) == 7 for s in stamps)


def test_read_csv_table_declared_and_inferred(spark, sf001):
    import tempfile
    from txnrisk.sources import csv_sink
    from txnrisk.sources.tables import PAYMENTS_SCHEMA, payments, read_csv_table
    folder = tempfile.mkdtemp(prefix="csv-test-") + "/payments_csv"
    cols = [f.name for f in PAYMENTS_SCHEMA.fields if f.name != "received_at"]
    original = payments(spark, sf001).select(*cols)
    csv_sink.write_csv(original, folder)
    schema = type(PAYMENTS_SCHEMA)([f for f in PAYMENTS_SCHEMA.fields if f.name in cols])
    declared = read_csv_table(spark, folder, schema)
    assert declared.exceptAll(original).count() == 0
    inferred = read_csv_table(spark, folder)
    kinds = dict(inferred.dtypes)
    assert kinds["txn_id"] == "bigint" and kinds["amount"] == "double"
    assert kinds["type"] == "string" and inferred.count() == original.count()


BREAKS = ["a\nb", "a\rb", "a\r\nb", "\n", "a\u2028b\u0085c", ' "x"\n,', "\r"]


def test_sink_keeps_line_breaks_in_texts(spark, tmp_path):
    """Invented texts with every kind of line break."""
    df = spark.createDataFrame([(k, t, None if k else "") for k, t in enumerate(BREAKS)],
                               "id int, text string, rest string")
    csv_sink.write_csv(df, str(tmp_path / "out"))
    assert sorted(csv_sink.read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())


def test_quotes_are_removed_around_line_breaks_within_a_line(spark):
    content = 'type,amount\n"a\rb",1\n"a\u2028b",2\n"\r",3'
    raw = spark.createDataFrame([(1, "score", content)], "upload_id long, purpose string, content string")
    values = {r.line_no: r.value for r in uploads.scan(raw).where("column_pos = 1").collect()}
    assert values == {1: "a\rb", 2: "a\u2028b", 3: "\r"}


def test_payment_log_keeps_line_breaks_in_texts(spark, tmp_path):
    fields = [f.name for f in PAYMENTS_SCHEMA if f.name not in ("txn_id", "received_at")]
    lines = "\r\n".join([",".join(fields), *(f'1,"{t}",5,C1,9,4,C2,0,5,0,0' for t in ("a\nb", "c"))])
    (tmp_path / "log.csv").write_text(lines, newline="")
    rows = read_payment_log(spark, str(tmp_path / "log.csv")).collect()
    assert {(r.type, r.isFlaggedFraud) for r in rows} == {("a\nb", 0), ("c", 0)}
