"""Reading of plain CSV payment logs. The payments are made up for the test."""

from __future__ import annotations

import pytest

from txnrisk.operators import cleaning
from txnrisk.sources.tables import read_payment_log

HEADER = ("type,step,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,"
          "newbalanceDest,isFraud,isFlaggedFraud,memo")


def _log(folder, lines):
    path = folder / "log.csv"
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(path)


def test_columns_by_name_and_equal_lines_once(spark, tmp_path):
    path = _log(tmp_path, [
        " TRANSFER,1,10.5,C1,20,9.5,C2,0,10.5,1,0,first",
        " TRANSFER,1,10.5,C1,20,9.5,C2,0,10.5,1,0,again",
        " TRANSFER,1,10.5,C3,20,9.5,C2,0,10.5,1,0,another sender",
        "PAYMENT,2,,C1,20,9.5,M2,0,0,0,0,no amount",
        "PAYMENT,2,NaN,C1,20,9.5,M2,0,0,0,0,not a number",
        "PAYMENT,2,lots,C1,20,9.5,M2,0,0,0,0,text",
    ])
    log = read_payment_log(spark, path)
    assert log.count() == 6
    kept = cleaning.clean_payments(log, ["type", "amount", "isFraud"]).collect()
    assert [(r.type, r.amount, r.isFraud) for r in kept] == [(" TRANSFER", 10.5, 1)] * 2
    assert len({r.txn_id for r in kept}) == 2


def test_a_log_without_a_needed_column_is_refused(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(HEADER.replace("amount,", "") + "\n")
    with pytest.raises(ValueError, match="amount"):
        read_payment_log(spark, str(path))
