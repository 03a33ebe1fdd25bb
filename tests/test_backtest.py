"""The weekly backtest: its counts, its laws, and later weeks that change nothing."""

from __future__ import annotations

import pytest
from conftest import duck
from pyspark.sql import functions as F

from txnrisk.plans import backtest
from txnrisk.sources.tables import payments

COUNTS_SQL = """
WITH clean AS (SELECT DISTINCT txn_id, (step - 1) // 168 + 1 AS week, isFraud FROM payments
               WHERE NOT (COLUMNS(*) IS NULL) AND NOT isnan(amount) AND isFraud IN (0, 1)),
weeks AS (SELECT week, count(*) AS n, sum(isFraud) AS fraud FROM clean GROUP BY week)
SELECT w.week, sum(e.n), sum(e.fraud), any_value(w.n), any_value(w.fraud)
FROM weeks w JOIN weeks e ON e.week < w.week GROUP BY w.week ORDER BY w.week
"""


@pytest.fixture(scope="module")
def tested(spark, sf01):
    return backtest.backtest_by_week(spark, sf01).collect()


def test_rows_and_quality(tested, sf01):
    want = [tuple(map(int, r)) for r in duck(sf01).execute(COUNTS_SQL).fetchall()]
    for model in ("Decision Tree", "Logistic Regression", "Random Forest"):
        own = sorted((r for r in tested if r.model == model), key=lambda r: r.week)
        assert [(r.week, r.train_rows, r.train_fraud, r.test_rows, r.test_fraud) for r in own] == want
    for r in tested:
        assert r.train_fraud < 100 or r.test_fraud < 20 or r.auc >= 0.8
        assert all(0 <= x <= 1 for x in (r.precision, r.recall, r.f1, r.auc) if x is not None)


def test_a_later_week_changes_no_earlier_row(spark, sf01, tested, tmp_path):
    earlier = payments(spark, sf01).where("step <= 504")
    found = backtest.backtest(earlier, str(tmp_path / "run")).collect()
    assert {r.week for r in found} == {2, 3}
    assert sorted(found) == sorted(r for r in tested if r.week <= 3)


def test_weeks_without_both_classes_before_them_have_no_metrics(spark, sf001, tmp_path):
    raw = payments(spark, sf001)
    no_early_fraud = raw.where("step > 336 OR isFraud = 0")
    found = backtest.backtest(no_early_fraud, str(tmp_path / "some")).collect()
    for r in found:
        assert (r.f1 is None) == (r.week <= 3) and (r.train_fraud == 0) == (r.week <= 3)
    found = backtest.backtest(raw.withColumn("isFraud", F.lit(0)), str(tmp_path / "none")).collect()
    assert {r.week for r in found} == {2, 3, 4, 5} and {r.auc for r in found} == {None}
    assert backtest.backtest(raw.where("step < 100"), str(tmp_path / "one")).count() == 0
