"""The daily table of requests, and scores of several models side by side."""

from __future__ import annotations

import pytest
from conftest import duck
from pyspark.sql import functions as F

from txnrisk.plans import catalog, monitoring

DAILY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM payment_requests)
SELECT CAST(received_at AS DATE) AS day, count(*), count(*) FILTER (WHERE type IS NULL
         OR amount IS NULL OR isnan(amount) OR oldbalanceOrg IS NULL OR isnan(oldbalanceOrg)
         OR newbalanceOrig IS NULL OR isnan(newbalanceOrig) OR oldbalanceDest IS NULL
         OR isnan(oldbalanceDest) OR newbalanceDest IS NULL OR isnan(newbalanceDest)),
       count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN
                        (SELECT type FROM payments WHERE type IS NOT NULL)),
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)
FROM r GROUP BY day ORDER BY day
"""


def test_daily_figures_are_kept_once(spark, sf001, tmp_path):
    table = str(tmp_path / "daily")
    found = sorted(monitoring.monitor_requests(spark, sf001, table).collect())
    want = duck(sf001).execute(DAILY_SQL).fetchall()
    assert [tuple(r)[:4] for r in found] == [r[:4] for r in want]
    assert [r.total_amount for r in found] == pytest.approx([r[4] for r in want])
    scored = catalog.score_records(spark, sf001)
    assert sum(r.alerts for r in found) == scored.where("fraud_prediction = 1").count()
    assert all(0 <= r.mean_probability <= 1 and r.alert_amount <= r.total_amount for r in found)
    assert sorted(monitoring.monitor_requests(spark, sf001, table).collect()) == found
    assert spark.read.parquet(table).count() == len(found)

    later = spark.createDataFrame(found).where(F.col("day") == found[0].day).withColumn("requests", F.lit(1))
    monitoring.update(spark, later, table)
    again = sorted(monitoring.latest(spark, table).collect())
    assert again[0].requests == 1 and again[1:] == found[1:]
    assert spark.read.parquet(table).count() == len(found) + 1


def test_models_side_by_side(spark, sf001):
    scored = catalog.compare_request_scores(spark, sf001).persist()
    per_request = scored.groupBy("request_id").agg(F.count_distinct("model").alias("n"), F.count("*").alias("rows"))
    assert per_request.where("n <> 3 OR rows <> 3").count() == 0
    one = catalog.compare_request_scores(spark, sf001, ["Random Forest"])
    assert one.exceptAll(scored).count() == 0 and one.count() * 3 == scored.count()
    top, _ = catalog.top_model(catalog.fitted_catalog(spark, sf001))
    alone = catalog.score_records(spark, sf001)
    assert scored.where(F.col("model") == top).drop("model").select(alone.columns).exceptAll(alone).count() == 0
    with pytest.raises(ValueError, match="no model Oracle"):
        catalog.compare_request_scores(spark, sf001, ["Oracle"])
