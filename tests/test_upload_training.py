"""Small-table classifiers against brute force and MLlib, and training on uploads."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import small_models
from txnrisk.plans import files, upload_training

HEADER = "type,amount,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest,isFraud"


def made_up_file(seed: int, rows: int, frauds: int, header: str = HEADER) -> str:
    """An invented payment file in which frauds are mostly large transfers that empty the sender."""
    rng = np.random.default_rng(seed)
    lines = [header]
    for k in range(rows):
        fraud = k < frauds
        amount = round(float(rng.lognormal(7 if fraud else 5, 1)), 2)
        old = amount if fraud and rng.random() < 0.9 else round(float(rng.lognormal(7, 1)), 2)
        kind = "TRANSFER" if fraud else rng.choice(["PAYMENT", "CASH_OUT", "TRANSFER", ""])
        lines.append(f"{kind},{amount},{old},{max(old - amount, 0):.2f},{'' if k % 9 == 0 else 5},0,{int(fraud)}")
    return "\n".join(lines)


UPLOADS = "upload_id long, uploaded_at timestamp, file_name string, purpose string, content string"


def table(spark, contents):
    return spark.createDataFrame([(k, None, "f.csv", "train", c) for k, c in contents.items()], UPLOADS)


def test_trees_take_the_best_split():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 6, (60, 3)).astype(float), rng.integers(0, 2, 60)
    one = np.ones(60)
    tree, leaf = small_models._grow(small_models.Bins(x), np.arange(60), y.astype(float), one, one, 1, 1, 3, rng)

    def error(right):
        return sum(y[s].var() * s.sum() for s in (right, ~right) if s.any())

    best = min(error(x[:, f] > t) for f in range(3) for t in range(6))
    assert error(leaf == leaf.max()) == pytest.approx(best)
    assert error(x[:, tree["feature"][0]] > tree["threshold"][0]) == pytest.approx(best)


def test_models_tell_classes_apart_and_survive_packing():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 4))
    y = ((x[:, 0] + x[:, 1] ** 2 > 2.5) & (rng.random(3000) < 0.95)).astype(int)
    for name, fit in small_models.FITS.items():
        model = fit(x[:2000], y[:2000])
        p = small_models.probabilities(small_models.unpacked(small_models.packed(model)), x[2000:])
        assert ((0 <= p) & (p <= 1)).all()
        auc = upload_training.measured(y[2000:], p)["auc"]
        assert auc > (0.7 if name == "Logistic Regression" else 0.95)


def test_logistic_regression_is_at_its_minimum():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((200, 3))
    y = (x[:, 0] + rng.standard_normal(200) > 1).astype(int)
    w = small_models.fit_logistic(x, y)["coefficients"]
    p = small_models.probabilities({"coefficients": w}, x)
    slope = np.column_stack([x, np.ones(200)]).T @ (small_models.balanced(y) * (p - y))
    assert slope + np.append(w[:3], 0) == pytest.approx(np.zeros(4), abs=1e-6)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    raw = table(spark, {1: made_up_file(1, 6000, 600), 2: made_up_file(2, 400, 80), 3: made_up_file(3, 9, 1),
                        4: made_up_file(4, 30, 0), 5: "amount,isFraud\n1,1\n2,0", 6: "",
                        7: made_up_file(7, 20, 5) + "\nPAYMENT,1,1,1,1,1,2"})
    result = upload_training.train_uploads(spark, raw, f"{folder}/all", large_rows=5000)
    return raw, folder, {(r.upload_id, r.model): r for r in result.collect()}


def test_each_good_upload_has_three_ranked_models(spark, trained):
    _, folder, rows = trained
    assert {u for u, _ in rows} == {1, 2, 3} and len(rows) == 9
    for upload in (1, 2, 3):
        own = [r for (u, _), r in rows.items() if u == upload]
        want = sorted(own, key=lambda r: (r.auc is None, -(r.auc or 0), -(r.f1 or 0), r.model))
        assert [r["rank"] for r in want] == [1, 2, 3]
    assert {(r.test_rows, r.test_fraud) for (u, _), r in rows.items() if u == 1} == {(1200, 120)}
    assert {(r.test_rows, r.test_fraud) for (u, _), r in rows.items() if u == 2} == {(80, 16)}
    assert all(rows[2, m].auc > 0.9 for m in small_models.FITS)
    refused = {r.upload_id: r.fault for r in spark.read.parquet(f"{folder}/all/refused").collect()}
    assert refused.keys() == {4, 5, 6, 7} and refused[4] == "only one class"
    assert refused[5].startswith("missing columns: type, oldbalanceOrg") and refused[7].startswith("labels other")


def test_large_and_small_uploads_get_the_same_test_rows_and_similar_models(spark, trained):
    raw, folder, rows = trained
    alone = upload_training.train_uploads(spark, raw.where("upload_id = 1"), f"{folder}/alone")
    for r in alone.collect():
        by_mllib = rows[1, r.model]
        assert (r.test_rows, r.test_fraud) == (by_mllib.test_rows, by_mllib.test_fraud)
        assert r.auc == pytest.approx(by_mllib.auc, abs=0.01)
        assert r.accuracy == pytest.approx(by_mllib.accuracy, abs=0.01)


def test_other_uploads_never_change_an_upload(spark, trained):
    raw, folder, rows = trained
    for r in upload_training.train_uploads(spark, raw.where("upload_id = 2"), f"{folder}/two").collect():
        assert r == rows[2, r.model]


def test_kept_models_score_new_payments(spark, trained, sf001):
    _, folder, _ = trained
    fits = spark.read.parquet(f"{folder}/all/small")
    payments = spark.read.parquet(f"{sf001}/payment_requests.parquet").withColumn("type", F.lit(None).cast("string"))
    for model in small_models.FITS:
        scored = upload_training.score_with_upload(fits, 2, model, payments)
        found = scored.agg(F.count_if(F.col("fraud_probability").between(0, 1)), F.count("*")).first()
        assert found[0] == found[1] == payments.count()
        assert scored.columns[:len(payments.columns)] == payments.columns
    with pytest.raises(ValueError):
        upload_training.score_with_upload(fits, 4, "Random Forest", payments)


def test_uploads_of_a_table(spark, sf001):
    found = upload_training.train_from_upload(spark, sf001).collect()
    good = files.upload_check(spark, sf001).where("purpose = 'train' AND ready").select("upload_id").collect()
    assert sorted(r.upload_id for r in found) == sorted([r.upload_id for r in good] * 3)
