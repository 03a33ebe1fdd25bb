"""Approximate and fitted-feature jobs against brute-force computations in
pandas: the binned density within its bound, approximate medians within
their rank bound, and the whole preprocessing of scoring requests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from txnrisk.functions.columns import FEATURE_COLUMNS
from txnrisk.operators import profile
from txnrisk.plans import catalog, profiling
from txnrisk.sources.tables import payment_requests, payments


def test_binned_density_within_one_percent_of_peak(spark, sf01):
    exact = {(r[0], round(r[1], 6)): r[2]
             for r in profiling.balance_diff_density(spark, sf01).collect()}
    binned = {(r[0], round(r[1], 6)): r[2]
              for r in profiling.binned_balance_density(spark, sf01).collect()}
    assert exact.keys() == binned.keys()
    for c in {k[0] for k in exact}:
        peak = max(v for k, v in exact.items() if k[0] == c)
        for k, v in exact.items():
            if k[0] == c:
                assert abs(binned[k] - v) <= 0.01 * peak


@pytest.mark.parametrize("spread", [1.0, 1e3, 1e7])
def test_density_equals_the_sum_of_all_kernels(spark, spread):
    """From bandwidths far below the distance of grid points to ones beyond the whole grid."""
    rng = np.random.default_rng(3)
    values = {0: np.concatenate([rng.standard_normal(3000) * spread, np.full(500, 2763.8)]),
              1: rng.exponential(spread, 200) + 1e4}
    df = spark.createDataFrame([(c, float(v)) for c, own in values.items() for v in own]
                               + [(2, 5.0), (2, 5.0)], "isFraud int, balanceOrig_diff double")
    found = profile.balance_diff_density(df).toPandas()
    assert set(found["isFraud"]) == {0, 1}
    for c, own in values.items():
        h = own.std(ddof=1) * len(own) ** -0.2
        x = found[found["isFraud"] == c].sort_values("x")
        want = np.exp(-((x["x"].to_numpy()[:, None] - own) / h) ** 2 / 2).sum(axis=1) / (
            3702 * h * np.sqrt(2 * np.pi))
        assert len(x) == 200 and np.abs(x["density"] - want).max() <= 1e-9 * max(want.max(), 1e-30)


def _training_features(spark, tables):
    train = payments(spark, tables).where("isFraud IS NOT NULL").dropDuplicates().toPandas()
    req = payment_requests(spark, tables).dropDuplicates(["request_id"]).toPandas()
    mean = train["amount"].dropna().mean()

    def derive(df):
        out = df[["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                  "newbalanceDest"]].astype(float).copy()
        out["balanceOrig_diff"] = df["oldbalanceOrg"] - df["newbalanceOrig"]
        out["balanceDest_diff"] = df["newbalanceDest"] - df["oldbalanceDest"]
        out["is_zero_balance"] = (df["newbalanceOrig"] == 0).astype(float)
        out["is_large_amount"] = (df["amount"] > mean).astype(float)
        return out
    return train, req, derive(train), derive(req)


def test_approx_medians_within_rank_bound(spark, sf01):
    _, req, tf, _ = _training_features(spark, sf01)
    got = catalog.approx_median_impute(spark, sf01).toPandas().set_index("request_id")
    raw = req.set_index("request_id")
    for c in FEATURE_COLUMNS:
        vals = np.sort(tf[c].dropna().to_numpy())
        n = len(vals)
        lo = vals[max(0, int(np.floor((n - 1) / 2 - 0.001 * n)))]
        hi = vals[min(n - 1, int(np.ceil((n - 1) / 2 + 0.001 * n)))]
        missing = raw.index[raw[c].isna()] if c in raw else []
        for rid in missing:
            assert lo <= got.loc[rid, c] <= hi
    assert not got.isna().any().any()


def test_preprocess_matches_pandas(spark, sf01):
    train, req, tf, rf = _training_features(spark, sf01)
    med = tf.median()
    filled_t = tf.fillna(med)
    mu, sd = filled_t.mean(), filled_t.std(ddof=0)
    scaled = (rf.fillna(med) - mu) / sd.replace(0, np.nan)
    scaled = scaled.fillna(0.0)
    types = train["type"].dropna()
    counts = types.value_counts()
    mode = sorted(counts[counts == counts.max()].index)[0]
    cats = sorted(types.unique())
    t = req["type"].fillna(mode)
    onehot = np.stack([(t == c).to_numpy(dtype=float) for c in cats], axis=1)
    want = pd.DataFrame(np.hstack([scaled[FEATURE_COLUMNS].to_numpy(), onehot]),
                        index=req["request_id"])
    got = catalog.preprocess(spark, sf01).toPandas().set_index("request_id")
    for rid, row in want.iterrows():
        assert np.allclose(np.array(got.loc[rid, "features"]), row.to_numpy(), rtol=1e-9,
                           atol=1e-9), rid
