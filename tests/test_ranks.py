"""The distributed rank helpers against brute force on small tables with
ties; tiny limits force the narrowing rounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.columns import keyed_uniform
from txnrisk.functions.ranks import cumulative_below, flag_first_k


@pytest.mark.parametrize("buckets,edge_limit", [(4096, 1_000_000), (4, 1_000_000), (4, 5)])
def test_flag_first_k_picks_smallest_per_group(spark, buckets, edge_limit):
    df = spark.range(3000).withColumn("g", (F.col("id") % 3).cast("int")) \
        .withColumn("u", keyed_uniform("t", 1, ["id"]))
    k = {(0,): 17, (1,): 0, (2,): 999}
    got = flag_first_k(df, "u", k, ["g"], tie_cols=["id"], buckets=buckets,
                       edge_limit=edge_limit)
    picked = {(r["g"], r["id"]) for r in got.where("selected").collect()}
    assert got.count() == 3000
    pdf = df.toPandas()
    want = set()
    for g, kk in k.items():
        part = pdf[pdf.g == g[0]].sort_values(["u", "id"]).head(kk)
        want |= {(g[0], i) for i in part.id}
    assert picked == want


def test_cumulative_below_matches_prefix_sums(spark):
    rng = np.random.default_rng(3)
    rows = [(m, float(s), int(rng.integers(0, 5)))
            for m in ("x", "y") for s in np.unique(np.round(rng.random(300), 3))]
    df = spark.createDataFrame(rows, "m string, s double, c long")
    got = {(r["m"], r["s"]): r["c_below"]
           for r in cumulative_below(df, ["m"], "s", ["c"], 2, len(rows),
                                     rows_per_bucket=100, min_buckets=3).collect()}
    for m in ("x", "y"):
        run = 0
        for _, s, c in sorted(r for r in rows if r[0] == m):
            assert got[(m, s)] == run
            run += c
