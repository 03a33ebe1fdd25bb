"""Exact quantiles by counting against sorting, and the plan of a counting pass."""

from __future__ import annotations

import contextlib
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.quantiles import exact_quantiles, range_counts

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def test_groups_and_columns_match_sorting(spark):
    rng = random.Random(7)

    def value():
        return rng.choice([0.0, -0.0, 1.5, -math.inf, -rng.random(), 5e-324, rng.lognormvariate(3, 9), None,
                           math.nan])

    rows = [(g, value(), value(), None) for g in ("a", "b", None) for _ in range(500)] + [("c", 4.0, None, None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double, w double, x double"),
                            ["v", "w", "x"], PROBS, "g")
    for g in ("a", "b", None, "c"):
        for place, column in enumerate(["v", "w", "x"], 1):
            numbers = sorted(r[place] for r in rows if r[0] == g and r[place] is not None
                             and not math.isnan(r[place]))
            if not numbers:
                assert column not in found[g]
                continue
            n, quantiles = found[g][column]
            assert n == len(numbers)
            for p, q in zip(PROBS, quantiles):
                below, above = (numbers[f(p * (n - 1))] for f in (math.floor, math.ceil))
                if math.isfinite(below):
                    assert q == pytest.approx(below + p * (n - 1) % 1 * (above - below), rel=1e-12)


def test_more_than_a_million_rows(spark, tmp_path):
    size = 1_200_000
    draws = F.randn(3) * 1000
    spark.range(0, size, 1, 6).select(
        draws.alias("plain"), F.round(F.exp(F.randn(5) * 4), 2).alias("money"),
        F.when(F.rand(9) < 0.7, 0.0).otherwise(F.rand(1)).alias("mostly_zero"),
        (1e9 + F.rand(2) * 1e-3).alias("close")).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    found = exact_quantiles(df, df.columns, PROBS)[0]
    rows = df.toPandas()
    for column in df.columns:
        assert found[column][0] == size
        assert found[column][1] == pytest.approx(list(np.quantile(rows[column], PROBS)), rel=1e-12)


def test_a_pass_neither_joins_nor_copies_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "g int, v double, w double")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        range_counts(df, ["v", "w"], "g").explain()
    assert "MapInArrow" in out.getvalue()
    for step in ("Join", "Generate", "Expand", "Window"):
        assert step not in out.getvalue()


def test_many_wide_ranges_share_the_parts_of_a_pass(spark):
    df = spark.range(1, 100_001, 1, 3).select(F.col("id").cast("double").alias("v"), F.lit(1.0).alias("w"))
    found = sorted(tuple(r) for r in range_counts(df, ["v", "w"]).where("column = 0").select("low", "high", "n").collect())
    ends = np.linspace(found[0][0], found[-1][1], 32).astype(np.int64).tolist()
    wide = [(low, high - 1, 0) for low, high in zip(ends, ends[1:-1] + [ends[-1] + 1])]
    finer = range_counts(df, ["v", "w"], wide={(0, 0): wide}).toPandas()
    assert finer["n"].sum() == 100_000 and set(finer["column"]) == {0}
    assert len(finer) <= 31 * 256


def test_empty_table(spark):
    assert exact_quantiles(spark.createDataFrame([], "v double"), ["v"], [0.5]) == {}
