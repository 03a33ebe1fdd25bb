"""Reproducible sampling, resampling, class weights and splits.

Every random choice is a keyed uniform number (a hash of a salt, a seed and the
row's key), so results do not depend on partitioning, task retries or row
order, and a lost executor recomputes exactly the same rows. Exact-count
selections (the 30,000-row cap, exact split sizes) use the interval-narrowing
first-k helper, which never ranks a whole class in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import LABEL, keyed_uniform
from txnrisk.functions.quantiles import exact_quantiles
from txnrisk.functions.ranks import flag_first_k

SEED = 42


def _keys(df: DataFrame, key_cols: Sequence[str] | None) -> list[str]:
    return list(key_cols) if key_cols else list(df.columns)


def uniform(df: DataFrame, salt: str, seed: int = SEED,
            key_cols: Sequence[str] | None = None):
    return keyed_uniform(salt, seed, _keys(df, key_cols))


def bernoulli_sample(df: DataFrame, p: float, seed: int = SEED,
                     key_cols: Sequence[str] | None = None, salt: str = "sample") -> DataFrame:
    """Keep each row with probability p, decided by its key alone."""
    return df.where(uniform(df, salt, seed, key_cols) < F.lit(p))


def limit_rows(df: DataFrame, n: int, order_cols: Sequence[str] | None = None) -> DataFrame:
    """Any n rows, the same on every run: the first n in key order.

    Spark plans this as a per-partition top-n followed by a merge of at most
    n rows per partition, so no task holds more than the partitions' top n.
    """
    cols = list(order_cols) if order_cols else list(df.columns)
    return df.orderBy(*cols).limit(n)


def undersample(df: DataFrame, p: float, seed: int = SEED,
                key_cols: Sequence[str] | None = None, label: str = LABEL,
                salt: str = "sample") -> DataFrame:
    """All fraud rows and each normal row with probability p; one filter."""
    u = uniform(df, salt, seed, key_cols)
    return df.where((F.col(label) == 1) | ((F.col(label) == 0) & (u < F.lit(p))))


def undersample_capped(df: DataFrame, p: float, cap: int, seed: int = SEED,
                       key_cols: Sequence[str] | None = None, label: str = LABEL,
                       salt: str = "sample") -> DataFrame:
    """All fraud rows and each normal row with probability p, at most ``cap``
    normal rows (those with the smallest draws).

    The input is read more than once; pass a persisted or written table.
    """
    keys = _keys(df, key_cols)
    u = keyed_uniform(salt, seed, keys)
    fraud = df.where(F.col(label) == 1)
    normal = df.where((F.col(label) == 0) & (u < F.lit(p)))
    if normal.count() <= cap:
        return fraud.unionByName(normal)
    ranked = flag_first_k(normal.withColumn("_u", u / F.lit(p)), "_u", cap,
                          tie_cols=keys, flag="_keep")
    kept = ranked.where("_keep").drop("_u", "_keep")
    return fraud.unionByName(kept)


def oversample(df: DataFrame, ratio: float, seed: int = SEED,
               key_cols: Sequence[str] | None = None, label: str = LABEL,
               salt: str = "oversample") -> DataFrame:
    """Keep normal rows once; repeat each fraud row floor(r) times plus once
    more with probability frac(r), so each has mean r copies independently.

    Copies are made by a per-row explode: no shuffle and no join.
    """
    whole = math.floor(ratio)
    frac = ratio - whole
    u = uniform(df, salt, seed, key_cols)
    copies = F.lit(whole) + F.when(u < F.lit(frac), 1).otherwise(0)
    normal = df.where(F.col(label) == 0)
    fraud = (df.where(F.col(label) == 1)
             .withColumn("_copies", copies)
             .where(F.col("_copies") > 0)
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
             .drop("_copies", "_copy"))
    return normal.unionByName(fraud)


def ratio_weights(df: DataFrame, ratio: float | None, label: str = LABEL,
                  out: str = "classWeight") -> DataFrame:
    """Fraud rows weigh the normal-to-fraud ratio; all others weigh 1."""
    r = F.lit(None).cast("double") if ratio is None else F.lit(float(ratio))
    return df.withColumn(out, F.when(F.col(label) == 1, r).otherwise(F.lit(1.0)))


def balanced_weights(df: DataFrame, counts: dict[int, int], label: str = LABEL,
                     out: str = "classWeight") -> DataFrame:
    """Each row weighs n / (2 * n_c), n_c being its class's rows."""
    n = sum(counts.values())
    expr = None
    for c, nc in counts.items():
        w = F.lit(n / (2.0 * nc))
        cond = F.col(label).isNull() if c is None else F.col(label) == F.lit(c)
        expr = F.when(cond, w) if expr is None else expr.when(cond, w)
    return df.withColumn(out, expr if expr is not None else F.lit(None).cast("double"))


def label_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per label value (a small fitted table)."""
    return {r[label]: r["n"] for r in
            df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


class OneClassError(ValueError):
    """The labels to train on aren't exactly 0 and 1."""


def require_two_classes(counts: dict[int, int]) -> None:
    """Refuse to train unless the labels are exactly 0 and 1, both present."""
    labels = {c for c, n in counts.items() if c is not None and n > 0}
    if labels != {0, 1}:
        raise OneClassError(f"training needs labels 0 and 1, found {sorted(labels)}")


def round_half_up(x: float) -> int:
    return int(math.floor(x + 0.5))


def random_split(df: DataFrame, test_fraction: float = 0.2, seed: int = SEED,
                 key_cols: Sequence[str] | None = None, out: str = "split",
                 salt: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test'; exactly round(f * n) rows, those with
    the smallest draws, go to test.

    The input is read twice (count, then tag); pass a persisted or written
    table.
    """
    keys = _keys(df, key_cols)
    n = df.count()
    k = round_half_up(test_fraction * n)
    tagged = flag_first_k(df.withColumn("_u", keyed_uniform(salt, seed, keys)), "_u", k,
                          tie_cols=keys, flag="_test")
    return (tagged.withColumn(out, F.when(F.col("_test"), "test").otherwise("train"))
            .drop("_u", "_test"))


def smallest_draws(df: DataFrame, fraction: float, key_cols: Sequence[str], seed: int = SEED,
                   salt: str = "split") -> Column:
    """A condition on single rows that round(f * n) rows of ``df`` meet: those that
    :func:`random_split` tests on. The draw that parts them is found by counting, so
    no row is written, moved or ranked. The table is read several times."""
    u, n = keyed_uniform(salt, seed, key_cols), df.count()
    k = round_half_up(fraction * n)
    if k in (0, n):
        return F.lit(k > 0)
    # Half way between the last draw inside and the first one outside.
    _, (bound,) = exact_quantiles(df.select(u.alias("u")), ["u"], [(k - 0.5) / (n - 1)])[0]["u"]
    return u < F.lit(bound)


def row_split(df: DataFrame, test_fraction: float = 0.2, seed: int = SEED,
              key_cols: Sequence[str] | None = None, out: str = "split",
              salt: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test' by its own draw, so that a row keeps its
    side whatever other rows the table has."""
    test = uniform(df, salt, seed, key_cols) < F.lit(test_fraction)
    return df.withColumn(out, F.when(test, "test").otherwise("train"))


def stratified_split(df: DataFrame, test_fraction: float = 0.2, seed: int = SEED,
                     key_cols: Sequence[str] | None = None, label: str = LABEL,
                     out: str = "split", salt: str = "split") -> DataFrame:
    """round(f * n_c) test rows per label (halves up) when every label has at
    least two rows; otherwise ceil(f * n) test rows regardless of label."""
    keys = _keys(df, key_cols)
    counts = label_counts(df, label)
    u = keyed_uniform(salt, seed, keys)
    if counts and min(counts.values()) >= 2:
        k = {(c,): round_half_up(test_fraction * nc) for c, nc in counts.items()}
        tagged = flag_first_k(df.withColumn("_u", u), "_u", k, group_cols=[label],
                              tie_cols=keys, flag="_test")
    else:
        total = sum(counts.values())
        tagged = flag_first_k(df.withColumn("_u", u), "_u",
                              math.ceil(test_fraction * total - 1e-9),
                              tie_cols=keys, flag="_test")
    return (tagged.withColumn(out, F.when(F.col("_test"), "test").otherwise("train"))
            .drop("_u", "_test"))
