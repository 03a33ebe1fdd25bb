"""Distributed rank helpers: first-k selection and prefix sums.

A window ordered over a whole class (or a whole model's scores) runs in one
task, which does not survive a table of billions of rows. These helpers keep
every step partitioned:

* first-k selection narrows, round by round, the interval of a uniform draw
  that holds the k-th row, counting rows per sub-interval in a small table,
  until the interval holds at most a million rows; only those are ranked;
* running sums cut the values into buckets at approximate quantiles (so a
  pile-up of values does not overfill one bucket); totals per bucket form a
  small table whose running sums are broadcast back, and only the rows of one
  bucket are ordered together.

Grouping keys passed here (labels, model names) have few values, and each
helper checks the size of what it broadcasts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096
# Largest small table (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def _group_match(group_cols: Sequence[str], key: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(group_cols, key):
        cond = cond & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
    return cond


def per_group_literal(group_cols: Sequence[str], values: Mapping[tuple, object],
                       default=None) -> Column:
    """A CASE expression giving each group's value from a small driver-side map."""
    expr = None
    for key, val in values.items():
        cond = _group_match(group_cols, key)
        expr = F.when(cond, F.lit(val)) if expr is None else expr.when(cond, F.lit(val))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def _maybe_broadcast(small: DataFrame, bound_rows: int) -> DataFrame:
    return F.broadcast(small) if bound_rows <= BROADCAST_ROW_LIMIT else small


def flag_first_k(df: DataFrame, order_col: str, k: Mapping[tuple, int] | int,
                 group_cols: Sequence[str] = (), tie_cols: Sequence[str] = (),
                 flag: str = "selected", buckets: int = DEFAULT_BUCKETS,
                 edge_limit: int = 1_000_000, max_rounds: int = 6) -> DataFrame:
    """Flag the k rows with the smallest ``order_col`` in each group.

    ``order_col`` must lie in [0, 1) (a keyed uniform number); ``k`` maps each
    group key tuple to its count, or is one count when there are no groups.
    Ties are broken by ``tie_cols``. Rows of groups missing from ``k`` are not
    selected.

    Each round counts the rows of every group's open interval in ``buckets``
    equal sub-intervals (a table of at most groups x buckets rows) and keeps
    only the sub-interval holding the k-th row; rounds stop once that interval
    holds at most ``edge_limit`` rows. Rows below the interval are selected,
    rows above it are not, and only the rows inside it are ranked, in one
    window per group. The input is read once per round plus once more, so
    callers pass a persisted or written table.
    """
    g = list(group_cols)
    if not isinstance(k, Mapping):
        k = {(): int(k)}
    u = F.col(order_col)
    lo = {key: 0.0 for key in k}
    hi = {key: 1.0 for key in k}
    below = {key: 0 for key in k}
    for key in k:
        if k[key] <= 0:                  # nothing to select: the interval is empty
            hi[key] = 0.0
    open_keys = [key for key in k if k[key] > 0]
    for _ in range(max_rounds):
        if not open_keys:
            break
        lo_c = per_group_literal(g, {key: lo[key] for key in open_keys}, None)
        hi_c = per_group_literal(g, {key: hi[key] for key in open_keys}, None)
        sub = F.least(F.floor((u - lo_c) / (hi_c - lo_c) * buckets).cast("int"),
                      F.lit(buckets - 1))
        rows = (df.where((u >= lo_c) & (u < hi_c))
                .groupBy(*g, sub.alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect())
        per_group: dict[tuple, list] = {}
        for r in rows:
            per_group.setdefault(tuple(r[c] for c in g), []).append((r["_b"], r["_n"]))
        still = []
        for key in open_keys:
            need = k[key] - below[key]
            run = 0
            found = None
            for b, n in sorted(per_group.get(key, [])):
                if run + n > need:
                    found = (b, n)
                    break
                run += n
            width = (hi[key] - lo[key]) / buckets
            if found is None:            # every row of the interval is selected
                lo[key] = hi[key]
                continue
            b, n = found
            below[key] += run
            lo[key], hi[key] = lo[key] + b * width, lo[key] + (b + 1) * width
            if n > edge_limit and width > 0:
                still.append(key)
        open_keys = still

    lo_c = per_group_literal(g, lo, 0.0)
    hi_c = per_group_literal(g, hi, 0.0)
    sure = df.where((u < lo_c) | (u >= hi_c)).withColumn(flag, u < lo_c)
    rank = Window.partitionBy(*g).orderBy(order_col, *tie_cols)
    need = per_group_literal(g, {key: k[key] - below[key] for key in k}, 0)
    edge = (df.where((u >= lo_c) & (u < hi_c))
            .withColumn(flag, F.row_number().over(rank) <= need))
    return sure.unionByName(edge)


def cumulative_below(df: DataFrame, group_cols: Sequence[str], order_col: str,
                     value_cols: Sequence[str], n_groups: int, n_rows: int,
                     rows_per_bucket: int = 500_000,
                     min_buckets: int = 1) -> DataFrame:
    """Add ``<value>_below``: the sum of each value over rows of the same group
    with a strictly smaller ``order_col``.

    ``df`` holds one row per group and distinct ``order_col`` value (already
    aggregated), ``n_rows`` rows in all. Bucket boundaries are approximate
    quantiles of ``order_col``, so buckets hold similar numbers of rows however
    the values pile up; there are enough buckets for about ``rows_per_bucket``
    rows each. Per-bucket totals and their running sums form a table of at
    most groups x buckets rows, joined back by broadcast when that bound is
    small; only the rows of one bucket are ordered together. A table within
    one bucket's bound is ordered directly.
    """
    g = list(group_cols)
    buckets = max(min_buckets, math.ceil(n_rows / rows_per_bucket))
    if buckets <= 1:
        run = Window.partitionBy(*g).orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, -1)
        return df.withColumns({f"{v}_below": F.coalesce(F.sum(v).over(run), F.lit(0))
                               for v in value_cols})
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(order_col, probs, 4 * buckets)).first()[0] or []
    splits = [float("-inf")] + sorted({float(c) for c in cuts}) + [float("inf")]
    work = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket",
                      handleInvalid="keep").transform(df)
    totals = work.groupBy(*g, "_bucket").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
          for v in value_cols])
    offsets = _maybe_broadcast(offsets, max(1, n_groups) * (len(splits) + 1))
    inner = Window.partitionBy(*g, "_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    out = work.join(offsets, on=g + ["_bucket"], how="left")
    for v in value_cols:
        out = out.withColumn(
            f"{v}_below",
            F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inner), F.lit(0)))
    return out.drop("_bucket", *[f"_o_{v}" for v in value_cols])
