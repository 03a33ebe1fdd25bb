"""Profiling operators: class and type counts, means, ratios, box statistics,
correlations and kernel densities.

Each returns a small table; the scans and partial aggregations that build it
are distributed. Statistics that feed a second pass (a mean, per-class
bandwidths, box fences) are small fitted values that travel to the Spark
driver and come back as literals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.columns import AMOUNT, LABEL, TYPE, is_number
from txnrisk.functions.quantiles import exact_quantiles
from txnrisk.functions.ranks import per_group_literal


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value; null is its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def fraud_by_type(df: DataFrame, label: str = LABEL, type_col: str = TYPE) -> DataFrame:
    """Rows and summed label per type text; null type is its own group."""
    return df.groupBy(type_col).agg(
        F.count(F.lit(1)).alias("Total_Transactions"),
        F.sum(F.col(label).cast("long")).alias("Total_Fraud"))


def mean_amount(df: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """One row: mean of the amounts that are neither null nor NaN."""
    return df.agg(F.avg(F.when(is_number(amount), F.col(amount))).alias("mean_amount"))


def mean_value(df: DataFrame, column: str = AMOUNT) -> float | None:
    """The mean of a column's numbers, fetched as a fitted value."""
    return mean_amount(df, column).first()[0]


def class_ratio(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: normal and fraud row counts and their ratio (null without fraud)."""
    return (df.agg(F.count_if(F.col(label) == 0).alias("normal_rows"),
                   F.count_if(F.col(label) == 1).alias("fraud_rows"))
            .withColumn("ratio", F.try_divide(F.col("normal_rows").cast("double"),
                                              F.col("fraud_rows").cast("double"))))


def class_counts(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(normal rows, fraud rows) as fitted values."""
    row = class_ratio(df, label).first()
    return row["normal_rows"], row["fraud_rows"]


def type_label_counts(df: DataFrame, label: str = LABEL, type_col: str = TYPE) -> DataFrame:
    """Normal and fraud rows per type text, 0 when none."""
    return df.groupBy(type_col).agg(
        F.count_if(F.col(label) == 0).alias("normal"),
        F.count_if(F.col(label) == 1).alias("fraud"))


def _box_from_quartiles(df: DataFrame, quartiles: dict[object, tuple[int, list[float]]],
                        label: str, amount: str) -> DataFrame:
    """Whiskers and outlier counts from given quartiles, in one pass."""
    def own(value: Callable[[int, float, float, float], float]) -> Column:
        return per_group_literal([label], {(k,): value(n, *q) for k, (n, q) in quartiles.items()})

    a = F.col(amount)
    inside = ((a >= own(lambda n, q1, m, q3: q1 - 1.5 * (q3 - q1)))
              & (a <= own(lambda n, q1, m, q3: q3 + 1.5 * (q3 - q1))))
    return (df.where(is_number(amount)).groupBy(label).agg(
                F.min(F.when(inside, a)).alias("lower_whisker"),
                F.max(F.when(inside, a)).alias("upper_whisker"),
                F.count_if(~inside).alias("outliers"))
            .select(label, own(lambda n, q1, m, q3: n).cast("long").alias("rows"),
                    own(lambda n, q1, m, q3: q1).cast("double").alias("q1"),
                    own(lambda n, q1, m, q3: m).cast("double").alias("median"),
                    own(lambda n, q1, m, q3: q3).cast("double").alias("q3"),
                    "lower_whisker", "upper_whisker", "outliers"))


def amount_box_stats(df: DataFrame, label: str = LABEL, amount: str = AMOUNT) -> DataFrame:
    """Per label: exact interpolated quartiles, 1.5-IQR whiskers and outlier count."""
    found = exact_quantiles(df, [amount], [0.25, 0.5, 0.75], label)
    return _box_from_quartiles(df, {k: q[amount] for k, q in found.items()}, label, amount)


def approx_amount_box_stats(df: DataFrame, label: str = LABEL, amount: str = AMOUNT,
                            accuracy: int = 10_000) -> DataFrame:
    """As :func:`amount_box_stats` with approximate quartiles (rank error at
    most n/accuracy), in one aggregation pass plus one whisker pass."""
    rows = (df.where(is_number(amount)).groupBy(label)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(amount, [0.25, 0.5, 0.75], accuracy).alias("q"))
            .collect())
    return _box_from_quartiles(df, {r[label]: (r["n"], list(r["q"])) for r in rows}, label, amount)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each pair (later column, earlier column); null
    when either column is constant.

    MLlib's correlation sums the Gram matrix of the assembled rows in one
    tree aggregation, so the cost is one pass whatever the number of pairs.
    Rows must be complete (as prepared rows are).
    """
    vec = VectorAssembler(inputCols=list(columns), outputCol="_v").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns[:i]):
            r = float(matrix[i][j])
            rows.append((a, b, None if math.isnan(r) else max(-1.0, min(1.0, r))))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


DENSITY_GRID_START = -50_000.0
DENSITY_GRID_END = 500_000.0
DENSITY_GRID_POINTS = 200


def density_grid(start: float = DENSITY_GRID_START, end: float = DENSITY_GRID_END,
                 points: int = DENSITY_GRID_POINTS) -> list[float]:
    step = (end - start) / (points - 1)
    return [start + j * step for j in range(points)]


def kde_bandwidths(df: DataFrame, value: str, label: str = LABEL
                   ) -> tuple[int, dict[object, tuple[int, float]]]:
    """(all rows N, {label: (n_c, bandwidth)}) with bandwidth s_c * n_c^(-1/5);
    classes without spread are left out."""
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"),
                                 F.stddev_samp(value).alias("s")).collect()
    total = sum(r["n"] for r in rows)
    bw = {}
    for r in rows:
        s = r["s"]
        if s is not None and not math.isnan(s) and s > 0:
            bw[r[label]] = (r["n"], s * r["n"] ** (-0.2))
    return total, bw


def _density_rows(spark: SparkSession, sums: list, grid: list[float], total: int,
                  bw: dict, label: str) -> DataFrame:
    out = []
    for r in sums:
        c = r[label]
        if c not in bw:
            continue
        h = bw[c][1]
        for j, x in enumerate(grid):
            out.append((c, x, r[f"d{j}"] / (total * h * math.sqrt(2 * math.pi))))
    return spark.createDataFrame(out, T.StructType([
        T.StructField(label, T.IntegerType()), T.StructField("x", T.DoubleType()),
        T.StructField("density", T.DoubleType())]))


# Cells are a bandwidth wide and sixteen powers are summed, which leaves an error
# below 1e-11 of a kernel's peak; kernels end nine bandwidths from their centre.
KERNEL_POWERS = 16
KERNEL_REACH = 9


def balance_diff_density(df: DataFrame, value: str = "balanceOrig_diff",
                         label: str = LABEL, grid: list[float] | None = None) -> DataFrame:
    """Gaussian kernel density per label on an evenly spaced grid.

    density(x) = sum_i phi((x - d_i) / h_c) / (N * h_c), so each class's curve
    integrates to its share of all N rows. By a fast Gauss transform, rows are
    only summed up by cell: the powers of their distance from the cell's centre
    give the sum of their kernels at every grid point. Only cells near the grid
    are kept, at most some twenty per grid point and class.
    """
    grid = grid or density_grid()
    total, bw = kde_bandwidths(df, value, label)
    if not bw:
        return _density_rows(df.sparkSession, [], grid, total, bw, label)
    h, d = _per_class(bw, label, lambda hc: hc), F.col(value)
    step = (grid[-1] - grid[0]) / max(len(grid) - 1, 1)
    place = F.round((d - grid[0]) / step) if step else F.lit(0.0)
    nearest = grid[0] + step * F.greatest(F.lit(0.0), F.least(place, F.lit(len(grid) - 1.0)))
    cells = (df.where(F.abs(d - nearest) <= KERNEL_REACH * h)
             .select(label, F.floor(d / h).alias("cell"), (d / h).alias("at"))
             .select(label, "cell", (F.col("at") - F.col("cell") - 0.5).alias("off")))
    powers, power = [], F.lit(1.0)
    for k in range(KERNEL_POWERS):
        powers.append(F.sum(power).alias(f"m{k}"))
        power = power * F.col("off")
    found: dict[object, list] = {}
    for r in cells.groupBy(label, "cell").agg(*powers).collect():
        found.setdefault(r[label], []).append([r["cell"], *(r[f"m{k}"] for k in range(KERNEL_POWERS))])
    sums = []
    for c, (_, width) in bw.items():
        rows = np.array(sorted(found.get(c, [])), float).reshape(-1, KERNEL_POWERS + 1)
        at_grid = _kernel_sums(rows, np.array(grid) / width)
        sums.append({label: c, **{f"d{j}": float(x) for j, x in enumerate(at_grid)}})
    return _density_rows(df.sparkSession, sums, grid, total, bw, label)


def _kernel_sums(cells: np.ndarray, points: np.ndarray) -> np.ndarray:
    """At each point, the kernels of all rows, from the sums of powers in each cell.

    exp(-(t - u)^2 / 2) is exp(-t^2 / 2) times the sum of u^k He_k(t) / k! over
    the Hermite polynomials He_k.
    """
    t = points[:, None] - (cells[:, 0] + 0.5)
    before, hermite, factorial = np.zeros_like(t), np.ones_like(t), 1.0
    total = np.zeros_like(t)
    for k in range(KERNEL_POWERS):
        total += hermite * cells[:, k + 1] / factorial
        before, hermite = hermite, t * hermite - k * before
        factorial *= k + 1
    return (np.exp(-t ** 2 / 2) * total).sum(axis=1)


def _per_class(bw: dict, label: str, f):
    expr = None
    for c, (_, hc) in bw.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(f(hc))) if expr is None else expr.when(cond, F.lit(f(hc)))
    return expr


def _grid_sums(work: DataFrame, label: str, grid: list[float], weight) -> list:
    """Per class, the sum over rows of weight * exp(-((x_j - d) / h)^2 / 2) for
    every grid point x_j, as one vector-sum aggregate (no per-point columns)."""
    xs = F.array(*[F.lit(float(x)) for x in grid])
    kernel = F.transform(xs, lambda x: weight * F.exp(-0.5 * F.pow((x - F.col("_d")) / F.col("_h"), 2)))
    vec = work.select(label, array_to_vector(kernel).alias("_k"))
    rows = vec.groupBy(label).agg(Summarizer.sum(F.col("_k")).alias("_s")).collect()
    out = []
    for r in rows:
        arr = r["_s"].toArray()
        out.append({label: r[label], **{f"d{j}": float(arr[j]) for j in range(len(grid))}})
    return out


def binned_balance_density(df: DataFrame, value: str = "balanceOrig_diff",
                           label: str = LABEL, grid: list[float] | None = None,
                           bins_per_bandwidth: int = 50) -> DataFrame:
    """Approximate density: values are first counted in bins of width h/50.

    Each value moves at most h/100 to its bin centre, which changes any kernel
    term by under 0.7% of the kernel's peak, so each density is within 1% of
    the class curve's maximum. Only bins within eight bandwidths of the grid
    are kept, so the per-bin table is bounded by the grid span, not the data.
    """
    grid = grid or density_grid()
    total, bw = kde_bandwidths(df, value, label)
    if not bw:
        return _density_rows(df.sparkSession, [], grid, total, bw, label)
    width = _per_class(bw, label, lambda hc: hc / bins_per_bandwidth)
    reach = 8 * max(hc for _, hc in bw.values())
    lo_view, hi_view = min(grid) - reach, max(grid) + reach
    d = F.col(value)
    binned = (df.where(F.col(label).isin(list(bw)) & (d >= lo_view) & (d <= hi_view))
              .select(label, width.alias("_w"), d)
              .withColumn("_bin", F.floor(d / F.col("_w")))
              .groupBy(label, "_bin", "_w").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_d", (F.col("_bin") + 0.5) * F.col("_w"))
              .withColumn("_h", _per_class(bw, label, lambda hc: hc)))
    sums = _grid_sums(binned, label, grid, F.col("_n"))
    return _density_rows(df.sparkSession, sums, grid, total, bw, label)
