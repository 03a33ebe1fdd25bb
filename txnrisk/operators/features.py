"""Feature derivation and fitted feature stages.

Balance differences and flags are plain column arithmetic. Everything learned
from training data (the mean amount, type categories, medians, scales, the
type mode) is fitted once on the training rows and frozen into a built-in
``SQLTransformer`` holding the values as literals. A pipeline of such stages,
MLlib indexers, an assembler and a classifier is saved and loaded by MLlib's
own writer, and a row scores the same alone as in any batch because nothing
is recomputed from the batch being scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import (AMOUNT, FEATURE_COLUMNS, TYPE, is_number, nan_to_null,
                                       sql_double, sql_string)
from txnrisk.functions.quantiles import exact_quantiles
from txnrisk.operators.profile import mean_value

BALANCE_SQL = (
    "SELECT *, "
    "oldbalanceOrg - newbalanceOrig AS balanceOrig_diff, "
    "newbalanceDest - oldbalanceDest AS balanceDest_diff, "
    "CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS is_zero_balance "
    "FROM __THIS__")


def origin_balance_diff(df: DataFrame) -> Column:
    """Sender's old minus new balance."""
    return F.col("oldbalanceOrg") - F.col("newbalanceOrig")


def dest_balance_diff(df: DataFrame) -> Column:
    """Recipient's new minus old balance."""
    return F.col("newbalanceDest") - F.col("oldbalanceDest")


def zero_balance_flag() -> Column:
    """1 when the sender is left with exactly zero (also -0.0), else 0."""
    return F.when(F.col("newbalanceOrig") == 0, 1).otherwise(0)


def large_amount_flag(mean: float | None, amount: str = AMOUNT) -> Column:
    """1 when the amount is a number strictly above ``mean``, else 0."""
    if mean is None:
        return F.lit(0)
    return F.when(is_number(amount) & (F.col(amount) > F.lit(float(mean))), 1).otherwise(0)


def add_balance_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "balanceOrig_diff": origin_balance_diff(df),
        "balanceDest_diff": dest_balance_diff(df),
        "is_zero_balance": zero_balance_flag(),
    })


def balance_stage() -> SQLTransformer:
    """Stateless stage adding the two balance differences and the zero flag."""
    return SQLTransformer(statement=BALANCE_SQL)


def large_amount_sql(mean: float | None, amount: str = AMOUNT,
                     out: str = "is_large_amount") -> str:
    if mean is None:
        return f"SELECT *, 0 AS {out} FROM __THIS__"
    return (f"SELECT *, CASE WHEN NOT isnan({amount}) AND {amount} > {sql_double(mean)} "
            f"THEN 1 ELSE 0 END AS {out} FROM __THIS__")


class MeanAmountFlag(Estimator):
    """Learns the mean amount and flags amounts strictly above it."""

    def __init__(self, amount: str = AMOUNT, outputCol: str = "is_large_amount"):
        super().__init__()
        self.amount = amount
        self.outputCol = outputCol

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        return SQLTransformer(statement=large_amount_sql(
            mean_value(dataset, self.amount), self.amount, self.outputCol))


def type_indexer(input_col: str = TYPE, output_col: str = "type_index",
                 handle_invalid: str = "error") -> StringIndexer:
    """Numbers types from 0, most frequent first, ties in alphabetical order."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def type_one_hot_encoder(input_col: str = "type_index",
                         output_col: str = "type_encoded") -> OneHotEncoder:
    """k categories in k-1 slots; the last category is all zeros."""
    return OneHotEncoder(inputCols=[input_col], outputCols=[output_col], dropLast=True)


def feature_assembler(input_cols: Sequence[str] = FEATURE_COLUMNS,
                      output_col: str = "features", handle_invalid: str = "error"
                      ) -> VectorAssembler:
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col,
                           handleInvalid=handle_invalid)


def features_array(cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """The features as an ARRAY<DOUBLE> in model order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def vector_column_to_array(col: str) -> Column:
    return vector_to_array(F.col(col), dtype="float64")


def _clean_double(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def feature_medians(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS,
                    approximate: bool = False, accuracy: int = 10_000
                    ) -> dict[str, float | None]:
    """Median of each column's numbers (mean of the two middle values when
    their count is even), exact by default, computed for all columns at once."""
    if approximate:
        row = df.agg(*[F.percentile_approx(nan_to_null(F.col(c).cast("double")), 0.5, accuracy)
                       .alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    found = exact_quantiles(df, cols, [0.5]).get(0, {})
    return {c: found[c][1][0] if c in found else None for c in cols}


class MedianImputer(Estimator):
    """Fills null or NaN with each column's training median."""

    def __init__(self, inputCols: Sequence[str], outputCols: Sequence[str],
                 approximate: bool = False, accuracy: int = 10_000):
        super().__init__()
        self.inputCols = list(inputCols)
        self.outputCols = list(outputCols)
        self.approximate = approximate
        self.accuracy = accuracy

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        med = feature_medians(dataset, self.inputCols, self.approximate, self.accuracy)
        exprs = []
        for c, o in zip(self.inputCols, self.outputCols):
            fill = "NULL" if med[c] is None else sql_double(med[c])
            exprs.append(f"coalesce({_clean_double(c)}, {fill}) AS {o}")
        return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def scale_sql(stats: dict[str, tuple[float | None, float | None]],
              outputs: dict[str, str]) -> str:
    exprs = []
    for c, (mean, std) in stats.items():
        if mean is None or std is None or std == 0:
            exprs.append(f"CAST(0.0 AS DOUBLE) AS {outputs[c]}")
        else:
            exprs.append(f"(CAST({c} AS DOUBLE) - {sql_double(mean)}) / {sql_double(std)}"
                         f" AS {outputs[c]}")
    return f"SELECT *, {', '.join(exprs)} FROM __THIS__"


def scaled(c: str, mean: float | None, std: float | None) -> Column:
    """(value - mean) / std as a double, or 0 for a constant column."""
    if mean is None or std is None or std == 0:
        return F.lit(0.0)
    return (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def population_stats(df: DataFrame, cols: Sequence[str]
                     ) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, in one pass."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


class PopulationScaler(Estimator):
    """Centres and divides by the population standard deviation; a constant
    column becomes 0."""

    def __init__(self, inputCols: Sequence[str], outputCols: Sequence[str]):
        super().__init__()
        self.inputCols = list(inputCols)
        self.outputCols = list(outputCols)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        stats = population_stats(dataset, self.inputCols)
        return SQLTransformer(statement=scale_sql(
            stats, dict(zip(self.inputCols, self.outputCols))))


def type_mode(df: DataFrame, type_col: str = TYPE) -> str | None:
    """Most frequent non-null text, ties broken by lowest code-point order."""
    row = (df.where(F.col(type_col).isNotNull()).groupBy(type_col)
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc(type_col)).first())
    return None if row is None else row[type_col]


def type_categories(df: DataFrame, type_col: str = TYPE) -> list[str]:
    """Distinct non-null texts sorted by code point (a small list)."""
    rows = df.where(F.col(type_col).isNotNull()).select(type_col).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: [ord(ch) for ch in s])


def one_hot_slot_names(prefix: str, k: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(k)]


def lenient_one_hot(categories: Sequence[str], input_col: str = TYPE) -> Column:
    """One slot per category; unseen or null text gives all zeros."""
    return F.array(*[F.when(F.col(input_col) == F.lit(c), 1.0).otherwise(0.0)
                     for c in categories]) if categories else F.array().cast("array<double>")


SCALED_COLUMNS = [f"{c}_scaled" for c in FEATURE_COLUMNS]
FILLED_COLUMNS = [f"{c}_filled" for c in FEATURE_COLUMNS]


class PreprocessedAssembler(Estimator):
    """Assembles the scaled numbers and the one-hot slot columns found upstream."""

    def __init__(self, slot_prefix: str = "type_slot", outputCol: str = "features"):
        super().__init__()
        self.slot_prefix = slot_prefix
        self.outputCol = outputCol

    def _fit(self, dataset: DataFrame) -> VectorAssembler:
        marker = f"{self.slot_prefix}_"
        slots = sorted((c for c in dataset.columns if c.startswith(marker)),
                       key=lambda c: int(c[len(marker):]))
        return VectorAssembler(inputCols=SCALED_COLUMNS + slots, outputCol=self.outputCol)


def numeric_feature_stages() -> list:
    """Stages deriving the nine numeric inputs from raw payment columns."""
    return [balance_stage(), MeanAmountFlag()]


class TypeModeAndSlots(Estimator):
    """Learns, from one count per type text, the most frequent text (ties by
    lowest code point) and the sorted categories; fills a null text with the
    mode and writes one 0/1 column per category (unseen text: all zeros)."""

    def __init__(self, inputCol: str = TYPE, filledCol: str = "type_filled",
                 prefix: str = "type_slot"):
        super().__init__()
        self.inputCol = inputCol
        self.filledCol = filledCol
        self.prefix = prefix

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        rows = (dataset.where(F.col(self.inputCol).isNotNull()).groupBy(self.inputCol)
                .agg(F.count(F.lit(1)).alias("n")).collect())
        def code_points(s: str) -> list[int]:
            return [ord(ch) for ch in s]
        cats = sorted((r[0] for r in rows), key=code_points)
        mode = min(rows, key=lambda r: (-r["n"], code_points(r[0])))[0] if rows else None
        fill = "NULL" if mode is None else sql_string(mode)
        slots = [f"CASE WHEN {self.filledCol} = {sql_string(c)} THEN 1.0 ELSE 0.0 END AS {name}"
                 for c, name in zip(cats, one_hot_slot_names(self.prefix, len(cats)))]
        inner = f"SELECT *, coalesce({self.inputCol}, {fill}) AS {self.filledCol} FROM __THIS__"
        extra = "".join(f", {x}" for x in slots)
        return SQLTransformer(statement=f"SELECT *{extra} FROM ({inner})")


def preprocess_stages(approximate_medians: bool = False) -> list:
    """Median fill and population scaling of the nine numbers, mode fill and
    lenient one-hot of the type, assembled into ``features`` (9 + k slots)."""
    return numeric_feature_stages() + [
        MedianImputer(FEATURE_COLUMNS, FILLED_COLUMNS, approximate=approximate_medians),
        PopulationScaler(FILLED_COLUMNS, SCALED_COLUMNS),
        TypeModeAndSlots(TYPE, "type_filled"),
        PreprocessedAssembler(),
    ]
