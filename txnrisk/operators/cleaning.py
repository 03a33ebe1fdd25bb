"""Cleaning operators: missing values, repeated rows, identifiers, projections.

Order matters and is kept by :func:`clean_payments`: rows with a missing value
go first, then exact repeats are removed while the account names are still
present (two equal payments from different accounts are both real), and only
then are the account names dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.columns import IDENTIFIER_COLUMNS, KEY, LABEL


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Remove rows holding a null in any column or a NaN in a float column."""
    return df.dropna(how="any")


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column.

    Spark compares null with null and NaN with NaN as equal here. The
    aggregation is combined map-side, so only distinct rows are shuffled.
    """
    return df.dropDuplicates()


def drop_identifiers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove the account-name columns."""
    return df.drop(*(columns or IDENTIFIER_COLUMNS))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def project_numeric(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns, in table order."""
    return df.select(*numeric_columns(df))


def filter_by_label(df: DataFrame, value: int, label: str = LABEL) -> DataFrame:
    """Rows of one class; a null label is in no class."""
    return df.where(F.col(label) == F.lit(value))


def clean_payments(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Complete, distinct rows: drop incomplete rows, then exact repeats.

    With ``columns``, only these and the payment id are kept. Payments with the
    same id are copies of each other, so the id tells repeats apart from real
    payments and the shuffle carries no more than the result needs.
    """
    complete = drop_null_rows(df)
    return drop_duplicates(complete if columns is None else complete.select(KEY, *columns))
