"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names of the payment log (the source spells the sender's old balance
# "Org" and its new balance "Orig").
KEY = "txn_id"
LABEL = "isFraud"
TYPE = "type"
AMOUNT = "amount"
MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig",
                 "oldbalanceDest", "newbalanceDest"]
IDENTIFIER_COLUMNS = ["nameOrig", "nameDest"]
# The nine numeric model inputs, in the order the models expect them.
FEATURE_COLUMNS = MONEY_COLUMNS + ["balanceOrig_diff", "balanceDest_diff",
                                   "is_zero_balance", "is_large_amount"]
# Columns a training or scoring table must carry, in the order they are
# reported when missing; the label is needed for training only.
REQUIRED_COLUMNS = ["type"] + MONEY_COLUMNS

# A decimal literal: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_LITERAL = r"^[+-]?[0-9]+$"

_TWO_POW_53 = float(1 << 53)


def keyed_uniform(salt: str, seed: int, keys: Iterable[Column | str]) -> Column:
    """A reproducible uniform number in [0, 1) for each row.

    It hashes the salt, the seed and the row's key columns, so a row draws the
    same number whatever the partitioning or order of the table, on every run.
    Different salts give independent draws for sampling, splitting and
    resampling.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null, so a floating value is either a number or missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def is_number(c: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, or 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")),
                      F.lit(0.0))


def parse_decimal(text: Column) -> Column:
    """Parse trimmed text as a decimal literal; anything else is null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def sql_double(x: float) -> str:
    """A Spark SQL literal that reads back as exactly ``x``."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def sql_string(s: str) -> str:
    """A Spark SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
