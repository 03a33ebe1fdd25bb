"""Uploaded CSV files stored one file per row: parsing, type inference,
coercion, label cleaning and validation.

Each upload row holds a whole file as text. Parsing stays inside Spark's
built-in string functions: the text is split into lines, empty lines are
dropped, the first line is the header, and each line is cut into fields by
one regular expression that understands double-quoted fields (with commas
and doubled quotes inside). Per-line work (coercion, label cleaning) looks up
columns by header position, so it needs no shuffle; per-upload summaries
combine map-side, since all lines of a file come from the same task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import (DECIMAL_LITERAL, INTEGER_LITERAL, LABEL, MONEY_COLUMNS,
                                       REQUIRED_COLUMNS, parse_decimal)

BYTE_ORDER_MARK = "﻿"
# One field: a comma, then a double-quoted run (quotes inside doubled) or any
# text without a comma. Lines get a leading comma so every field, the first
# and empty ones included, is matched with its comma: no match is empty, so
# the regex scan never skips a character. Possessive quantifiers keep long
# fields from deep regex backtracking.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _strip_quotes(x: Column) -> Column:
    """Remove a field's wrapping double quotes and undouble quotes inside."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.substring(x, F.lit(2), F.length(x) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, quotes removed."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(fields, _strip_quotes)


def file_lines(content: Column) -> Column:
    """Non-empty lines of a file, byte-order mark removed, LF or CRLF ends."""
    text = F.when(content.startswith(BYTE_ORDER_MARK),
                  F.expr("substring(content, 2)")).otherwise(content)
    return F.filter(F.split(text, r"\r?\n"), lambda x: x != F.lit(""))


def parsed_lines(uploads: DataFrame) -> DataFrame:
    """One row per data line: upload_id, purpose, header (names), line_no
    (1 for the first data line) and fields."""
    files = uploads.select("upload_id", "purpose", file_lines(F.col("content")).alias("_lines"))
    files = files.withColumn("header", split_fields(F.get("_lines", F.lit(0))))
    lines = files.select("upload_id", "purpose", "header",
                         F.posexplode(F.slice(F.col("_lines"), 2, 1 << 30)).alias("_pos", "_line"))
    return lines.select("upload_id", "purpose", "header",
                        (F.col("_pos") + 1).cast("int").alias("line_no"),
                        split_fields(F.col("_line")).alias("fields"))


def headers(uploads: DataFrame) -> DataFrame:
    """One row per upload with its header names (null when the file is empty)."""
    files = uploads.select("upload_id", "purpose", file_lines(F.col("content")).alias("_lines"))
    return files.select("upload_id", "purpose", F.when(
        F.size("_lines") > 0, split_fields(F.get("_lines", F.lit(0)))).alias("header"),
        (F.greatest(F.size("_lines") - 1, F.lit(0))).cast("long").alias("data_rows"))


def scan(uploads: DataFrame) -> DataFrame:
    """One row per upload, data line and header column, with the raw text."""
    lines = parsed_lines(uploads)
    cells = lines.select("upload_id", "line_no", "fields",
                         F.posexplode("header").alias("_pos", "column_name"))
    return cells.select("upload_id", "line_no", (F.col("_pos") + 1).cast("int").alias("column_pos"),
                        "column_name", F.get(F.col("fields"), F.col("_pos")).alias("value"))


def field(name: str) -> Column:
    """The field under the first header column named exactly ``name``; null
    when the column is absent or the line is cut short."""
    idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(idx > 0, F.get(F.col("fields"), idx - 1))


def infer_types(uploads: DataFrame) -> DataFrame:
    """Per upload and header column: 'int', 'bigint', 'double' or 'string'."""
    cells = scan(uploads)
    v = F.col("value")
    present = v.isNotNull() & (v != "")
    is_int = v.rlike(INTEGER_LITERAL)
    as_long = v.try_cast("long")
    fits_int = is_int & as_long.isNotNull() & as_long.between(-(1 << 31), (1 << 31) - 1)
    fits_long = is_int & as_long.isNotNull()
    is_double = v.rlike(DECIMAL_LITERAL) | (v == "NaN")
    stats = cells.groupBy("upload_id", "column_pos", "column_name").agg(
        F.count_if(present).alias("_n"),
        F.count_if(present & ~fits_int).alias("_not_int"),
        F.count_if(present & ~fits_long).alias("_not_long"),
        F.count_if(present & ~is_double).alias("_not_double"))
    kind = (F.when(F.col("_n") == 0, "string").when(F.col("_not_int") == 0, "int")
            .when(F.col("_not_long") == 0, "bigint").when(F.col("_not_double") == 0, "double")
            .otherwise("string"))
    names = headers(uploads).select("upload_id", F.posexplode("header").alias("_pos", "column_name"))
    kinds = stats.select("upload_id", "column_pos", kind.alias("_kind"))
    # An upload without data lines still has its header's columns, as text.
    return (names.select("upload_id", (F.col("_pos") + 1).cast("int").alias("column_pos"),
                         "column_name")
            .join(kinds, ["upload_id", "column_pos"], "left")
            .select("upload_id", "column_pos", "column_name",
                    F.coalesce("_kind", F.lit("string")).alias("inferred_type")))


def coerce(uploads: DataFrame) -> DataFrame:
    """Per data line: the type text (null if empty or missing) and the five
    money fields as doubles (null unless a trimmed decimal literal)."""
    lines = parsed_lines(uploads)
    t = field("type")
    return lines.select("upload_id", "line_no",
                        F.when(t != "", t).alias("type"),
                        *[parse_decimal(field(c)).alias(c) for c in MONEY_COLUMNS])


def usable_labels(uploads: DataFrame) -> DataFrame:
    """Data lines with a usable label, truncated to an integer."""
    lines = parsed_lines(uploads).where(F.array_contains("header", LABEL))
    label = parse_decimal(field(LABEL))
    return (lines.select("upload_id", "line_no", "purpose",
                         F.when(label.isNotNull(), label.try_cast("int")).alias(LABEL))
            .where(F.col(LABEL).isNotNull()))


def training_lines(uploads: DataFrame) -> DataFrame:
    """Data lines with a usable label, truncated to an integer, and their model
    inputs as in :func:`coerce`."""
    lines = parsed_lines(uploads).where(F.array_contains("header", LABEL))
    t = field("type")
    return lines.select("upload_id", F.col("line_no").cast("long").alias("line_no"),
                        parse_decimal(field(LABEL)).try_cast("int").alias(LABEL),
                        F.when(t != "", t).alias("type"),
                        *[parse_decimal(field(c)).alias(c) for c in MONEY_COLUMNS]
                        ).where(F.col(LABEL).isNotNull())


def required_missing(uploads: DataFrame) -> DataFrame:
    """Per upload: the required names its header lacks, in declared order."""
    h = headers(uploads)
    base = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    needed = F.when(F.col("purpose") == "train",
                    F.concat(base, F.array(F.lit(LABEL)))).otherwise(base)
    missing = F.filter(needed, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c),
                                                      F.lit(False)))
    return h.select("upload_id", "purpose", "header", "data_rows", missing.alias("missing"))


def fraud_sums(uploads: DataFrame) -> DataFrame:
    """Per upload with an exact label column: data lines and the summed label
    values (unusable labels count 0), truncated to an integer."""
    lines = parsed_lines(uploads).where(F.array_contains("header", LABEL))
    label = F.coalesce(parse_decimal(field(LABEL)), F.lit(0.0))
    return lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("fraud_rows"))


def label_checks(uploads: DataFrame) -> DataFrame:
    """Per training upload: labelled rows, distinct labels, rarest class size,
    and whether it can be trained on and split by class."""
    train = uploads.where(F.col("purpose") == "train")
    per_label = usable_labels(train).groupBy("upload_id", LABEL).agg(
        F.count(F.lit(1)).alias("_n"))
    per_upload = per_label.groupBy("upload_id").agg(
        F.sum("_n").alias("labelled_rows"), F.count(F.lit(1)).alias("distinct_labels"),
        F.min("_n").alias("smallest_class"),
        F.sort_array(F.collect_list(LABEL)).alias("_labels"))
    out = train.select("upload_id").join(per_upload, on="upload_id", how="left")
    can_train = F.coalesce(F.col("_labels") == F.array(F.lit(0), F.lit(1)), F.lit(False))
    return out.select(
        "upload_id",
        F.coalesce("labelled_rows", F.lit(0)).cast("long").alias("labelled_rows"),
        F.coalesce("distinct_labels", F.lit(0)).cast("int").alias("distinct_labels"),
        F.coalesce("smallest_class", F.lit(0)).cast("long").alias("smallest_class"),
        can_train.alias("can_train"),
        (can_train & (F.coalesce("smallest_class", F.lit(0)) >= 2)).alias("can_stratify"))
