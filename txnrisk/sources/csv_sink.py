"""CSV sink: UTF-8 files with a header line and no index column.

Null is an empty field and an empty string is written as "" so the two read
back apart; NaN is written NaN; timestamps are ISO-8601 with microseconds in
UTC; doubles use the shortest text that reads back to the same value; fields
holding commas, quotes or line breaks are quoted, with quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands for a field without text while reading, so that "" isn't taken for null.
# Unicode has reserved it for such uses; no text holds it.
NO_TEXT = "\ufffe"

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Other line breaks, and this one within quotes, belong to the text.
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files, replacing what the path holds.

    Callers pass a folder of their own run; the write is split across tasks
    like any other Spark write.
    """
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the given column types."""
    return (spark.read.schema(schema).options(**_OPTIONS)
            .option("nullValue", NO_TEXT).option("emptyValue", "").option("multiLine", "true").option("mode", "FAILFAST")
            .csv(path))
