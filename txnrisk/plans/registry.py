"""A registry of fitted results per input table.

Fitting is the expensive step of the model jobs and is deterministic for a
given table, so a fit is saved once and found again by later jobs on the same
table. Entries live under ``<checkpoint root>/txnrisk/registry/<kind>-<key>``,
the key digesting the table's files (path, size, modification time) as
listed by Spark's binary-file source, without reading their contents. Each
fit adds a manifest naming its run folder; nothing is replaced or removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from txnrisk.session import checkpoint_root


def table_fingerprint(spark: SparkSession, path: str) -> str:
    files = (spark.read.format("binaryFile").load(path)
             .select("path", "length", "modificationTime").collect())
    text = "|".join(f"{r.path}:{r.length}:{r.modificationTime}" for r in sorted(files))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


def _entry(spark: SparkSession, kind: str, table: str) -> str:
    return f"{checkpoint_root(spark)}/txnrisk/registry/{kind}-{table_fingerprint(spark, table)}"


def lookup(spark: SparkSession, kind: str, table: str) -> str | None:
    """The run folder of a saved fit of ``kind`` on ``table``, if any."""
    try:
        runs = sorted(r.run for r in spark.read.option("recursiveFileLookup", "true")
                      .parquet(f"{_entry(spark, kind, table)}/manifests").collect())
    except AnalysisException:
        return None
    return runs[0] if runs else None


def record(spark: SparkSession, kind: str, table: str, folder: str) -> None:
    """Register a completed fit (its outputs are already written in ``folder``)."""
    spark.createDataFrame([(folder,)], "run string").write.parquet(
        f"{_entry(spark, kind, table)}/manifests/{uuid.uuid4().hex}")
