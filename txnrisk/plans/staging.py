"""Writing intermediate tables to the run's folder in the shared checkpoint
area.

A table that a job reads several times (counted, then tagged, then trained
on) is written once and read back. The written copy cuts the lineage, so a
lost executor's work is recomputed from storage rather than from the raw
log, and every later read sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import run_folder


def stage(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder for ``job`` and read it back."""
    path = f"{run_folder(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
