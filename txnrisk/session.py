"""Session helpers: building a session and finding the shared work folder.

Jobs that write intermediate tables, models or stream state put them under the
folder that the cluster names in ``spark.checkpoint.dir``. On a cluster that
folder is shared storage, so written tables survive the loss of any executor
and cut long lineages. Each job run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "txnrisk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed partitions; the session time zone is pinned to UTC so
    timestamps read and write the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    The folder is ``spark.checkpoint.dir``, else the checkpoint folder already
    set on the Spark context, else a folder inside the session's warehouse
    location (``spark.sql.warehouse.dir``), which is also shared storage on a
    cluster. It is registered as the RDD checkpoint folder, which iterative
    MLlib learners use when ``checkpointInterval`` is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/txnrisk-work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on hold their state in RocksDB, so that it can
    outgrow memory. A state store that the session names itself is left alone."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBacked" in spark.conf.get(setting, "HDFSBacked"):
        spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state."
                                "RocksDBStateStoreProvider")


def compile_wide_rows(spark: SparkSession) -> None:
    """Let queries started from now on compute many columns in methods that the JVM compiles.

    HotSpot never compiles a method of more than 8,000 bytes, and Spark's own limit is
    far higher, so steps with many inputs would be interpreted row by row. A limit that
    the session names itself is left alone."""
    setting = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(setting, "65535") == "65535":
        spark.conf.set(setting, "8000")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/txnrisk/{job}/{uuid.uuid4().hex}"
