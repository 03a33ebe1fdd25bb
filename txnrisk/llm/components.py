"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.plans.staging import stage


def connected_components(spark: SparkSession, edges: DataFrame, job: str) -> DataFrame:
    """Map every node of ``edges`` (node, other) to the smallest node it can reach.

    Each pass first hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, which at least halves long chains. A pass
    is written to shared storage, so neither its lineage nor a lost executor
    makes earlier passes run again. Returns (node, component) for the nodes
    that are not their component's smallest; nodes and edges never leave the
    executors.
    """
    edges = stage(spark, edges.where("node <> other").distinct(), job, "edges-0")
    seen, number = None, 0
    while True:
        known = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 40))).first()
        if known == seen or known[0] == 0:
            return edges.withColumnRenamed("other", "component")
        seen, number = known, number + 1
        edges = stage(spark, _small_star(_large_star(edges)), job, f"edges-{number}")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("other", "node"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    return (both.join(smallest, "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("smallest").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    moved = (edges.join(smallest, "node").where("other <> smallest")
             .select(F.col("other").alias("node"), F.col("smallest").alias("other")))
    return moved.union(smallest).distinct()
