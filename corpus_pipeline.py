"""From raw documents to a deduplicated, mixed and encoded training corpus.

``STAGES`` lists the steps in order. Each takes the documents that the one
before it kept, and all but the last return documents again. ``run`` writes the
result of every step to the shared folder of the session and reads it for the
next, so that a lost executor costs one step's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.corpus_queries import read_model
from txnrisk.llm.line_dedup import drop_shared_lines
from txnrisk.llm.near_dedup import near_duplicates
from txnrisk.llm.piece_codec import encode
from txnrisk.llm.quality_rules import judge
from txnrisk.llm.source_mixing import mix_sources
from txnrisk.plans.staging import stage
from txnrisk.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = judge(spark, docs, read_table(spark, tables_dir, "labels"))
    return _keep(docs, judged.where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and count the characters anew."""
    left = drop_shared_lines(spark, docs).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns \
        else left


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return _keep(docs, near_duplicates(spark, docs).where("kept"))


def order_by_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give the documents their ``turn`` and ``place`` in the mixture. Readers may take
    files in any order, so these columns hold the order, not the rows' positions."""
    return mix_sources(spark, docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary in the folder that TOKENIZER_DIR names.
    Documents of a mixture keep their ``turn`` and ``place``."""
    return encode(docs, read_model(), keep=[c for c in ("turn", "place") if c in docs.columns])


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("source mixing", order_by_mixture),
    ("piece encoding", encode_texts),
]


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among the kept ones, nulls included."""
    kept = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; one row per document kept.
    Sorted by ``turn`` and ``place``, the rows are in the order of the mixture."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(spark, apply(spark, docs, tables_dir), "corpus", name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
